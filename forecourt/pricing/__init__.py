"""Models that predict a listing's asking price, and metrics for comparing them."""
