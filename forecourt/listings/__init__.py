"""Prepare raw ads for downstream use: quality checks, cleaning, features and splits."""
