"""Gradient-boosted trees that predict the median (default), a percentile or the mean asking price."""

from forecourt.pricing.boosting.growth import Booster
from forecourt.pricing.boosting.model import BoostedModel, with_prices
from forecourt.pricing.boosting.training import BoostedTrees, Training, train_together

__all__ = [
    "BoostedModel",
    "BoostedTrees",
    "Booster",
    "Training",
    "train_together",
    "with_prices",
]
