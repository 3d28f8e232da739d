"""Base classes for price models and estimators."""

from abc import abstractmethod
from typing import NoReturn, Self

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import NotFittedError

# Learned predictions and lower bounds are clipped to the minimum valid asking price.
PRICE_FLOOR = 500.0


class PriceModel(Model):
    """A fitted model whose ``transform`` adds a ``prediction`` column to listings.

    Listings need not be cleaned or have a price. The model's input columns are returned normalised.
    """

    @abstractmethod
    def save(self, path: str) -> None:
        """Save the model, including all of its preprocessing, to ``path``."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``, raising a descriptive error if none exists."""


class PriceEstimator(Estimator):
    """An estimator whose ``fit`` takes valid listings and returns a :class:`PriceModel`."""

    def transform(self, dataset: DataFrame) -> NoReturn:
        """Raise ``NotFittedError``; only the model returned by ``fit`` can predict."""
        raise NotFittedError(
            f"{type(self).__name__} must be fitted before it can predict."
        )
