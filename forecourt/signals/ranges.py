"""Prediction intervals of vehicle-specific width, using conformalised quantile regression.

Three boosted models predict the lower, median and upper price quantiles. The calibration set then
determines the factor that widens or narrows the interval to reach the target coverage (Romano,
Patterson and Candès, 2019).
"""

import math
from dataclasses import replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from forecourt.functions.sql import literal
from forecourt.operators.frames import aggregate, derive, project
from forecourt.operators.ranks import values_at_ranks
from forecourt.pricing.base import PRICE_FLOOR
from forecourt.pricing.boosting import (
    BoostedModel,
    Booster,
    train_together,
    with_prices,
)
from forecourt.signals.conformal import SIGNAL_LEVEL, residual_rank
from forecourt.sources.scratch import materialize

RANGE_BOOSTER = Booster(depth=6, learning_rate=0.10, max_trees=1_000)


class PriceRangeModel(NamedTuple):
    """Three quantile models and the scale factor (``stretch``) that calibrates their interval."""

    low: BoostedModel
    middle: BoostedModel
    high: BoostedModel
    stretch: float = 1.0

    @classmethod
    def fit(
        cls, train: DataFrame, calibration: DataFrame, booster: Booster = RANGE_BOOSTER
    ) -> Self:
        """Fit the 5th, 50th and 95th percentiles and calibrate the interval to 90% coverage."""
        tail_prob = (100 - SIGNAL_LEVEL) / 200
        boosters = [
            replace(booster, percentile=q) for q in (tail_prob, 0.5, 1 - tail_prob)
        ]
        uncalibrated = cls(
            *(result.model for result in train_together(boosters, train, calibration))
        )
        predictions = uncalibrated._estimates(calibration)
        nonconformity_scores = project(
            predictions, miss="ln(greatest(_low / price, price / _high))"
        )
        score_quantile = values_at_ranks(
            aggregate(materialize(nonconformity_scores), ["miss"], copies="count(*)"),
            [],
            "miss",
            [residual_rank("copies_total", SIGNAL_LEVEL)],
        )
        return uncalibrated._replace(stretch=math.exp(score_quantile.collect()[0].miss))

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add the prediction and its bounds, ensuring ``lower_90 <= prediction <= upper_90``."""
        scale_factor = literal(self.stretch)
        return derive(
            self._estimates(listings),
            lower_90=f"greatest(least(_low / {scale_factor}, prediction), {literal(PRICE_FLOOR)})",
            upper_90=f"greatest(_high * {scale_factor}, prediction)",
        ).drop("_low", "_high")

    def _estimates(self, listings: DataFrame) -> DataFrame:
        models = {"_low": self.low, "prediction": self.middle, "_high": self.high}
        return with_prices(listings, models)
