"""Split-conformal price intervals, calibrated on a model's held-out residuals."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import DataCheckError, MissingInputError
from forecourt.functions.numbers import is_finite
from forecourt.functions.sql import literal, literals
from forecourt.listings.splits import CONFORMAL, PROPER_TRAINING, conformal_split
from forecourt.operators.frames import (
    aggregate,
    derive,
    create_local_dataframe,
    project,
    require_columns,
    stack,
)
from forecourt.operators.ranks import values_at_ranks
from forecourt.operators.statistics import count, mean, median, sketch, summarise
from forecourt.pricing.base import PRICE_FLOOR, PriceEstimator, PriceModel
from forecourt.pricing.boosting import BoostedModel
from forecourt.pricing.evaluation import ABSOLUTE_ERROR, with_errors
from forecourt.pricing.medians import GlobalMedianModel, SegmentMedianModel
from forecourt.pricing.ridge import RidgeModel
from forecourt.sources import files, store
from forecourt.sources.scratch import materialize

LEVELS = (80, 90, 95)
# The coverage level, in percent, of the interval used to label opportunities.
SIGNAL_LEVEL = 90

IS_SCORED = f"{is_finite('price')} AND {is_finite('prediction')}"

SKETCH_ACCURACY = 10_000
# Fraction of the row count added to the requested rank: ten times the sketch's worst-case error.
SKETCH_MARGIN = 0.001

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (GlobalMedianModel, SegmentMedianModel, RidgeModel, BoostedModel)
}


@dataclass(frozen=True)
class Calibration:
    """The interval half-width for each level, with the underlying residual counts and ranks."""

    rows: int
    skipped_rows: int
    levels: Sequence[int]
    ranks: Sequence[int]
    quantiles: Sequence[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the calibration of the latest :class:`CalibratedModel` saved at ``path``."""
        return cls(**store.open_latest_version(spark, path)[1]["calibration"])

    @property
    def half_widths(self) -> dict[int, float]:
        """The residual quantiles, keyed by level."""
        return dict(zip(self.levels, self.quantiles))

    def half_width(self, level: int) -> float:
        """Return the quantile for a level, or raise if the model was not calibrated for it."""
        if level not in self.levels:
            raise MissingInputError(
                f"The model has no quantile for the {level}% interval."
            )
        return self.half_widths[level]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the calibration as a DataFrame with one row per level."""
        return create_local_dataframe(
            spark,
            "level_percent int, calibration_rows bigint, skipped_rows bigint,"
            " residual_rank bigint, quantile double",
            (
                (level, self.rows, self.skipped_rows, rank, quantile)
                for level, rank, quantile in zip(
                    self.levels, self.ranks, self.quantiles
                )
            ),
        )


def residual_rank(count_expr: str, level: int) -> str:
    """Return SQL for a level's rank: the minimum valid rank plus one, capped at the row count."""
    return f"least({count_expr}, ceil(({count_expr} + 1) * {level} / 100) + 1)"


def residual_counts(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the rows with each absolute ``residual`` as ``copies``.

    Rows without a finite price and prediction are counted as ``skipped`` under a null residual.
    """
    require_columns(scores, ("price", "prediction"), "the calibration scores")
    residuals = project(
        scores, *keys, residual=f"if({IS_SCORED}, {ABSOLUTE_ERROR}, NULL)"
    )
    return aggregate(
        residuals,
        [*keys, "residual"],
        copies="count(residual)",
        skipped="count_if(residual IS NULL)",
    )


def calibrate(
    scores: DataFrame, levels: Sequence[int] = LEVELS, strict: bool = False
) -> Calibration:
    """Compute the exact residual quantile for each level, given in percent.

    Rows without a finite price and prediction are skipped; in strict mode they raise an error.
    """
    _validate_levels(levels)
    ranks = [residual_rank("copies_total", level) for level in levels]
    quantiles_df = values_at_ranks(
        residual_counts(scores), [], "residual", ranks, totals=["skipped"]
    )
    quantile_rows = sorted(quantiles_df.collect(), key=lambda row: row.slot)
    if not quantile_rows:
        raise DataCheckError("No calibration row has both a price and a prediction.")
    if strict and quantile_rows[0].skipped_total:
        raise DataCheckError(
            f"{quantile_rows[0].skipped_total} calibration rows have no residual."
        )
    return Calibration(
        rows=quantile_rows[0].copies_total,
        skipped_rows=quantile_rows[0].skipped_total,
        levels=list(levels),
        ranks=[row.rank for row in quantile_rows],
        quantiles=[row.residual for row in quantile_rows],
    )


def calibrate_approximately(
    scores: DataFrame, levels: Sequence[int] = LEVELS
) -> Calibration:
    """Approximate :func:`calibrate` with a quantile sketch, avoiding a shuffle.

    Approximation error can only widen the intervals.
    """
    _validate_levels(levels)
    valid_count_expr = f"count_if({IS_SCORED})"
    num_valid, num_total, *ranks = project(
        scores,
        valid_count_expr,
        "count(*)",
        *(residual_rank(valid_count_expr, level) for level in levels),
    ).first()
    if num_valid == 0:
        raise DataCheckError("No calibration row has both a price and a prediction.")
    probs = (
        min(1.0, (rank + int(num_valid * SKETCH_MARGIN) - 0.5) / num_valid)
        for rank in ranks
    )
    estimate = f"approx_percentile({ABSOLUTE_ERROR}, array({literals(probs)}), {SKETCH_ACCURACY})"
    (quantiles,) = sketch(scores.filter(IS_SCORED), [], quantiles=estimate).first()
    return Calibration(num_valid, num_total - num_valid, list(levels), ranks, quantiles)


def bounds(half_width: str, floor: float = PRICE_FLOOR) -> tuple[str, str]:
    """Return SQL for the bounds around ``prediction``; only the lower is clamped to ``floor``."""
    return (
        f"greatest(prediction - {half_width}, {literal(floor)})",
        f"(prediction + {half_width})",
    )


def covers(half_width: str) -> str:
    """Return a SQL predicate for whether ``price`` is within the interval, bounds inclusive."""
    lower, upper = bounds(half_width)
    return f"(price >= {lower} AND price <= {upper})"


def with_intervals(
    scored: DataFrame, half_widths: Mapping[int, float], floor: float = PRICE_FLOOR
) -> DataFrame:
    """Add error columns and each level's bounds and width, such as ``lower_90``."""
    if not all(amount >= 0 for amount in (floor, *half_widths.values())):
        raise ValueError("Quantiles and the price floor must not be negative.")
    columns = {}
    for level, half_width in half_widths.items():
        lower, upper = bounds(literal(half_width), floor)
        columns |= {
            f"lower_{level}": lower,
            f"upper_{level}": upper,
            f"width_{level}": f"{upper} - {lower}",
        }
    return derive(with_errors(scored), **columns)


def interval_metrics(
    intervals: DataFrame, calibration: Calibration, levels: Sequence[int] = ()
) -> DataFrame:
    """Return empirical coverage and mean and median width for the given levels (default: all)."""
    statistics, row_exprs = {}, []
    for level in levels or calibration.levels:
        statistics |= {
            f"rows_{level}": count(f"width_{level}"),
            f"coverage_{level}": mean(
                f"price >= lower_{level} AND price <= upper_{level}"
            ),
            f"mean_{level}": mean(f"width_{level}"),
            f"median_{level}": median(f"width_{level}"),
        }
        row_exprs.append(
            {
                "level_percent": literal(level),
                "quantile": literal(calibration.half_widths[level]),
                "empirical_coverage": f"coverage_{level}",
                "average_interval_width": f"mean_{level}",
                "median_interval_width": f"median_{level}",
                "test_rows": f"rows_{level}",
                "calibration_rows": f"{calibration.rows}L",
            }
        )
    return stack(summarise(intervals, [], **statistics), row_exprs)


class CalibratedModel(NamedTuple):
    """A price model with its calibrated interval widths."""

    model: PriceModel
    calibration: Calibration

    @classmethod
    def fit(
        cls, estimator: PriceEstimator, train: DataFrame, levels: Sequence[int] = LEVELS
    ) -> Self:
        """Fit on the earlier training rows and calibrate on the most recent 20%."""
        subsets = conformal_split(train)
        model = estimator.fit(subsets.filter(f"subset = '{PROPER_TRAINING}'"))
        held_out = subsets.filter(f"subset = '{CONFORMAL}'")
        if isinstance(model, BoostedModel):
            # Recent ads tend to be in a few partitions, and tree scoring costs more than a shuffle.
            held_out = held_out.repartition(
                train.sparkSession.sparkContext.defaultParallelism
            )
        scores = materialize(project(model.transform(held_out), "price", "prediction"))
        return cls(model, calibrate(scores, levels, strict=True))

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add prediction, error and interval columns."""
        return with_intervals(
            self.model.transform(listings), self.calibration.half_widths
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model and its calibration as a single version so they stay in sync."""
        manifest = {
            "kind": type(self.model).__name__,
            "calibration": asdict(self.calibration),
        }
        with store.publishing(spark, path, manifest) as version_dir:
            self.model.save(files.join(version_dir, "model"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest calibrated model saved at ``path``, regardless of model type."""
        version_dir, manifest = store.open_latest_version(spark, path)
        model = _MODEL_CLASSES[manifest["kind"]].load(
            spark, files.join(version_dir, "model")
        )
        return cls(model, Calibration(**manifest["calibration"]))


def _validate_levels(levels: Sequence[int]) -> None:
    if not levels or not all(0 < level < 100 for level in levels):
        raise ValueError(
            f"Levels must lie strictly between 0 and 100 percent, not {levels}."
        )
