"""Split ads chronologically, preventing both temporal leakage and VIN leakage between splits."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from forecourt.errors import DataCheckError
from forecourt.functions.numbers import id_bucket
from forecourt.functions.sql import first_matching_label, literal, literals
from forecourt.functions.times import hour_bucket, instant
from forecourt.operators.frames import aggregate, derive, melt, project, stack
from forecourt.operators.lookups import lookup
from forecourt.operators.ranks import values_at_ranks
from forecourt.operators.statistics import sketch
from forecourt.sources.scratch import materialize

TRAIN, CALIBRATION, TEST = SPLITS = ("train", "calibration", "test")
PROPER_TRAINING = "proper_training"
CONFORMAL = "conformal"

# The rank error of an approximate boundary is at most 1 / SKETCH_ACCURACY of the row count.
SKETCH_ACCURACY = 5_000


@dataclass(frozen=True)
class SplitFractions:
    """Fraction of rows assigned to each split, in chronological order."""

    train: float = 0.70
    calibration: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        fractions = (self.train, self.calibration, self.test)
        if min(fractions) <= 0 or not math.isclose(sum(fractions), 1, abs_tol=1e-9):
            raise ValueError(
                f"Split fractions must be positive and add up to 1, not {fractions}."
            )

    @property
    def starts(self) -> dict[str, float]:
        """The quantiles at which the calibration and test splits start."""
        return {CALIBRATION: self.train, TEST: self.train + self.calibration}


class SplitBoundaries(NamedTuple):
    """Start times of the holdout splits in epoch microseconds, or None if there are no rows."""

    calibration: int | None
    test: int | None

    def period(self) -> str:
        """Return a SQL expression that maps ``posting_date`` to the name of its period."""
        conditions = {
            TRAIN: f"posting_date < {instant(self.calibration)}",
            CALIBRATION: f"posting_date < {instant(self.test)}",
        }
        return first_matching_label(conditions, TEST)


class Splits(NamedTuple):
    """Ads labelled with a ``split`` column, with a filtered view for each split."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The rows used for model training."""
        return self.rows.filter(f"split = '{TRAIN}'")

    @property
    def calibration(self) -> DataFrame:
        """The rows used for model selection."""
        return self.rows.filter(f"split = '{CALIBRATION}'")

    @property
    def test(self) -> DataFrame:
        """The rows used for model evaluation."""
        return self.rows.filter(f"split = '{TEST}'")


class Fold(NamedTuple):
    """A time series cross-validation fold, with training rows and later validation rows."""

    number: int
    fit: DataFrame
    validation: DataFrame


def find_boundaries(
    listings: DataFrame, fractions: SplitFractions = SplitFractions()
) -> SplitBoundaries:
    """Compute split boundaries as exact quantiles of the posting time."""
    times = {
        row.slot: row.time
        for row in _find_time_quantiles(listings, fractions.starts.values())
    }
    return SplitBoundaries(times.get(0), times.get(1))


def split_chronologically(
    listings: DataFrame, boundaries: SplitBoundaries | None = None
) -> Splits:
    """Assign ads to periods, and drop those whose exact VIN was seen in an earlier period."""
    boundaries = boundaries or find_boundaries(listings)
    holdout = build_holdout_splits(
        listings, boundaries, compute_vin_stats(listings, boundaries)
    )
    return with_train_split(holdout, listings, boundaries)


def compute_vin_stats(listings: DataFrame, boundaries: SplitBoundaries) -> DataFrame:
    """Compute each period's row count and first and last posting time per VIN, including null."""
    agg_exprs = {}
    for split in SPLITS:
        period_filter = f"FILTER (WHERE period = '{split}')"
        agg_exprs[f"{split}_rows"] = f"count(*) {period_filter}"
        agg_exprs[f"{split}_first"] = f"min(posting_date) {period_filter}"
        agg_exprs[f"{split}_last"] = f"max(posting_date) {period_filter}"
    return aggregate(derive(listings, period=boundaries.period()), ["vin"], **agg_exprs)


def build_holdout_splits(
    listings: DataFrame, boundaries: SplitBoundaries, vin_stats: DataFrame
) -> DataFrame:
    """Return the calibration and test rows, excluding VINs seen in an earlier period.

    Train rows are never dropped, so they need no join on VIN.
    """
    holdout = listings.filter(f"posting_date >= {instant(boundaries.calibration)}")
    vin_splits = derive(
        _assign_vin_splits(vin_stats), asked="calibration_rows + test_rows"
    )
    labelled = derive(
        lookup(
            holdout,
            vin_splits,
            ["vin"],
            ["kept_split"],
            demand="asked",
            matters="removed_rows > 0",
        ),
        split=first_matching_label(
            {CALIBRATION: f"posting_date < {instant(boundaries.test)}"}, TEST
        ),
    )
    return labelled.filter("kept_split IS NULL OR kept_split = split").drop(
        "kept_split"
    )


def with_train_split(
    holdout: DataFrame, listings: DataFrame, boundaries: SplitBoundaries
) -> Splits:
    """Union all train rows with the output of :func:`build_holdout_splits`."""
    train = listings.filter(f"posting_date < {instant(boundaries.calibration)}")
    return Splits(train.selectExpr(f"'{TRAIN}' AS split", "*").unionByName(holdout))


def find_cross_split_vins(
    listings: DataFrame, boundaries: SplitBoundaries
) -> DataFrame:
    """Return the VINs found in multiple periods, with their split and dropped row count."""
    return _assign_vin_splits(compute_vin_stats(listings, boundaries)).filter(
        "removed_rows > 0"
    )


def summarise_splits(vin_stats: DataFrame, boundaries: SplitBoundaries) -> DataFrame:
    """Summarise each split's boundary, size, date range and rows dropped to avoid VIN leakage.

    Rows with the same VIN and period are kept or dropped together, so the aggregates from
    :func:`compute_vin_stats` are sufficient.
    """
    summary_exprs = []
    for index, (split, start) in enumerate(zip(SPLITS, (None, *boundaries))):
        earlier_rows = " + ".join(
            ["0", *(f"{earlier}_rows" for earlier in SPLITS[:index])]
        )
        is_retained = f"(vin IS NULL OR {earlier_rows} = 0)"
        summary_exprs.append(
            {
                "split": literal(split),
                "boundary": instant(start),
                "period_rows": f"coalesce(sum({split}_rows), 0)",
                "removed_rows": f"coalesce(sum({split}_rows) FILTER (WHERE NOT {is_retained}), 0)",
                "kept_rows": f"coalesce(sum({split}_rows) FILTER (WHERE {is_retained}), 0)",
                "first_posting": f"min({split}_first) FILTER (WHERE {is_retained})",
                "last_posting": f"max({split}_last) FILTER (WHERE {is_retained})",
            }
        )
    return stack(vin_stats, summary_exprs)


def count_categories(splits: Splits, features: Mapping[str, str]) -> DataFrame:
    """Count ``train_rows`` and ``test_rows`` per ``feature`` and ``value`` in either split."""
    return aggregate(
        melt(splits.rows.filter(f"split != '{CALIBRATION}'"), features, "split"),
        ["feature", "value"],
        train_rows=f"count_if(split = '{TRAIN}')",
        test_rows=f"count_if(split = '{TEST}')",
    )


def validate_splits(splits: Splits) -> None:
    """Raise ``DataCheckError`` if a split is empty, periods overlap or two splits share a VIN."""
    vin_date_ranges = aggregate(
        splits.rows,
        ["vin", "split"],
        opens="min(posting_date)",
        closes="max(posting_date)",
    )
    split_stats = aggregate(
        derive(vin_date_ranges, splits_with_vin="count(vin) OVER (PARTITION BY vin)"),
        ["split"],
        opens="unix_micros(min(opens))",
        closes="unix_micros(max(closes))",
        shared_vins="count_if(splits_with_vin > 1)",
    )
    stats_by_split = {row.split: row for row in split_stats.collect()}

    if empty_splits := [split for split in SPLITS if split not in stats_by_split]:
        raise DataCheckError(f"These splits have no rows: {', '.join(empty_splits)}")
    for earlier, later in pairwise(SPLITS):
        if stats_by_split[earlier].closes >= stats_by_split[later].opens:
            raise DataCheckError(f"The {earlier} and {later} periods overlap.")
    if leaking_splits := [
        split for split in SPLITS if stats_by_split[split].shared_vins
    ]:
        raise DataCheckError(f"These splits share VINs: {', '.join(leaking_splits)}")


def conformal_split(train: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Add a ``subset`` column that reserves the latest rows (by time, then id) for calibration.

    To avoid ranking every row, find the cutoff timestamp first, then the cutoff id among the rows
    with that timestamp.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"The conformal fraction must lie between 0 and 1, not {fraction}."
        )
    quantiles = _find_time_quantiles(train, [1 - fraction])
    if not quantiles:
        raise DataCheckError("There are no train rows to split.")

    cutoff_time = instant(quantiles[0].time)
    rank_in_ties = quantiles[0].rank - quantiles[0].copies_before
    id_counts = aggregate(
        train.filter(f"posting_date = {cutoff_time}"), ["id"], copies="count(*)"
    )
    (cutoff_row,) = values_at_ranks(
        id_counts, [], "id", [f"{rank_in_ties}L"], id_bucket("id")
    ).collect()
    if quantiles[0].copies_before + cutoff_row.copies_before == 0:
        raise DataCheckError("No train row precedes the conformal subset.")

    is_before_cutoff = f"posting_date < {cutoff_time} OR (posting_date = {cutoff_time} AND id < {cutoff_row.id}L)"
    return derive(
        train,
        subset=first_matching_label({PROPER_TRAINING: is_before_cutoff}, CONFORMAL),
    )


def build_time_folds(train: DataFrame, num_folds: int) -> list[Fold]:
    """Build expanding-window folds from ``num_folds + 1`` periods with equal row counts.

    Each period after the first is a validation set. Its fold trains on all earlier periods and
    excludes their VINs from validation. Rows with the same timestamp stay in the same period, and
    folds left with no training or validation rows are omitted.
    """
    if num_folds < 1:
        raise ValueError("There must be at least one fold.")
    boundaries = _find_time_quantiles(
        train,
        (fold_number / (num_folds + 1) for fold_number in range(1, num_folds + 1)),
    )
    period_expr = " + ".join(
        ["0", *(f"int(posting_date >= {instant(row.time)})" for row in boundaries)]
    )
    labelled = derive(train, _period=period_expr)
    vin_stats = aggregate(
        labelled.dropna(subset="vin"), ["vin"], _first="min(_period)", asked="count(*)"
    )
    joined = materialize(
        lookup(labelled, vin_stats, ["vin"], ["_first"], demand="asked")
    )

    is_unseen_vin = "coalesce(_first, _period) = _period"
    period_counts = aggregate(
        joined, ["_period"], ads="count(*)", new=f"count_if({is_unseen_vin})"
    )
    folds, fit_count = [], 0
    for fold_number, row_count, validation_count in sorted(period_counts.collect()):
        fit, validation = (
            joined.filter(condition).drop("_period", "_first")
            for condition in (
                f"_period < {fold_number}",
                f"_period = {fold_number} AND {is_unseen_vin}",
            )
        )
        if fit_count and validation_count:
            folds.append(Fold(fold_number, fit, validation))
        fit_count += row_count
    return folds


def approximate_boundaries(
    listings: DataFrame, fractions: SplitFractions = SplitFractions()
) -> DataFrame:
    """Estimate split boundaries from a quantile sketch, with exact row counts at each boundary."""
    probabilities = literals(fractions.starts.values())
    percentile_expr = f"approx_percentile(unix_micros(posting_date), array({probabilities}), {SKETCH_ACCURACY})"
    times = sketch(listings, [], times=percentile_expr).first().times or (None, None)
    return stack(
        listings,
        (
            {
                "split": literal(split),
                "target_share": literal(probability),
                "clean_rows": "count(*)",
                "boundary": instant(time),
                "rows_before": f"count_if(posting_date < {instant(time)})",
                "rows_through": f"count_if(posting_date <= {instant(time)})",
            }
            for (split, probability), time in zip(fractions.starts.items(), times)
        ),
    )


def _assign_vin_splits(vin_stats: DataFrame) -> DataFrame:
    return project(
        vin_stats.filter("vin IS NOT NULL"),
        "vin",
        *(f"{split}_rows" for split in SPLITS),
        kept_split=first_matching_label(
            {split: f"{split}_rows > 0" for split in SPLITS}
        ),
        removed_rows="if(train_rows > 0, calibration_rows, 0)"
        " + if(train_rows + calibration_rows > 0, test_rows, 0)",
    )


def _find_time_quantiles(
    listings: DataFrame, probabilities: Iterable[float]
) -> list[Row]:
    """Return one row per probability, with the exact posting time quantile in ``time``."""
    timestamp_counts = aggregate(listings, ["posting_date"], copies="count(*)")
    ranks = [
        f"floor(copies_total * {literal(probability)}) + 1"
        for probability in probabilities
    ]
    quantiles = values_at_ranks(
        timestamp_counts, [], "posting_date", ranks, hour_bucket("posting_date")
    )
    return (
        derive(quantiles, time="unix_micros(posting_date)")
        .drop("posting_date")
        .collect()
    )
