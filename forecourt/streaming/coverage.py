"""Monitor prediction interval coverage from separate streams of scores and posting dates.

A stream-stream join would emit every pair of an ID's scores and dates. Instead, each side is
pre-aggregated per ID, by price band or by day, and the aggregates are multiplied, so an ID with a
million rows on both sides produces at most bands times days pairs. The aggregates are kept in
streaming state keyed by small ID ranges, and each micro-batch loads only the ranges it updates.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forecourt.functions.sql import literal, literals, position_in
from forecourt.listings.bands import SEGMENT_PRICE
from forecourt.listings.features import POSTING_DAY
from forecourt.operators.frames import aggregate, derive, project
from forecourt.pricing.evaluation import ABSOLUTE_ERROR
from forecourt.signals.conformal import IS_SCORED, SIGNAL_LEVEL, calibrate, covers
from forecourt.sources import files, store
from forecourt.sources.schemas import POSTING_DATE, SCORED_LISTING
from forecourt.streaming.runner import StreamConfig, read_parquet_stream, run_stream

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDS_PER_RANGE = 4_096

_GROUP_KEYS = ["posting_day", "price_band"]
_SUM_COLUMNS = ["listing_count", "covered_count", "total_error"]
# Aggregates are keyed by the ID's offset in its range (place) and either a day or a nonzero band.
_TALLY_KEYS = ["place", "day", "band"]
_NO_BAND = 0


def monitor_coverage(
    spark: SparkSession,
    scores_path: str,
    calibration_path: str,
    dates_path: str,
    output_path: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Track 90% interval coverage and mean absolute error per posting day and price band."""
    half_width = _load_or_init_half_width(
        spark, calibration_path, files.join(output_path, "calibration")
    )
    writer = store.BatchWriter(spark, output_path)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deltas = project(
            batch_df,
            *_SUM_COLUMNS,
            posting_day="date_from_unix_date(day)",
            price_band=f"elt(band, {literals(SEGMENT_PRICE.labels)})",
            is_new="true",
        )
        if writer.has_batches:
            deltas = deltas.unionByName(derive(writer.read(), is_new="false"))
        sum_exprs = {name: f"sum({name})" for name in _SUM_COLUMNS}
        totals = aggregate(deltas, _GROUP_KEYS, **sum_exprs, is_new="any(is_new)")
        writer.upsert(totals.where("is_new").drop("is_new"), batch_id, _GROUP_KEYS)

    scores = read_parquet_stream(spark, scores_path, SCORED_LISTING, pace).where(
        IS_SCORED
    )
    dates = read_parquet_stream(spark, dates_path, POSTING_DATE, pace).where(
        "posting_date IS NOT NULL"
    )
    events = scores.unionByName(dates, allowMissingColumns=True)
    run_stream(
        _compute_coverage_deltas(events.dropDuplicates(), half_width),
        process_batch,
        output_path,
        pace,
    )
    return derive(
        writer.read(),
        empirical_coverage="covered_count / listing_count",
        mae="total_error / listing_count",
    ).drop("total_error")


def _load_or_init_half_width(spark: SparkSession, scores_path: str, path: str) -> float:
    """Calibrate the half-width on the first run and reuse it, so all counts share one interval."""
    if store.versions(spark, path):
        return store.read_table(spark, path).first().quantile
    calibration = calibrate(store.read_table(spark, scores_path), [SIGNAL_LEVEL])
    store.publish_table(calibration.as_table(spark), path)
    return calibration.quantiles[0]


def _compute_coverage_deltas(events: DataFrame, half_width: float) -> DataFrame:
    """Stream deltas per ``day`` and ``band`` from score-date pairs with at least one new side."""
    band = position_in(SEGMENT_PRICE.labels, SEGMENT_PRICE.label("price"))
    metrics = project(
        events,
        id_range=f"id - pmod(id, {IDS_PER_RANGE})",
        place=f"pmod(id, {IDS_PER_RANGE})",
        day=f"coalesce(unix_date({POSTING_DAY}), 0)",
        band=f"coalesce({band}, {_NO_BAND})",
        listing_count="1L",
        covered_count=f"bigint({covers(literal(half_width))} IS TRUE)",
        total_error=f"coalesce({ABSOLUTE_ERROR}, 0)",
    )
    # Pre-aggregate before the shuffle so a skewed ID does not send all its rows to one task.
    partial_sums = metrics.mapInPandas(
        lambda frames: (
            _sum_by_keys(pdf, ["id_range", *_TALLY_KEYS]) for pdf in frames
        ),
        metrics.schema,
    )
    return partial_sums.groupBy("id_range").applyInPandasWithState(
        _pair_up,
        "day int, band int, listing_count bigint, covered_count bigint, total_error double",
        "tallies binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _pair_up(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    columns = [*_TALLY_KEYS, *_SUM_COLUMNS]
    state_array = np.frombuffer(state.get[0] if state.exists else b"").reshape(
        -1, len(columns)
    )
    previous_sums = pd.DataFrame(state_array, columns=columns)
    batch_sums = _sum_by_keys(pd.concat(frames), _TALLY_KEYS).astype(float)
    updated_sums = _sum_by_keys(pd.concat([previous_sums, batch_sums]), _TALLY_KEYS)
    state.update((updated_sums.to_numpy().tobytes(),))

    for score_side, date_side in (
        (batch_sums, updated_sums),
        (previous_sums, batch_sums),
    ):
        dates = date_side.loc[
            date_side.band == _NO_BAND, ["place", "day", "listing_count"]
        ]
        scores = score_side[score_side.band != _NO_BAND].drop(columns="day")
        pairs = scores.merge(
            dates.rename(columns={"listing_count": "dates"}), on="place"
        )
        if len(pairs):
            pairs[_SUM_COLUMNS] = pairs[_SUM_COLUMNS].mul(pairs.dates, axis=0)
            yield _sum_by_keys(pairs, ["day", "band"])


def _sum_by_keys(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return pdf.groupby(keys, as_index=False, sort=False)[_SUM_COLUMNS].sum()
