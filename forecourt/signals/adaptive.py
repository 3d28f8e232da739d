"""Adaptive conformal intervals that track a target coverage (Gibbs and Candès, 2021).

Each day's level depends on the previous day's coverage, so a naive approach needs one job per day.
Instead, one job measures all days at once, probing residual ranks around an estimate for each. The
recurrence is then replayed over those measurements, interpolating where needed, to refine the
estimates. This repeats until every day has been measured at exactly its required rank. Each job
resolves at least one more day, and in practice the search converges in a few iterations.
"""

import math
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.errors import DataCheckError
from forecourt.functions.numbers import magnitude_bucket
from forecourt.listings.features import POSTING_DAY
from forecourt.operators.frames import (
    aggregate,
    derive,
    create_local_dataframe,
    project,
)
from forecourt.operators.ranks import running_totals
from forecourt.session import run_concurrently
from forecourt.signals.conformal import covers, residual_counts
from forecourt.sources.scratch import materialize

TARGET_COVERAGE = 0.9
STEP_SIZE = 0.5
LOWEST_LEVEL, HIGHEST_LEVEL = 0.5, 0.999

# Probe every rank within this distance of the estimate, then at power-of-two offsets.
_DENSE_PROBE_STEPS = 16
# Consecutive ranks are bucketed into this many pages so the range lookup can use an equi-join.
_RANK_PAGES = 65_536


class _Measurement(NamedTuple):
    quantile: float
    coverage: float


class _Step(NamedTuple):
    day: date
    level: float
    rank: int


def adapt_by_day(scored: DataFrame, calibration_scores: DataFrame) -> DataFrame:
    """Return the working level, interval half-width and coverage for each posting day.

    Args:
        scored: Ads with a finite ``price`` and ``prediction`` and a ``posting_date``.
    """
    spark = scored.sparkSession
    (ads, ads_per_day), (residuals, num_residuals) = run_concurrently(
        spark,
        lambda: _group_ads_by_day(scored),
        lambda: _rank_residuals(calibration_scores),
    )

    measurements: dict[date, dict[int, _Measurement]] = {
        day: {} for day in sorted(ads_per_day)
    }
    while True:
        steps = _replay_recurrence(measurements, num_residuals)
        pending_steps = [
            step for step in steps if step.rank not in measurements[step.day]
        ]
        if not pending_steps:
            break
        probes = [
            (step.day, rank)
            for step in steps
            if step.day >= pending_steps[0].day
            for rank in _generate_probe_ranks(step.rank, num_residuals)
            - measurements[step.day].keys()
        ]
        for day, rank, *measurement in _measure_coverage(
            ads, residuals, num_residuals, probes
        ):
            measurements[day][rank] = _Measurement(*measurement)

    return create_local_dataframe(
        spark,
        "posting_day date, listing_count bigint, working_level double, quantile double,"
        " empirical_coverage double",
        (
            (day, ads_per_day[day], level, *measurements[day][rank])
            for day, level, rank in steps
        ),
    )


def _group_ads_by_day(scored: DataFrame) -> tuple[DataFrame, dict[date, int]]:
    ads = materialize(project(scored, "price", "prediction", day=POSTING_DAY))
    return ads, dict(aggregate(ads, ["day"], ads="count(*)").collect())


def _rank_residuals(scores: DataFrame) -> tuple[DataFrame, int]:
    counts = residual_counts(scores).filter("copies > 0").drop("skipped")
    bucket = magnitude_bucket("residual")
    ranked = materialize(running_totals(counts, [], "residual", bucket, ["copies"]))
    first_row = ranked.first()
    if first_row is None:
        raise DataCheckError("No calibration row has both a price and a prediction.")
    return ranked, first_row.copies_total


def _replay_recurrence(
    measurements: dict[date, dict[int, _Measurement]], num_residuals: int
) -> list[_Step]:
    """Replay the daily level updates. They are exact up to the first unmeasured rank."""
    steps, level = [], TARGET_COVERAGE
    for day, by_rank in measurements.items():
        rank = min(num_residuals, math.ceil((num_residuals + 1) * level) + 1)
        steps.append(_Step(day, level, rank))
        if rank in by_rank:
            coverage = by_rank[rank].coverage
        elif ranks := sorted(by_rank):
            coverage = float(
                np.interp(rank, ranks, [by_rank[r].coverage for r in ranks])
            )
        else:
            coverage = TARGET_COVERAGE
        level += STEP_SIZE * (TARGET_COVERAGE - coverage)
        level = min(max(level, LOWEST_LEVEL), HIGHEST_LEVEL)
    return steps


def _generate_probe_ranks(estimated_rank: int, max_rank: int) -> set[int]:
    offsets = [
        *range(_DENSE_PROBE_STEPS),
        *(2**power for power in range(max_rank.bit_length())),
    ]
    return {
        min(max(estimated_rank + sign * offset, 1), max_rank)
        for offset in offsets
        for sign in (-1, 1)
    }


def _measure_coverage(
    ads: DataFrame,
    residuals: DataFrame,
    num_residuals: int,
    probes: list[tuple[date, int]],
) -> list[tuple[date, int, float, float]]:
    """Return the residual and the resulting coverage for each ``(day, rank)`` probe.

    Only the probes, at most about a hundred per day, are broadcast or collected.
    """
    page_size = num_residuals // _RANK_PAGES + 1
    probes_df = derive(
        create_local_dataframe(ads.sparkSession, "day date, rank bigint", probes),
        page=f"rank div {page_size}",
    )
    pages = f"sequence(copies_before div {page_size}, (copies_before + copies) div {page_size})"
    half_widths = (
        derive(residuals, page=f"explode({pages})")
        .join(broadcast(probes_df), "page")
        .filter("rank > copies_before AND rank <= copies_before + copies")
        .select("day", "rank", "residual")
    )
    return aggregate(
        ads.join(broadcast(half_widths), "day"),
        ["day", "rank", "residual"],
        coverage=f"count_if({covers('residual')}) / count(*)",
    ).collect()
