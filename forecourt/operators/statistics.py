"""Scalable grouped statistics: exact medians, counts, means and sketches.

Spark's ``median`` keeps every distinct value of a group in one task's memory. :func:`summarise`
instead builds a frequency table, which aggregates map-side and distributes a large group across
all tasks, and then finds the middle ranks in that table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from forecourt.functions.numbers import magnitude_bucket
from forecourt.functions.sql import array
from forecourt.operators.frames import aggregate, derive, project
from forecourt.operators.ranks import values_at_ranks

MAX_SKETCHING_TASKS = 4_096

_FINE_PARTS = 2**16

# The two middle ranks of a group, which are equal when the group size is odd.
_MIDDLE_RANKS = ("(copies_total + 1) div 2", "copies_total div 2 + 1")


class Statistic(NamedTuple):
    """An aggregate over one numeric expression. Null and NaN values are ignored."""

    measure: str
    formula: str


def count(measure: str) -> Statistic:
    """Count the values that are neither null nor NaN."""
    return Statistic(measure, "coalesce(max(copies_total) {own}, 0)")


def count_true(condition: str) -> Statistic:
    """Count the rows that satisfy a condition."""
    return Statistic(condition, "coalesce(bigint(max(_sum_total) {own}), 0)")


def mean(measure: str) -> Statistic:
    """Compute the arithmetic mean or, for a condition, the fraction of rows that satisfy it."""
    return Statistic(measure, "max(_sum_total / copies_total) {own}")


def root_mean_square(measure: str) -> Statistic:
    """Compute the square root of the mean of the squared values."""
    return Statistic(measure, "sqrt(max(_squares_total / copies_total) {own})")


def median(measure: str) -> Statistic:
    """Compute the exact median, averaging the two middle values if the count is even."""
    return Statistic(measure, "avg(_value) {own}")


def summarise(
    rows: DataFrame,
    keys: Sequence[str],
    /,
    weight: str = "1",
    clustered: bool = False,
    **statistics: Statistic,
) -> DataFrame:
    """Compute the named statistics per key, or globally if ``keys`` is empty.

    Null is treated as a regular key. ``weight`` is each row's frequency weight. Set ``clustered``
    to add a second, much finer level of buckets for values concentrated in a narrow range, such
    as coordinates within one town.
    """
    measures = list(
        dict.fromkeys(statistic.measure for statistic in statistics.values())
    )
    value_array = array(f"double({measure})" for measure in measures)
    values = project(
        rows, *keys, f"posexplode({value_array}) AS (_measure, _value)", _weight=weight
    )
    value_counts = aggregate(
        values.filter("_value IS NOT NULL AND NOT isnan(_value)"),
        [*keys, "_measure", "_value"],
        copies="sum(_weight)",
    )
    median_rows = values_at_ranks(
        derive(
            value_counts, _sum="_value * copies", _squares="_value * _value * copies"
        ),
        [*keys, "_measure"],
        "_value",
        _MIDDLE_RANKS,
        bucket=magnitude_bucket("_value", _FINE_PARTS if clustered else 1),
        totals=["_sum", "_squares"],
        coarse_bucket=f"floor(bucket / {_FINE_PARTS})" if clustered else None,
    )
    aggregates = {
        name: formula.format(own=f"FILTER (WHERE _measure = {measures.index(measure)})")
        for name, (measure, formula) in statistics.items()
    }
    return aggregate(median_rows, keys, **aggregates)


def sketch(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Aggregate with mergeable sketches, such as ``approx_percentile``.

    Each task emits one sketch per group, and a single task merges all sketches for a group. The
    input is therefore coalesced to cap the number of sketches to merge.
    """
    return aggregate(rows.coalesce(MAX_SKETCHING_TASKS), keys, **aggregates)
