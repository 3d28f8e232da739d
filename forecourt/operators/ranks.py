"""Running totals, ranks and order statistics that never sort a whole group in one task.

Spark processes each window partition in a single task, regardless of its size. These operators
split the sort order into range buckets instead. One window runs over a group's bucket totals and
another over the rows within each bucket; their sum equals a window over the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from forecourt.functions.numbers import magnitude_bucket
from forecourt.functions.sql import array, struct
from forecourt.operators.frames import aggregate, derive, project
from forecourt.operators.lookups import lookup

_CELL_KEYS = ["_cell_hash", "_cell"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: str,
    amounts: Sequence[str],
    keep: str | None = None,
    coarse_bucket: str | None = None,
) -> DataFrame:
    """Add ``x_before`` (sum of preceding rows) and ``x_total`` (group sum) for each amount ``x``.

    Args:
        keys: Grouping columns. Null is treated as a regular key.
        order: An ``ORDER BY`` list with no ties within a group.
        bucket: An expression that is non-decreasing in that order and has few rows per value.
        keep: A filter predicate on the amounts and the added columns. It is first used to prune
            whole buckets, so it must be true for a bucket if it is true for any row in it.
        coarse_bucket: An expression over ``bucket`` that adds a second level of bucketing, for
            groups that may have too many buckets for one task.
    """
    bucketed = _with_cell(df, struct(*keys), bucket)
    bucket_sums = aggregate(
        bucketed, _CELL_KEYS, **{name: f"sum({name})" for name in amounts}
    )
    buckets = project(bucket_sums, "*", "_cell.*")

    if coarse_bucket:
        cumulative = running_totals(
            buckets, ["owner"], "bucket", coarse_bucket, amounts, keep
        )
        offsets = _with_cell(cumulative, "owner", "bucket")
    else:
        group_window = "PARTITION BY owner ORDER BY bucket"
        offsets = derive(
            buckets,
            **{
                f"{name}_before": _sum_preceding(name, group_window) for name in amounts
            },
            **{
                f"{name}_total": f"sum({name}) OVER ({group_window} {_ALL_ROWS_FRAME})"
                for name in amounts
            },
        )
    if keep:
        # Few buckets pass the filter, so a hash join avoids sorting the rows of pruned buckets.
        offsets = offsets.filter(keep).hint("shuffle_hash")

    bucket_window = f"PARTITION BY _cell_hash, _cell ORDER BY {order}"
    totals = derive(
        bucketed.join(offsets.drop("owner", "bucket", *amounts), _CELL_KEYS),
        **{
            f"{name}_before": f"{name}_before + {_sum_preceding(name, bucket_window)}"
            for name in amounts
        },
    ).drop(*_CELL_KEYS)
    return totals.filter(keep) if keep else totals


def values_at_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Sequence[str],
    bucket: str | None = None,
    totals: Sequence[str] = (),
    coarse_bucket: str | None = None,
) -> DataFrame:
    """Select the rows of a frequency table at the given ranks within each group.

    Args:
        value_counts: One row per group and distinct value, with its frequency in ``copies``.
        ranks: Expressions over ``copies_total``, the group size. Rank 1 is the smallest value.
        bucket, coarse_bucket: See :func:`running_totals`. The default suits numeric values.
        totals: Additional columns to sum per group, as ``<column>_total``.

    Returns:
        One row per group and rank, with ``rank`` and ``slot``, its 0-based index in ``ranks``.
    """
    rank_array = array(ranks)
    covers_rank = "rank > copies_before AND rank <= copies_before + copies"
    matched = running_totals(
        value_counts,
        keys,
        order=value_col,
        bucket=bucket or magnitude_bucket(value_col),
        amounts=["copies", *totals],
        keep=f"exists({rank_array}, rank -> {covers_rank})",
        coarse_bucket=coarse_bucket,
    )
    return matched.selectExpr("*", f"posexplode({rank_array}) AS (slot, rank)").filter(
        covers_rank
    )


def descending_ranks(
    df: DataFrame, value_col: str, rank_col: str, dense: bool = False
) -> DataFrame:
    """Return each distinct non-null value with its frequency (``copies``) and descending rank.

    The rank is 1 plus the number of rows with a larger value or, if ``dense``, 1 plus the number
    of larger distinct values.
    """
    counts = aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        [value_col],
        copies="count(*)",
        step="1L" if dense else "count(*)",
    )
    totals = running_totals(
        counts, [], f"{value_col} DESC", f"-{magnitude_bucket(value_col)}", ["step"]
    )
    return project(totals, value_col, "copies", **{rank_col: "step_before + 1"})


def with_descending_rank(
    df: DataFrame, value_col: str, rank_col: str, dense: bool = False
) -> DataFrame:
    """Add the global rank of each row's value; see :func:`descending_ranks`."""
    return lookup(
        df,
        descending_ranks(df, value_col, rank_col, dense),
        [value_col],
        [rank_col],
        "copies",
    )


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a 1-based ``position``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles at most
    ``n`` rows even for the largest group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {n}")


def _with_cell(df: DataFrame, group_key: str, bucket: str) -> DataFrame:
    # The struct makes the join null-safe; the hash lets sorts compare a single number.
    cell_key = struct(owner=group_key, bucket=bucket)
    return derive(df, _cell=cell_key, _cell_hash=f"xxhash64({cell_key})")


def _sum_preceding(column: str, window: str) -> str:
    return f"coalesce(sum({column}) OVER ({window} {_PRECEDING_ROWS_FRAME}), 0)"
