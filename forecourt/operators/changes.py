"""Diff two snapshots of a table, allowing for duplicate keys and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.sql import struct
from forecourt.operators.frames import aggregate, project, require_columns

# By default, Spark truncates timestamps to milliseconds when serializing to JSON.
_LOSSLESS_TIMESTAMP_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX',"
    " 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def count_changes(
    previous: DataFrame, current: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Count the unchanged, changed, withdrawn and added rows in each group.

    Within each group and key, identical rows are matched first and count as unchanged. The rest are
    paired one-to-one as changed, and unmatched rows count as withdrawn or added. A row that moves
    between groups is therefore withdrawn from one and added to the other. Comparisons are
    null-safe. Row hashes are shuffled instead of full rows, with duplicates aggregated map-side.
    """

    def hash_rows(df: DataFrame, is_new: str) -> DataFrame:
        require_columns(df, [key, *by], "a table to compare")
        digest = f"unhex(md5(to_json({struct(*sorted(df.columns))}, {_LOSSLESS_TIMESTAMP_OPTIONS})))"
        return project(df, *by, key, _digest=digest, _is_new=is_new)

    version_counts = aggregate(
        hash_rows(previous, "false").union(hash_rows(current, "true")),
        [*by, key, "_digest"],
        _old="count_if(NOT _is_new)",
        _new="count_if(_is_new)",
    )
    key_counts = aggregate(
        version_counts,
        [*by, key],
        _same="sum(least(_old, _new))",
        _old="sum(_old)",
        _new="sum(_new)",
    )
    return aggregate(
        key_counts,
        by,
        earlier_rows="sum(_old)",
        unchanged_rows="sum(_same)",
        changed_rows="sum(least(_old, _new) - _same)",
        withdrawn_rows="sum(greatest(_old - _new, 0))",
        added_rows="sum(greatest(_new - _old, 0))",
        current_rows="sum(_new)",
    )
