"""Export plain CSV to stable paths, for tools that cannot read versioned tables.

A path ending in ``.csv`` is written as a single file, preserving row order. Any other path becomes
a folder of ``part-00000.csv``, ``part-00001.csv`` and so on, each with a header. A rerun overwrites
those files and truncates stale ones to just the header; other files are not touched. A
:class:`DayPartitionedTable` has part files for each day, so days can be overwritten individually.

Spark writes the files to a hidden staging folder next to their destination, so committing only
renames them. One commit record lists the renames for all tables exported together. A marker at each
path (``_export.json`` in a folder, or ``_<name>.csv_export.json`` next to a file) points to that
record and stores whether it is ``finished``. This lets readers detect an interrupted export and
lets the next export complete it.
"""

import csv
import io
import json
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import MissingInputError
from forecourt.functions.numbers import finite_or_null
from forecourt.functions.sql import literal, literals, quoted
from forecourt.operators.frames import derive, project, stack
from forecourt.session import default_settings, run_concurrently
from forecourt.sources import files, store

MARKER = "_export.json"

# A day-partitioned write skips the shuffle if its part files would average more rows than this.
MIN_PART_ROWS = 1_000
_ROWS_PER_WRITER = 2_000_000
# Keeping one writer open per day avoids a sort. Above this limit, Spark falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}

_WRITTEN_PART = re.compile(r"/part-(\d+)-[^/]*c(\d+)\.csv\Z")
_WRITTEN_DAY = re.compile(r"/_day=([^/]+)/[^/]+\Z")
_EXPORTED_PART = re.compile(r"/part-(?:([+-]?\d+-\d\d-\d\d|undated)-)?\d{5,}\.csv\Z")


class DayPartitionedTable(NamedTuple):
    """A table to export partitioned by a date ``column``, e.g. as ``part-2021-01-09-00000.csv``.

    When the partitions are large, each task writes its own part file per day without a shuffle.
    Otherwise the table is rebalanced by day, so a small partition produces one file and adaptive
    query execution splits a skewed one across tasks.

    Attributes:
        changed: The :func:`format_day_label` value of each day changed since the last export. Only
            those days are overwritten, unless the columns or the partition column have changed.
    """

    rows: DataFrame
    column: str
    changed: Collection[str] | None = None


class _StagedExport(NamedTuple):
    """One table's entry in a commit record: its file renames and the commit it supersedes."""

    path: str
    workspace: str
    moves: dict[str, str]
    replaces: str | None
    layout: Sequence[str | None] = ()
    days: Sequence[str] = ()


def export_csv(tables: Mapping[str, DataFrame | DayPartitionedTable]) -> None:
    """Export each table to its path. If any table fails to stage, nothing is overwritten."""
    if any(
        is_single_file(path) and isinstance(table, DayPartitionedTable)
        for path, table in tables.items()
    ):
        raise ValueError("An export by day needs a folder, not a single file.")
    first = next(iter(tables.values()))
    spark = (
        first.rows if isinstance(first, DayPartitionedTable) else first
    ).sparkSession
    paths = [files.qualify_path(spark, path) for path in tables]
    if len(set(paths)) < len(paths):
        raise ValueError("Each table needs a path of its own.")
    for path in paths:
        if files.exists(spark, path) and files.is_folder(spark, path) == is_single_file(
            path
        ):
            raise ValueError(
                f"A file and a folder cannot replace one another at {path}"
            )
        recover_interrupted_export(spark, path)

    workspaces = [files.Workspace(spark, _output_folder(path)) for path in paths]
    commit_path = files.join(workspaces[0].path, "commit.json")
    jobs = zip(tables.values(), paths, (workspace.path for workspace in workspaces))
    with ExitStack() as cleanup:
        for workspace in workspaces:
            cleanup.callback(workspace.remove)
        staged = run_concurrently(spark, *(partial(_stage_table, *job) for job in jobs))
        files.write_text(spark, commit_path, json.dumps(staged))
        # Defer cleanup: recovering an interrupted commit requires the staged files.
        deferred_cleanup = cleanup.pop_all()
    _apply_commit(spark, commit_path)
    deferred_cleanup.close()


def is_single_file(path: str) -> bool:
    """Return whether an export to this path is a single file rather than a folder."""
    return path.lower().endswith(".csv")


def recover_interrupted_export(spark: SparkSession, path: str) -> None:
    """Complete any interrupted commit at this path, including all other tables in that commit."""
    marker = _read_marker(spark, path)
    if marker and not marker["finished"] and files.exists(spark, marker["commit"]):
        _apply_commit(spark, marker["commit"])


def require_complete_export(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if an export to this path is in progress or was interrupted."""
    if not _read_marker(spark, path).get("finished", True):
        raise MissingInputError(f"The export at {path} is not finished; run it again.")


def format_day_label(day: str) -> str:
    """Build a SQL expression that formats a date for use in part file names."""
    return f"coalesce(string(date({day})), 'undated')"


def parse_day_label(file_path: str) -> str:
    """Build a SQL expression that extracts a part file's day label, or '' if unpartitioned."""
    return f"regexp_extract({file_path}, {literal(_EXPORTED_PART.pattern)}, 1)"


def get_replaced_days(spark: SparkSession, path: str) -> list[str]:
    """Return the days written by the last export. Readers only need to reload these."""
    return _read_marker(spark, path).get("days", [])


def describe_columns(rows: DataFrame) -> DataFrame:
    """Profile each column: populated row count, total length of strings and min/max of doubles."""
    column_stats = []
    for position, (name, dtype) in enumerate(rows.dtypes, start=1):
        column = quoted(name)
        is_populated = {
            "string": f"{column} != ''",
            "double": f"nanvl({column}, NULL) IS NOT NULL",
        }
        char_count = (
            f"coalesce(sum(length({column})), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )
        finite_value = finite_or_null(column) if dtype == "double" else "double(NULL)"
        column_stats.append(
            {
                "column_name": literal(name),
                "position": literal(position),
                "row_count": "count(*)",
                "filled_rows": f"count_if({is_populated.get(dtype, f'{column} IS NOT NULL')})",
                "character_count": char_count,
                "min_value": f"min({finite_value})",
                "max_value": f"max({finite_value})",
            }
        )
    return stack(rows, column_stats)


def _stage_table(
    table: DataFrame | DayPartitionedTable, path: str, workspace: str
) -> _StagedExport:
    """Write a table to its staging folder and return the renames needed to commit it."""
    rows, partition_col, changed_days = (
        table if isinstance(table, DayPartitionedTable) else (table, None, None)
    )
    spark = rows.sparkSession
    folder = files.join(workspace, "parts")
    marker = _read_marker(spark, path)
    layout = [partition_col, *rows.columns]
    target_days = (
        changed_days
        if marker.get("finished") and marker.get("layout") == layout
        else None
    )
    parts = _write_part_files(
        rows, folder, not is_single_file(path), partition_col, target_days
    )

    def write_header_file(index: int) -> str:
        buffer = io.StringIO()
        header_path = files.join(folder, f"header-{index}")
        csv.writer(buffer, lineterminator="\n").writerow(rows.columns)
        files.write_text(spark, header_path, buffer.getvalue())
        return header_path

    if is_single_file(path):
        moves = {files.join(folder, "whole"): path}
        files.concatenate(spark, [write_header_file(0), *parts], *moves)
    else:
        moves = _assign_final_names(parts, path)
        existing = set(
            filter(_EXPORTED_PART.search, files.glob(spark, path, "part-*.csv"))
        )
        to_overwrite = {
            part
            for part in existing
            if target_days is None or _day(part) in target_days
        }
        if not (moves or existing):
            to_overwrite.add(files.join(path, "part-00000.csv"))
        to_truncate = sorted(to_overwrite - set(moves.values()))
        moves |= {
            write_header_file(index): part for index, part in enumerate(to_truncate)
        }
    days = sorted(set(filter(None, map(_day, moves.values()))))
    return _StagedExport(path, workspace, moves, marker.get("commit"), layout, days)


def _write_part_files(
    rows: DataFrame,
    folder: str,
    header: bool,
    partition_col: str | None,
    target_days: Collection[str] | None,
) -> list[str]:
    """Write the rows as CSV, limited to ``target_days`` if given, and list the files in order."""
    if partition_col:
        day_filter = (
            "true"
            if target_days is None
            else f"_day IN ({literals(['', *target_days])})"
        )
        rows = _repartition_for_write(
            derive(rows, _day=format_day_label(quoted(partition_col))).filter(
                day_filter
            )
        )
    options = store.CSV_WRITE_OPTIONS | {"header": header, "compression": "none"}
    with default_settings(
        rows.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_col else {}
    ):
        rows.write.save(
            folder, "csv", partitionBy="_day" if partition_col else None, **options
        )
    parts = files.glob(
        rows.sparkSession, folder, "_day=*/part-*" if partition_col else "part-*"
    )
    return sorted(parts, key=_parse_task_and_file_number)


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    """Coalesce without a shuffle, or rebalance by ``_day`` if that would create many small files."""
    num_rows, num_days = project(rows, "count(*)", "count(DISTINCT _day)").first()
    num_writers = max(
        2 * rows.sparkSession.sparkContext.defaultParallelism,
        num_rows // _ROWS_PER_WRITER,
    )
    if num_rows > num_writers * num_days * MIN_PART_ROWS:
        return rows.coalesce(num_writers)
    return rows.hint("rebalance", "_day")


def _assign_final_names(parts: Sequence[str], path: str) -> dict[str, str]:
    """Map staged part files to their final paths, numbered from 0 (per day if partitioned)."""
    parts_by_prefix = defaultdict(list)
    for part in parts:
        day_match = _WRITTEN_DAY.search(part)
        parts_by_prefix[f"part-{day_match[1]}" if day_match else "part"].append(part)
    return {
        part: files.join(path, f"{prefix}-{index:05d}.csv")
        for prefix, group in parts_by_prefix.items()
        for index, part in enumerate(group)
    }


def _day(part: str) -> str | None:
    match = _EXPORTED_PART.search(part)
    return match[1] if match else None


def _apply_commit(spark: SparkSession, record: str) -> None:
    """Apply a commit record idempotently, skipping renames that are already done."""
    exports = [
        _StagedExport(*export) for export in json.loads(files.read_text(spark, record))
    ]
    # Skip paths that a later export has already overwritten.
    exports = [
        e
        for e in exports
        if _read_marker(spark, e.path).get("commit") in (e.replaces, record)
    ]

    def write_markers(finished: bool) -> None:
        for export in exports:
            staged_marker = files.join(export.workspace, f"marker-{uuid4().hex}")
            state = dict(
                finished=finished, commit=record, layout=export.layout, days=export.days
            )
            files.write_text(spark, staged_marker, json.dumps(state))
            files.move_over(spark, staged_marker, _marker_path(export.path))

    write_markers(finished=False)
    for export in exports:
        for source, target in export.moves.items():
            if files.exists(spark, source):
                files.move_over(spark, source, target)
    write_markers(finished=True)


def _read_marker(spark: SparkSession, path: str) -> dict:
    marker_path = _marker_path(files.qualify_path(spark, path))
    return (
        json.loads(files.read_text(spark, marker_path))
        if files.exists(spark, marker_path)
        else {}
    )


def _marker_path(path: str) -> str:
    name = f"_{path.rpartition('/')[2]}{MARKER}" if is_single_file(path) else MARKER
    return files.join(_output_folder(path), name)


def _output_folder(path: str) -> str:
    return path.rpartition("/")[0] if is_single_file(path) else path


def _parse_task_and_file_number(part: str) -> tuple[int, ...]:
    return tuple(map(int, _WRITTEN_PART.search(part).groups()))
