"""Read delivered listing CSV files, which vary in column order and may be invalid.

Spark's CSV reader assumes one layout and one line ending for all files, limits the number of
fields, and cannot stop after a header. Headers and records are therefore read as text and split
with Spark SQL, and each file's own header maps its fields to the typed listing columns.
"""

from pyspark.sql import DataFrame

from forecourt.functions.sql import literals
from forecourt.functions.times import parse_posting_time
from forecourt.operators.frames import aggregate, derive, break_codegen_stage, project
from forecourt.sources import csv_records
from forecourt.sources.schemas import LISTING
from forecourt.sources.text_files import TextFiles

# Listing column names as they appear in a CSV header.
HEADER_NAMES = tuple("VIN" if name == "vin" else name for name in LISTING)

# Plain decimals: no exponent, thousands separator, unit or padding.
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?\d+(?:\.0*)?\z",
    "double": r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z",
}

# Extract the file ID from the folder (file_id=17/), falling back to the file name (ads_17.csv).
_FILE_ID_EXPR = (
    r"coalesce(try_cast(regexp_extract(file_path, r'/file_id=(-?\d+)/[^/]*\z') AS bigint),"
    r" try_cast(regexp_extract(file_path, r'(\d+)\.[^/]*\z') AS bigint))"
)

_REQUIRED_COLUMNS_EXPR = f"array({literals(sorted(HEADER_NAMES))})"


def check_headers(files: DataFrame, text_column: str) -> DataFrame:
    """Validate each file's header, taken from the first non-empty line of ``text_column``.

    Adds the header's ``names``, ``column_count``, the sorted ``missing_columns`` and ``accepted``.
    """
    return _with_header_validation(csv_records.with_header_names(files, text_column))


def inspect_files(source: TextFiles) -> DataFrame:
    """Return ``file_path``, ``file_id`` and :func:`check_headers` results, reading only headers."""
    return _with_header_validation(
        derive(csv_records.read_headers(source), file_id=_FILE_ID_EXPR)
    )


def inspect_empty_files(source: TextFiles) -> DataFrame:
    """Return :func:`inspect_files` rows for zero-byte files, without opening any file."""
    empty_headers = derive(
        source.without_content(), names="CAST(array() AS array<string>)"
    )
    return _with_header_validation(derive(empty_headers, file_id=_FILE_ID_EXPR))


def summarize_header_layouts(headers: DataFrame) -> DataFrame:
    """Return one row per distinct header, with its file count and missing and extra columns."""
    layouts = aggregate(
        headers,
        ["names", "column_count", "missing_columns", "accepted"],
        first_file_id="min(file_id)",
        file_count="count(*)",
    )
    return project(
        layouts,
        *("first_file_id", "file_count", "array_join(names, ', ') AS header"),
        *("column_count", "missing_columns"),
        ignored_columns=f"array_join(sort_array(array_except(names, {_REQUIRED_COLUMNS_EXPR})), ', ')",
        accepted="accepted",
    )


def get_rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their missing columns."""
    return project(
        headers.filter("NOT accepted"), "file_id", "file_path", "missing_columns"
    )


def read_records(source: TextFiles, headers: DataFrame) -> DataFrame:
    """Read typed records from the files that :func:`inspect_files` accepted.

    Returns:
        ``file_path``, ``file_id`` and the 21 listing columns. Empty fields, fields missing from a
        short record, and malformed numbers or dates are null.
    """
    metadata = {name: name for name in ("file_path", "file_id")}
    raw_df = csv_records.read_named_fields(
        source, headers, "accepted", HEADER_NAMES, **metadata
    )
    empty_to_null = {name: f"nullif({name}, '')" for name in LISTING}
    df = raw_df.withColumnRenamed("VIN", "vin")
    df = project(df, *(f"_origin.file.{name}" for name in metadata), **empty_to_null)
    return project(
        break_codegen_stage(df),
        *metadata,
        **{name: build_cast_expr(name) for name in LISTING},
    )


def build_cast_expr(column: str) -> str:
    """Build a SQL expression that parses a raw listing column, returning null if malformed."""
    data_type = LISTING[column]
    if column == "posting_date":
        return parse_posting_time(column)
    if data_type == "string":
        return column
    digits = f"substring_index({column}, '.', 1)" if data_type == "bigint" else column
    return f"if({column} RLIKE r'{_NUMBER_PATTERNS[data_type]}', try_cast({digits} AS {data_type}), NULL)"


def _with_header_validation(headers: DataFrame) -> DataFrame:
    return derive(
        headers,
        column_count="size(names)",
        missing_columns=f"array_join(array_except({_REQUIRED_COLUMNS_EXPR}, names), ', ')",
        accepted=f"size(array_except({_REQUIRED_COLUMNS_EXPR}, names)) = 0",
    )
