"""Helpers for comparing a Spark result with its reference SQL or with another result."""

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.definitions import get_sql_definition

TABLES = (
    "listings",
    "listing_files",
    "listing_updates",
    "scored_listings",
    "calibration_scores",
    "posting_dates",
    "explorer_filters",
)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(get_sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema == expected.schema, set(actual.schema) ^ set(expected.schema)
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow with naive UTC timestamps, dropping nullability constraints and metadata."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return pa.table(dict(zip(table.column_names, columns)))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
