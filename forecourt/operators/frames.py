"""Helpers for DataFrame transformations that define columns as SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from forecourt.errors import MissingColumnsError
from forecourt.functions.sql import array, literal, literals, quoted, struct


def require_columns(rows: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists any missing columns in sorted order."""
    if missing := ", ".join(sorted(set(columns) - set(rows.columns))):
        raise MissingColumnsError(
            f"Required columns are missing from {table_name}: {missing}"
        )


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select the given columns, followed by the named expressions."""
    return rows.selectExpr(*columns, *_alias_expressions(expressions))


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, preserving column order like ``withColumns``."""
    if expressions.keys().isdisjoint(rows.columns):
        return project(rows, "*", **expressions)
    return project(rows, **{name: quoted(name) for name in rows.columns} | expressions)


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Compute the named aggregates per key, or globally if ``keys`` is empty."""
    if not keys:
        return project(rows, **aggregates)
    return rows.groupBy(*keys).agg(*map(expr, _alias_expressions(aggregates)))


def stack(
    rows: DataFrame, variants: Iterable[Mapping[str, str]], *columns: str
) -> DataFrame:
    """Explode each row into one row per variant, with ``columns`` followed by its fields."""
    return rows.selectExpr(
        *columns, f"inline({array(struct(**fields) for fields in variants)})"
    )


def melt(rows: DataFrame, features: Mapping[str, str], *columns: str) -> DataFrame:
    """Unpivot the named expressions into ``feature`` and ``value`` columns."""
    variants = (
        {"feature": literal(name), "value": value} for name, value in features.items()
    )
    return stack(rows, variants, *columns)


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen stage for subsequent transformations.

    The JVM does not JIT-compile methods larger than 8 kB, a limit that long join chains and wide
    projections exceed. This ``coalesce`` ends the generated method without merging any partitions.
    """
    return rows.coalesce(2**31 - 1)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid running Python tasks."""
    names = [field.split()[0] for field in schema.split(",")]
    columns = list(zip(*rows)) or [()] * len(names)
    return spark.createDataFrame(pa.table(dict(zip(names, map(list, columns)))), schema)


def with_all_labels(
    summary: DataFrame, labels: Mapping[str, Sequence[str]], zeros: Sequence[str]
) -> DataFrame:
    """Reindex a summary to one row per combination of labels, in the order listed.

    Missing combinations are filled with 0 in the ``zeros`` columns and null elsewhere. The
    summary has at most one row per combination, which bounds the broadcast size.
    """
    grid = summary.sparkSession.range(1, numPartitions=1).select()
    for column, values in labels.items():
        grid = derive(grid, **{column: f"explode(array({literals(values)}))"})
    return grid.join(broadcast(summary), list(labels), "left").fillna(0, list(zeros))


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
