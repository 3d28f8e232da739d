"""Recover delivered files that were rejected only because of their header.

Ingestion requires every listing column under its exact name. Many rejected files just use a variant
such as ``vin`` or ``Paint Color``, or omit a column that is often empty anyway. Their headers are
repaired here as DataFrame rows, and the files themselves are then read unmodified.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from forecourt.functions.sql import literals
from forecourt.operators.frames import aggregate, derive, project
from forecourt.sources.listing_csv import HEADER_NAMES

_SEPARATORS = r"[\x09-\x0D\x20\xA0_.-]"
_FINDING_COLUMNS = [
    "renamed_columns",
    "empty_columns",
    "ambiguous_columns",
    "missing_columns",
]


def repair_headers(
    headers: DataFrame,
    aliases: Mapping[str, str] = {},
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Revalidate rejected files after mapping their header ``names`` to the canonical names.

    A header name matches a missing column if it equals that column or one of its ``aliases``,
    ignoring case, whitespace, dots, hyphens and underscores. Ambiguous matches are not resolved:
    if two names match the same missing column, the file stays rejected.

    Returns:
        One row per rejected file, with its new ``accepted`` flag and four sorted lists as strings:
        ``renamed_columns`` (e.g. ``vin -> VIN``), ``empty_columns`` (absent ``optional_columns``),
        and the ``ambiguous_columns`` and ``missing_columns`` that still prevent loading it.
    """
    if unknown := sorted({*aliases.values(), *optional_columns} - set(HEADER_NAMES)):
        raise ValueError(f"These are not working columns: {', '.join(unknown)}")
    lookup_expr = f"map({literals(text for pair in _build_column_lookup(aliases).items() for text in pair)})"
    normalized_name = f"lower(regexp_replace(name, r'{_SEPARATORS}', ''))"
    rejected = derive(
        headers.filter("NOT accepted"),
        meant=f"transform(names, name -> try_element_at({lookup_expr}, {normalized_name}))",
        lacking=f"array_except(array({literals(sorted(HEADER_NAMES))}), names)",
    )

    def filter_missing_by_match_count(comparison: str) -> str:
        return f"filter(lacking, wanted -> size(filter(meant, one -> one = wanted)) {comparison})"

    optional_expr = f"array({literals(['', *optional_columns])})"
    classified = derive(
        rejected,
        found=filter_missing_by_match_count("= 1"),
        ambiguous=filter_missing_by_match_count("> 1"),
        empty=f"array_intersect({filter_missing_by_match_count('= 0')}, {optional_expr})",
        missing=f"array_except({filter_missing_by_match_count('= 0')}, {optional_expr})",
    )
    rename_expr = (
        "concat(element_at(names, int(array_position(meant, wanted))), ' -> ', wanted)"
    )
    finding_exprs = [
        f"transform(found, wanted -> {rename_expr})",
        "empty",
        "ambiguous",
        "missing",
    ]
    return project(
        classified,
        *("file_path", "file_id"),
        names="zip_with(names, meant, (name, one) -> if(array_contains(found, one), one, name))",
        **{
            name: f"array_join({expr}, ', ')"
            for name, expr in zip(_FINDING_COLUMNS, finding_exprs)
        },
        accepted="size(ambiguous) + size(missing) = 0",
    )


def summarize_repairs(repaired_headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's :func:`repair_headers` findings, ``recovered`` flag and record count."""
    counts = aggregate(records, ["file_path"], record_count="count(*)")
    return project(
        repaired_headers.join(counts, "file_path", "left"),
        *("file_path", "file_id", *_FINDING_COLUMNS),
        recovered="accepted",
        record_count="coalesce(record_count, 0)",
    )


def _build_column_lookup(aliases: Mapping[str, str]) -> dict[str, str]:
    """Map each normalized name (lowercase, no separators) to its canonical column name."""
    lookup: dict[str, str] = {}
    for name, column in (*zip(HEADER_NAMES, HEADER_NAMES), *aliases.items()):
        existing = lookup.setdefault(re.sub(_SEPARATORS, "", name).lower(), column)
        if existing != column:
            raise ValueError(f"'{name}' cannot stand for both {existing} and {column}.")
    return lookup
