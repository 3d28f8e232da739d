"""Report record-level faults that ingestion silently tolerates.

Ingestion never fails on a single record: it pads short records with nulls, ignores extra fields,
and parses a price such as ``12,500`` as null. Cleaning then drops the listing as having no price.
This audit parses the files the same way and tells the supplier what to fix and where.
"""

from pyspark.sql import DataFrame

from forecourt.functions.sql import array, literal, struct
from forecourt.operators.frames import aggregate, derive, project
from forecourt.operators.ranks import running_totals
from forecourt.sources import csv_records
from forecourt.sources.listing_csv import build_cast_expr
from forecourt.sources.schemas import LISTING
from forecourt.sources.scratch import materialize
from forecourt.sources.text_files import TextFiles

FAULT_TYPES = SHORT, OVERLONG, MISQUOTED, UNREADABLE = (
    "short",
    "overlong",
    "misquoted",
    "unreadable",
)

_TYPED_COLUMNS = [name for name in LISTING if build_cast_expr(name) != name]
_FILE_COLUMNS = ["file_path", "file_id"]


def validate_records(source: TextFiles, headers: DataFrame) -> DataFrame:
    """Validate each record of the accepted files and materialize its location and ``faults``."""
    metadata = {name: name for name in (*_FILE_COLUMNS, "column_count")}
    records = csv_records.split_records(
        source, headers, "accepted", _TYPED_COLUMNS, **metadata
    )
    records = derive(records, faults=_build_structural_faults_expr())
    raw_df = csv_records.select_fields(records, _TYPED_COLUMNS, "faults")
    return materialize(
        project(
            raw_df,
            *(f"_origin.file.{name}" for name in _FILE_COLUMNS),
            *("_origin.start", "_origin.place"),
            faults=f"array_compact(concat(faults, {_build_value_faults_expr()}))",
        )
    )


def list_faults(validated: DataFrame) -> DataFrame:
    """Return one row per ``fault``, with its 1-based ``record_number`` and ``field_number``.

    A ``short`` record is reported at its first missing field, and an ``overlong`` one at its first
    extra field. A ``misquoted`` field does not end at its closing quote. An ``unreadable`` field
    has a ``text`` that cannot be parsed as the type of its ``column_name``.
    """
    counts = derive(validated, records="1L", faulty="size(faults)")
    sum_columns = ["records", "faulty"]
    numbered = running_totals(
        counts, ["file_path"], "place", "start", sum_columns, keep="faulty > 0"
    )
    return project(
        numbered,
        *_FILE_COLUMNS,
        "records_before + 1 AS record_number",
        "inline(faults)",
    )


def summarize_faults_by_file(validated: DataFrame, headers: DataFrame) -> DataFrame:
    """Count each accepted file's total records, valid records and records per fault type."""
    accepted = headers.filter("accepted").select(*_FILE_COLUMNS)
    return aggregate(
        validated.select(*_FILE_COLUMNS, "faults").unionByName(
            accepted, allowMissingColumns=True
        ),
        _FILE_COLUMNS,
        record_count="count(faults)",
        sound_records="count_if(array_size(faults) = 0)",
        **{
            f"{fault_type}_records": f"count_if(array_contains(faults.fault, '{fault_type}'))"
            for fault_type in FAULT_TYPES
        },
    )


def _build_structural_faults_expr() -> str:
    width = "_origin.file.column_count"
    short = _build_fault_expr(
        f"size(fields) < {width}", SHORT, "size(fields) + 1", "string(NULL)"
    )
    overlong = _build_fault_expr(
        f"size(fields) > {width}", OVERLONG, f"{width} + 1", f"get(fields, {width})"
    )
    misquoted = _build_fault_expr(
        csv_records.is_misquoted("field"), MISQUOTED, "place + 1", "field"
    )
    return f"concat({array([short, overlong])}, transform(fields, (field, place) -> {misquoted}))"


def _build_value_faults_expr() -> str:
    def build_cast_check(index: int, name: str) -> str:
        cast_failed = f"{name} != '' AND {build_cast_expr(name)} IS NULL"
        return _build_fault_expr(
            cast_failed, UNREADABLE, f"_origin.file.positions[{index}]", name, name
        )

    return array(build_cast_check(*column) for column in enumerate(_TYPED_COLUMNS))


def _build_fault_expr(
    condition: str, fault_type: str, position: str, text: str, column: str | None = None
) -> str:
    name = f"string({literal(column)})"
    entry = struct(
        field_number=position, fault=literal(fault_type), column_name=name, text=text
    )
    return f"if({condition}, {entry}, NULL)"
