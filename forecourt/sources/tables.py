"""Readers for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import DataCheckError, MissingColumnsError, MissingInputError
from forecourt.functions.sql import array, literal, quoted, struct
from forecourt.operators.frames import aggregate, derive, project, require_columns
from forecourt.operators.ranks import running_totals
from forecourt.sources import csv_records, exports, files, listing_csv
from forecourt.sources.schemas import LISTING
from forecourt.sources.scratch import materialize
from forecourt.sources.store import publish_csv, read_table, versions
from forecourt.sources.text_files import TextFiles

_CSV_GLOB = "*.{csv,CSV,csv.gz,csv.bz2}"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from a data folder."""
    return read_table(spark, table_path(data_dir, name))


def compute_table_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files at a path to detect changes."""
    files.require_path(spark, path)
    files_df = spark.read.load(
        files.escape(path), "binaryFile", recursiveFileLookup=True
    )
    digest = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return project(files_df, digest=digest).first().digest


def read_with_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Read a stored table, or read a CSV file or folder and cast the columns in ``schema``."""
    if contains_csv(spark, path) and not versions(spark, path):
        return read_csv(spark, path, schema, strict).drop("_origin")
    return read_table(spark, path)


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a folder containing CSV files."""
    if exports.is_single_file(path):
        return files.exists(spark, path)
    return bool(files.glob(spark, path, _CSV_GLOB))


def save_extract(df: DataFrame, path: str) -> DataFrame:
    """Write CSV and read it back: a single file for a ``.csv`` path, otherwise a table version."""
    if not exports.is_single_file(path):
        return publish_csv(df, path)
    exports.export_csv({path: df})
    return read_with_schema(df.sparkSession, path, dict(df.dtypes))


def read_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Read a CSV file or folder, such as an export, with parallelism that scales with its size.

    Every header must have the same names, in any order. Columns in ``schema`` are cast to their
    types, with null for invalid values, and the others remain strings. ``_origin`` is added for
    :func:`with_record_numbers`. Incomplete exports are rejected.

    Args:
        strict: Raise on an invalid value instead, reporting it with its file and column.
    """
    source = TextFiles.at(
        spark, path, _CSV_GLOB if files.is_folder(spark, path) else "*"
    )
    exports.require_complete_export(spark, path)
    headers = csv_records.read_headers(source)
    has_header = "size(names) > 0"
    layouts = aggregate(
        derive(
            headers.filter(has_header), name_set="sort_array(array_distinct(names))"
        ),
        ["name_set"],
        file_path="min(file_path)",
        names="array_distinct(min_by(names, file_path))",
    ).take(2)
    if not layouts:
        raise MissingInputError(f"There is no CSV header at {path}")
    if len(layouts) > 1:
        first_path, second_path = (layout.file_path for layout in layouts)
        raise DataCheckError(
            f"The columns of {first_path} differ from those of {second_path}."
        )

    names = layouts[0].names
    raw_df = csv_records.read_named_fields(
        source, headers, has_header, names, path="file_path"
    )
    typed_columns = (name for name in names if name in schema)
    cast_exprs = {
        name: f"try_cast({quoted(name)} AS {schema[name]})" for name in typed_columns
    }
    if strict and cast_exprs:
        _require_valid_casts(raw_df, cast_exprs)
    return derive(raw_df, **cast_exprs)


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Replace ``_origin`` with a 1-based ``record_number`` that continues across CSV files.

    This shuffles the records, so select only the required columns first.
    """
    split = struct(path="_origin.file.path", start="_origin.start")
    with_positions = derive(
        records, _split=split, _place="_origin.place", _one="1L"
    ).drop("_origin")
    numbered = running_totals(
        materialize(with_positions), [], "_place", "_split", ["_one"]
    )
    output_columns = (quoted(name) for name in records.columns if name != "_origin")
    return project(numbered, *output_columns, record_number="_one_before + 1")


def read_raw_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw listings from a table or one ``.csv`` file; raise if a required column is missing."""
    if path.endswith(".csv"):
        return read_listing_file(spark, path)
    listings = read_table(spark, path)
    if "VIN" in listings.columns:
        listings = listings.withColumnRenamed("VIN", "vin")
    require_columns(listings, LISTING, path)
    return listings


def load_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listings from a data folder."""
    return read_raw_listings(spark, table_path(data_dir, "listings"))


def read_listing_file(spark: SparkSession, path: str) -> DataFrame:
    """Read raw listings from a CSV file of any size; raise if it or a required column is missing."""
    source = TextFiles.at(spark, path)
    headers = listing_csv.inspect_files(source)
    rejected = headers.filter("NOT accepted").first()
    if rejected:
        raise MissingColumnsError(
            f"Required columns are missing from {rejected.file_path}: {rejected.missing_columns}"
        )
    # Materialize to parse only once, since jobs read the raw listings several times.
    records = listing_csv.read_records(source, headers)
    return materialize(records.drop("file_path", "file_id"))


def _require_valid_casts(raw_df: DataFrame, cast_exprs: Mapping[str, str]) -> None:
    """Raise ``DataCheckError`` if a non-empty string casts to null."""

    def build_cast_check(name: str) -> str:
        details = struct(name=literal(name), text=quoted(name))
        return (
            f"if({quoted(name)} != '' AND {cast_exprs[name]} IS NULL, {details}, NULL)"
        )

    failures_expr = f"inline(array_compact({array(map(build_cast_check, cast_exprs))}))"
    if failure := project(raw_df, "_origin.file.path", failures_expr).first():
        raise DataCheckError(
            f"{failure.text[:80]!r} in {failure.path} is not a valid {failure.name}."
        )
