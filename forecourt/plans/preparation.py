"""Jobs that ingest, validate, clean and split the listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.listings import quality, splits
from forecourt.listings.cleaning import OPTIONAL_CATEGORIES, clean_listings
from forecourt.operators.frames import project, require_columns
from forecourt.plans.reports import log, log_summary
from forecourt.session import run_concurrently
from forecourt.sources import files, header_repairs, listing_csv, record_faults, store
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_raw_listings
from forecourt.sources.text_files import TextFiles

# Common supplier aliases for the working columns.
COMMON_ALIASES = (
    "make=manufacturer",
    "mileage=odometer",
    "latitude=lat",
    "longitude=long",
)

# Each Parquet row group is read by one task, and at the default size one can hold an entire split.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**22}


def check_deliveries(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Report the header layouts in a directory of listing CSV files without loading any records.

    Publishes the list of files that would be rejected, with their missing columns.
    """
    inspected = listing_csv.inspect_files(TextFiles.at(spark, input_path))
    store.publish_table(listing_csv.get_rejected_files(inspected), output_path)
    return listing_csv.summarize_header_layouts(inspected)


def ingest_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load a directory of listing CSV files into one typed table.

    Publishes ``listings`` and ``refused_files``, which lists each rejected file's missing columns.
    """
    source = TextFiles.at(spark, input_path)
    inspected = listing_csv.inspect_files(source)
    rejected = listing_csv.get_rejected_files(inspected)
    records = listing_csv.read_records(source, inspected).drop("file_path")
    published, rejected_count = run_concurrently(
        spark,
        lambda: store.publish_table(records, files.join(output_path, "listings")),
        lambda: store.publish_csv(
            rejected, files.join(output_path, "refused_files")
        ).count(),
    )
    log.info(
        "Refused %d files; %s/refused_files says what they lack.",
        rejected_count,
        output_path,
    )
    return published


def recover_refused_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    aliases: Sequence[str] = COMMON_ALIASES,
    may_lack: Sequence[str] = (*OPTIONAL_CATEGORIES, "lat", "long"),
) -> DataFrame:
    """Load the CSV files that ``ingest`` rejects only for misnamed or missing optional columns.

    Publishes the recovered ``listings``, each with its ``file_path``, and a ``repairs`` report with
    the fixes applied or the remaining problems for each rejected file. Returns the report. Files
    that ``ingest`` accepts are skipped, so the two listings tables never overlap.
    """
    if not all(alias.count("=") == 1 for alias in aliases):
        raise ValueError("An alias is written as name=column.")
    source = TextFiles.at(spark, input_path)
    alias_map = dict(alias.split("=") for alias in aliases)
    inspected = listing_csv.inspect_files(source)
    repaired = materialize(
        header_repairs.repair_headers(inspected, alias_map, may_lack)
    )
    skipped_files = project(inspected.filter("accepted"), "file_path", accepted="false")
    file_statuses = repaired.unionByName(skipped_files, allowMissingColumns=True)
    records = listing_csv.read_records(source, file_statuses)
    published = store.publish_table(records, files.join(output_path, "listings"))
    repair_summary = header_repairs.summarize_repairs(repaired, published)
    return store.publish_table(repair_summary, files.join(output_path, "repairs"))


def audit_records(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Find the records in listing CSV files that would lose a value during ingestion.

    Publishes ``faults``, with the file, record and field of each error, and ``account``, a
    per-file summary. Returns the summary.
    """
    source = TextFiles.at(spark, input_path)
    inspected = listing_csv.inspect_files(source)
    validated = record_faults.validate_records(source, inspected)
    faults = record_faults.list_faults(validated)
    file_summary = record_faults.summarize_faults_by_file(validated, inspected)
    _, published = run_concurrently(
        spark,
        lambda: store.publish_table(faults, files.join(output_path, "faults")),
        lambda: store.publish_table(file_summary, files.join(output_path, "account")),
    )
    return published


def summarise_raw(spark: SparkSession, input_path: str) -> DataFrame:
    """Report the size, duplicate ids and posting date range of the raw listings."""
    return quality.summarise_load(read_raw_listings(spark, input_path))


def validate(spark: SparkSession, input_path: str, output_path: str = "") -> DataFrame:
    """Count the raw listings flagged by each data quality rule, and publish if given a path."""
    summary = quality.summarise_flags(read_raw_listings(spark, input_path))
    return store.publish_csv(summary, output_path) if output_path else summary


def clean(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Publish the clean table, ordered by posting time and id."""
    raw = read_raw_listings(spark, input_path)
    published, raw_count = run_concurrently(
        spark,
        lambda: store.publish_table(
            clean_listings(raw, in_posting_order=True), output_path
        ),
        raw.count,
    )
    clean_count = published.count()
    log.info(
        "Raw rows: %d, removed: %d, kept: %d",
        raw_count,
        raw_count - clean_count,
        clean_count,
    )
    return published


def split(
    spark: SparkSession,
    clean_path: str,
    output_path: str,
    train: float = splits.SplitFractions.train,
    calibration: float = splits.SplitFractions.calibration,
    test: float = splits.SplitFractions.test,
) -> DataFrame:
    """Split the clean table chronologically, keeping each vehicle in a single split.

    Nothing is published unless the splits pass validation. Each is a ``split=<name>`` partition
    that can be read independently; ``summary`` holds sizes, date ranges and removed row counts.
    """
    fractions = splits.SplitFractions(train, calibration, test)
    listings = store.read_table(spark, clean_path)
    require_columns(listings, ("id", "vin", "posting_date"), clean_path)
    boundaries = splits.find_boundaries(listings, fractions)
    vin_stats = materialize(splits.compute_vin_stats(listings, boundaries))
    holdout = materialize(splits.build_holdout_splits(listings, boundaries, vin_stats))
    all_splits = splits.with_train_split(holdout, listings, boundaries)
    splits.validate_splits(all_splits)

    def publish_summary() -> None:
        summary = splits.summarise_splits(vin_stats, boundaries)
        log_summary(
            "Splits", store.publish_csv(summary, files.join(output_path, "summary"))
        )

    published, _ = run_concurrently(
        spark, lambda: publish_splits(all_splits, output_path), publish_summary
    )
    return published


def publish_splits(all_splits: splits.Splits, path: str) -> DataFrame:
    """Write the splits in the partition layout that :func:`read_splits` expects."""
    return store.publish_table(
        all_splits.rows, path, partition_by=["split"], **_SMALL_ROW_GROUP_OPTIONS
    )


def read_splits(spark: SparkSession, path: str, *required_splits: str) -> splits.Splits:
    """Read the published splits, raising a clear error if a required split is missing."""
    version_dir, _ = store.open_latest_version(spark, path)
    for name in required_splits:
        files.require_path(spark, files.join(version_dir, f"split={name}"))
    return splits.Splits(store.read_table(spark, path))
