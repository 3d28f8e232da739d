"""Loading, cleaning and splitting queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.listings import features, quality, splits
from forecourt.operators.frames import project
from forecourt.plans import preparation, updates
from forecourt.plans.inputs import split_ads, materialize_clean_table, load_valid_ads
from forecourt.sources import files, listing_csv, store
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import load_raw_listings, load_table, table_path


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived CSV file can be loaded and which header columns are missing."""
    header_checks = listing_csv.check_headers(
        load_table(spark, data_dir, "listing_files"), "content"
    )
    return project(
        header_checks,
        "file_id",
        "file_name",
        "column_count",
        "missing_columns",
        "accepted",
    )


def raw_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw crawl's row count, duplicate ids and posting date range."""
    return preparation.summarise_raw(spark, table_path(data_dir, "listings"))


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ads flagged by each quality rule."""
    return preparation.validate(spark, table_path(data_dir, "listings"))


def listing_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ad's eight quality flags, which show the reasons for any rejection."""
    return quality.compute_quality_flags(load_raw_listings(spark, data_dir))


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the raw crawl is retained after cleaning."""
    return quality.summarise_retention(load_raw_listings(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table of valid, normalised ads with duplicate VINs flagged."""
    return preparation.clean(
        spark, table_path(data_dir, "listings"), new_scratch_path(spark, "clean")
    )


def merge_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed batch by batch and return the resulting clean table."""
    return updates.merge_updates(
        spark,
        table_path(data_dir, "listings"),
        table_path(data_dir, "listing_updates"),
        new_scratch_path(spark, "merged"),
    )


def analysis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean ad's vehicle age, yearly mileage, posting day and bands."""
    return project(
        features.with_analysis_features(load_valid_ads(spark, data_dir)),
        *("id", "vehicle_age", "mileage_per_year", "posting_day"),
        *("vehicle_age_band", "mileage_band"),
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean ad's target price and 21 model features."""
    return features.build_model_features(load_valid_ads(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train, calibration and test splits, with no VIN shared between them."""
    clean_path = materialize_clean_table(spark, data_dir)
    return preparation.split(spark, clean_path, new_scratch_path(spark, "splits"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split's boundary, size, date range and rows dropped to avoid VIN leakage."""
    listings = load_valid_ads(spark, data_dir)
    boundaries = splits.find_boundaries(listings)
    return splits.summarise_splits(
        splits.compute_vin_stats(listings, boundaries), boundaries
    )


def cross_split_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the VINs that a purely chronological split would leak into a later period."""
    listings = load_valid_ads(spark, data_dir)
    return splits.find_cross_split_vins(listings, splits.find_boundaries(listings))


def conformal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train rows, with the latest 20% reserved for calibrating prediction intervals."""
    subsets = splits.conformal_split(split_ads(spark, data_dir).train)
    return project(subsets, "id", "posting_date", "price", "subset")


def approx_split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split boundaries from a quantile sketch, with exact row counts at each boundary."""
    return splits.approximate_boundaries(load_valid_ads(spark, data_dir))
