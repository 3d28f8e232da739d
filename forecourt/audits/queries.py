"""Data quality audit queries. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits import drift, fields, lookalikes, reposts
from forecourt.plans.inputs import narrow_split_ads, split_ads, load_valid_ads
from forecourt.sources.tables import load_raw_listings


def duplicate_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplicate rates of raw ads by id, URL, VIN and vehicle attributes."""
    return reposts.compute_duplicate_rates(load_raw_listings(spark, data_dir))


def vin_repost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reposted vehicle's ads, with the elapsed time and price change between them."""
    return reposts.build_repost_history(load_valid_ads(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads into physical vehicles, linking them transitively by shared VINs and photos."""
    return reposts.cluster_reposts(load_raw_listings(spark, data_dir))


def repost_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reposts that leak across splits despite exact VIN isolation."""
    return reposts.compute_repost_leakage(
        split_ads(spark, data_dir), load_raw_listings(spark, data_dir)
    )


def lookalike_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates of earlier ads by vehicle attributes, mileage and price."""
    return lookalikes.find_near_duplicate_reposts(load_valid_ads(spark, data_dir))


def reused_photo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos shared by ads with different VINs or in different states."""
    return reposts.find_reused_photos(load_raw_listings(spark, data_dir))


def odometer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean ads whose mileage is a placeholder or an outlier for the vehicle's age."""
    return fields.find_odometer_anomalies(load_valid_ads(spark, data_dir))


def location_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each clean ad's coordinates are present, in range and near its market."""
    return fields.validate_locations(load_valid_ads(spark, data_dir))


def description_price_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with dollar amounts in the description, flagging leaks of the asking price."""
    return fields.find_price_leaks(load_raw_listings(spark, data_dir))


def model_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a model name to its most common variant."""
    return fields.map_model_spellings(load_valid_ads(spark, data_dir))


def daily_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily missing-value rate of each raw field."""
    return fields.compute_missing_rates(load_raw_listings(spark, data_dir))


def category_frequency_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency shift of each categorical feature from train to test."""
    return drift.compute_category_shift(split_ads(spark, data_dir))


def numeric_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift of price and odometer from train to the later splits."""
    return drift.compute_distribution_shift(
        narrow_split_ads(spark, data_dir, ["odometer"])
    )
