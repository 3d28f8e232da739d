"""Market queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.listings.cleaning import clean_listings
from forecourt.market import depreciation, sketches
from forecourt.plans import updates
from forecourt.plans.inputs import materialize_clean_table, load_valid_ads
from forecourt.sources import exports, files
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import load_raw_listings, table_path


def depreciation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each common model's new price and value retention per year and per 10,000 miles."""
    return depreciation.depreciation_rates(load_valid_ads(spark, data_dir))


def approx_market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine headline KPIs from sketches in a single scan."""
    return sketches.approximate_kpis(load_valid_ads(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per state, per day and overall."""
    return sketches.approximate_vehicle_counts(load_valid_ads(spark, data_dir))
