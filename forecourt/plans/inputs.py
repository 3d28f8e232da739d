"""Upstream preparation steps for queries that start from a directory of raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.listings.cleaning import clean_listings, filter_valid_listings
from forecourt.listings.features import MODEL_SOURCE_COLUMNS
from forecourt.listings.splits import Splits, split_chronologically
from forecourt.operators.frames import project
from forecourt.plans.preparation import publish_splits
from forecourt.sources import store
from forecourt.sources.scratch import materialize, new_scratch_path
from forecourt.sources.tables import load_raw_listings


def load_valid_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean listings without ``repeated_vin``, the only column that requires a shuffle."""
    return filter_valid_listings(load_raw_listings(spark, data_dir))


def split_ads(spark: SparkSession, data_dir: str) -> Splits:
    """Return the three splits as a lazy plan, for queries that read a few columns once or twice."""
    return split_chronologically(load_valid_ads(spark, data_dir))


def narrow_split_ads(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> Splits:
    """Split a materialized projection of the clean listings, for queries that scan repeatedly."""
    selected = dict.fromkeys(["id", "price", "vin", "posting_date", *columns])
    return split_chronologically(
        materialize(project(load_valid_ads(spark, data_dir), *selected))
    )


def materialize_clean_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> str:
    """Write the clean table, or only the given working columns, and return the scratch path."""
    raw = load_raw_listings(spark, data_dir)
    clean = (
        project(filter_valid_listings(raw), *columns)
        if columns
        else clean_listings(raw)
    )
    path = new_scratch_path(spark, "clean")
    store.publish_table(clean, path)
    return path


def materialize_splits(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MODEL_SOURCE_COLUMNS
) -> str:
    """Write the splits with id, price and the given columns, and return the scratch path."""
    path = new_scratch_path(spark, "splits")
    rows = project(split_ads(spark, data_dir).rows, "split", "id", "price", *columns)
    publish_splits(Splits(rows), path)
    return path
