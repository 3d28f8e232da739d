"""Price model queries. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.listings.features import MODEL_SOURCE_COLUMNS
from forecourt.listings.splits import Splits
from forecourt.operators.frames import derive
from forecourt.plans.inputs import split_ads, materialize_splits, load_valid_ads
from forecourt.plans.preparation import read_splits
from forecourt.pricing import evaluation, medians, priors, ridge, specialists
from forecourt.pricing.boosting import train_together
from forecourt.pricing.medians import SegmentMedians, with_age_band
from forecourt.sources import files, store
from forecourt.sources.scratch import new_scratch_path


def segment_median_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment-median price guide, with the training row count for each median."""
    return SegmentMedians().price_guide(with_age_band(split_ads(spark, data_dir).train))


def approx_segment_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price guide with approximate low, median and high prices."""
    return SegmentMedians().price_ranges(
        with_age_band(split_ads(spark, data_dir).train)
    )


def fallback_level_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment-median model's test errors by fallback level."""
    splits = split_ads(spark, data_dir)
    predictions = SegmentMedians().fit(splits.train).transform(splits.test)
    return evaluation.errors_by_fallback_level(predictions)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both median baselines by week, fitting only on earlier data."""
    return evaluation.weekly_backtest(load_valid_ads(spark, data_dir), SegmentMedians())


def prior_price_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode manufacturer, model and region with the mean price of earlier training ads."""
    return priors.prior_prices(split_ads(spark, data_dir))


def ridge_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric ridge input's fill value, mean and scale, from training data only."""
    return ridge.numeric_scaling(split_ads(spark, data_dir).train)


def ridge_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category value's ridge encoding: own indicator, shared indicator or unseen."""
    return ridge.category_levels(split_ads(spark, data_dir))


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients, which show how each feature affects the asking price."""
    return (
        ridge.RidgeRegression().fit(_load_splits(spark, data_dir).train).coefficients()
    )


def specialist_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare specialist models for classic, luxury and rare vehicles with the base model."""
    splits = _load_splits(spark, data_dir)
    return specialists.RoutedModels.fit(splits.train, splits.calibration).compare(
        splits.test
    )


def _load_splits(spark: SparkSession, data_dir: str) -> Splits:
    return read_splits(spark, materialize_splits(spark, data_dir))
