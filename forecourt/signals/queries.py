"""Prediction interval and opportunity queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.listings.features import MODEL_SOURCE_COLUMNS
from forecourt.operators.frames import project
from forecourt.plans import serving, updates
from forecourt.plans.inputs import (
    narrow_split_ads,
    split_ads,
    materialize_clean_table,
    materialize_splits,
)
from forecourt.plans.preparation import read_splits
from forecourt.pricing.boosting import BoostedTrees
from forecourt.pricing.medians import SOURCE_COLUMNS, SegmentMedians
from forecourt.session import run_concurrently
from forecourt.signals import adaptive, conformal, evidence, opportunities
from forecourt.signals.conformal import IS_SCORED, CalibratedModel, Calibration
from forecourt.signals.ranges import PriceRangeModel
from forecourt.sources import files, store
from forecourt.sources.scratch import materialize, new_scratch_path
from forecourt.sources.tables import load_raw_listings, load_table, table_path


def conformal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 80%, 90% and 95% interval half-widths from the calibration residuals."""
    return _load_calibration(spark, data_dir).as_table(spark)


def approx_conformal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate half-widths with a quantile sketch. They are never narrower than the exact ones."""
    scores = load_table(spark, data_dir, "calibration_scores")
    return (
        conformal.calibrate_approximately(scores).as_table(spark).drop("skipped_rows")
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid scored listing with its errors and three prediction intervals."""
    return _load_intervals(spark, data_dir, _load_calibration(spark, data_dir))


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage and width of the prediction intervals."""
    calibration = _load_calibration(spark, data_dir)
    return conformal.interval_metrics(
        _load_intervals(spark, data_dir, calibration), calibration
    )


def adaptive_conformal_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration level, adjusted after each day to target 90% coverage."""
    scores = load_table(spark, data_dir, "calibration_scores")
    return adaptive.adapt_by_day(_matched(spark, data_dir), scores)


def scored_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that violate the one-to-one join between scores and posting dates."""
    return opportunities.find_match_problems(
        load_table(spark, data_dir, "scored_listings"),
        load_table(spark, data_dir, "posting_dates"),
    )


def scored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored listings with their posting date and price, age and mileage bands."""
    return opportunities.with_segments(_matched(spark, data_dir))


def opportunity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count underpriced, consistent and overpriced listings."""
    return opportunities.label_counts(_load_labelled_ads(spark, data_dir))


def largest_underpricing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings priced furthest below their interval."""
    return opportunities.largest_gaps(_load_labelled_ads(spark, data_dir))


def manufacturer_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank manufacturers by their number of underpriced listings."""
    return opportunities.rank_manufacturers(_load_labelled_ads(spark, data_dir))


def baseline_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label test listings using the segment-median model and its own calibrated interval."""
    splits = narrow_split_ads(spark, data_dir, SOURCE_COLUMNS)
    intervals = CalibratedModel.fit(SegmentMedians(), splits.train).transform(
        splits.test
    )
    return project(
        opportunities.with_labels(intervals),
        *("id", "price", "prediction", "lower_90", "upper_90"),
        *("opportunity_90", "opportunity_gap_90", "relative_opportunity_gap_90"),
    )


def signal_caution_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return underpriced listings, flagging descriptions that mention financing or damage."""
    labelled = baseline_opportunities(spark, data_dir)
    return evidence.caution_flags(labelled, load_raw_listings(spark, data_dir))


def signal_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test listings per label that the update feed later removed or repriced."""
    updates = load_table(spark, data_dir, "listing_updates")
    return evidence.summarise_signal_outcomes(
        baseline_opportunities(spark, data_dir), updates
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar training listings for each test listing."""
    return evidence.find_comparable_ads(split_ads(spark, data_dir))


def quantile_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test listing with a 90% prediction interval of vehicle-specific width."""
    splits = read_splits(spark, materialize_splits(spark, data_dir))
    return project(
        PriceRangeModel.fit(splits.train, splits.calibration).transform(splits.test),
        *("id", "price", "lower_90", "prediction", "upper_90"),
        covered_90="price >= lower_90 AND price <= upper_90",
    )


def publish_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both dashboard extracts and profile their columns as a plain CSV reader sees them."""
    labelled_path = new_scratch_path(spark, "labelled")
    store.publish_table(_load_labelled_ads(spark, data_dir), labelled_path)
    extract_paths = (
        new_scratch_path(spark, name) for name in ("market", "opportunity")
    )
    clean_path = materialize_clean_table(spark, data_dir)
    return serving.publish_extracts(spark, clean_path, labelled_path, *extract_paths)


def _load_calibration(spark: SparkSession, data_dir: str) -> Calibration:
    return conformal.calibrate(load_table(spark, data_dir, "calibration_scores"))


def _load_intervals(
    spark: SparkSession, data_dir: str, calibration: Calibration
) -> DataFrame:
    scored = load_table(spark, data_dir, "scored_listings").filter(IS_SCORED)
    return conformal.with_intervals(
        project(scored, "id", "price", "prediction"), calibration.half_widths
    )


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return opportunities.match_dates(
        load_table(spark, data_dir, "scored_listings"),
        load_table(spark, data_dir, "posting_dates"),
    )


def _load_labelled_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return opportunities.label_matched(
        _matched(spark, data_dir), _load_calibration(spark, data_dir)
    )
