"""Serving jobs: scoring raw listings, retraining the model and exporting dashboard extracts."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql import literal
from forecourt.listings.features import MODEL_INPUTS, MODEL_SOURCE_COLUMNS
from forecourt.listings.splits import CALIBRATION, TEST, TRAIN
from forecourt.listings.updates import IS_REMOVAL
from forecourt.market.extract import market_extract
from forecourt.operators.frames import (
    aggregate,
    create_local_dataframe,
    project,
    require_columns,
)
from forecourt.operators.lookups import anti_join
from forecourt.plans import preparation
from forecourt.plans.signals import INTERVAL_BOOSTER
from forecourt.pricing.boosting import BoostedTrees
from forecourt.pricing.evaluation import ABSOLUTE_ERROR
from forecourt.session import run_concurrently
from forecourt.signals import conformal, dashboard
from forecourt.signals.conformal import SIGNAL_LEVEL, CalibratedModel
from forecourt.signals.opportunities import LABELLED_LISTING
from forecourt.sources import exports, files, store
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_with_schema

PREVIOUS, RETRAINED = "previous", "retrained"

_DISPLAY_FEATURES = (
    "manufacturer_model vehicle_age mileage_per_year posting_day_of_week listing_completeness"
).split()


def price_ads(
    spark: SparkSession, model_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Predict a price and a 90% prediction interval for each raw, uncleaned listing in a feed."""
    calibrated = CalibratedModel.load(spark, model_path)
    lower, upper = conformal.bounds(
        literal(calibrated.calibration.half_width(SIGNAL_LEVEL))
    )
    feed = store.read_table(spark, feed_path)
    require_columns(
        feed, ("update_id", "change_kind", "id", *MODEL_SOURCE_COLUMNS), feed_path
    )

    ads = project(
        feed.filter(f"NOT {IS_REMOVAL}"), "update_id", "id", *MODEL_SOURCE_COLUMNS
    )
    predictions = project(
        calibrated.model.transform(ads.distinct()),
        "update_id",
        "id",
        **{name: MODEL_INPUTS[name] for name in _DISPLAY_FEATURES},
        prediction="prediction",
        lower_90=lower,
        upper_90=upper,
    )
    return store.publish_table(predictions, output_path)


def retrain_and_promote(
    spark: SparkSession,
    model_path: str,
    splits_path: str,
    clean_path: str,
    output_path: str,
) -> DataFrame:
    """Retrain on a newer clean table and promote the result if it outperforms the production model.

    ``model_path`` holds the calibrated production model, and ``splits_path`` the splits used to
    build it. Both models are evaluated on the new calibration and test listings that share no id
    or VIN with the old train split; promotion depends only on the calibration MAE. Publishes the
    new ``splits``, the retrained ``model`` and the ``comparison``. Only then is a promoted model
    saved as the latest version at ``model_path``. Earlier versions are retained.
    """
    previous = CalibratedModel.load(spark, model_path)
    old_train = preparation.read_splits(spark, splits_path, TRAIN).train
    new_splits_path = files.join(output_path, "splits")
    preparation.split(spark, clean_path, new_splits_path)
    splits = preparation.read_splits(spark, new_splits_path)
    holdout = splits.rows.filter(f"split != '{TRAIN}'")
    retrained, eval_set = run_concurrently(
        spark,
        lambda: CalibratedModel.fit(BoostedTrees(INTERVAL_BOOSTER), splits.train),
        lambda: materialize(
            anti_join(anti_join(holdout, old_train, "id"), old_train, "vin")
        ),
    )
    retrained.save(spark, files.join(output_path, "model"))

    evaluations = run_concurrently(
        spark,
        lambda: _judge(previous, old_train, eval_set),
        lambda: _judge(retrained, splits.train, eval_set),
    )
    results = dict(zip((PREVIOUS, RETRAINED), evaluations))
    old_mae, new_mae = (
        split_metrics[CALIBRATION]["mae"] for split_metrics in results.values()
    )
    best_model = RETRAINED if new_mae is not None and new_mae < old_mae else PREVIOUS

    comparison = create_local_dataframe(
        spark,
        "model string, split string, fit_rows bigint, listing_count bigint, quantile double,"
        " mae double, empirical_coverage double, in_service boolean",
        (
            (name, split, *metrics.values(), name == best_model)
            for name, split_metrics in results.items()
            for split, metrics in split_metrics.items()
        ),
    )
    published = store.publish_csv(
        comparison.coalesce(1), files.join(output_path, "comparison")
    )
    if best_model == RETRAINED:
        retrained.save(spark, model_path)
    return published


def publish_extracts(
    spark: SparkSession,
    clean_path: str,
    labelled_path: str,
    market_path: str,
    opportunity_path: str,
) -> DataFrame:
    """Export both dashboard extracts as plain CSV to stable paths and return a column summary.

    A path ending in ``.csv`` is written as a single file, and any other as a directory. Both
    extracts are updated in one commit, which the next run completes if this one is interrupted.
    """
    if market_path == opportunity_path:
        raise ValueError("Each extract needs a path of its own.")
    for path in (market_path, opportunity_path):
        exports.recover_interrupted_export(spark, path)
    labelled = materialize(read_with_schema(spark, labelled_path, LABELLED_LISTING))
    extracts = {
        market_path: market_extract(store.read_table(spark, clean_path)),
        opportunity_path: dashboard.opportunity_extract(labelled),
    }
    exports.export_csv(extracts)

    def describe_extract(name: str, path: str) -> DataFrame:
        exported = read_with_schema(spark, path, dict(extracts[path].dtypes))
        return exports.describe_columns(exported).selectExpr(
            f"'{name}' AS extract_name", "*"
        )

    market, opportunity = run_concurrently(
        spark,
        lambda: describe_extract("market", market_path),
        lambda: describe_extract("opportunity", opportunity_path),
    )
    return market.union(opportunity)


def _judge(
    calibrated: CalibratedModel, train: DataFrame, ads: DataFrame
) -> dict[str, dict]:
    """Return a model's evaluation metrics for the calibration and test splits."""
    quantile = calibrated.calibration.half_width(SIGNAL_LEVEL)
    metrics = aggregate(
        calibrated.model.transform(ads),
        ["split"],
        listing_count="count(*)",
        mae=f"avg({ABSOLUTE_ERROR})",
        coverage=f"avg(int({conformal.covers(literal(quantile))}))",
    )
    fit_rows = train.count() - calibrated.calibration.rows
    defaults = dict(
        fit_rows=fit_rows, listing_count=0, quantile=quantile, mae=None, coverage=None
    )
    split_metrics = {row.pop("split"): row for row in metrics.toArrow().to_pylist()}
    return {
        split: defaults | split_metrics.get(split, {}) for split in (CALIBRATION, TEST)
    }
