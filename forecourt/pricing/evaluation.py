"""Error metrics for price models: overall, by price band and by week."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from forecourt.functions.bands import Bands
from forecourt.functions.sql import literal, literals, position_in
from forecourt.functions.times import utc_week_start
from forecourt.listings.bands import BASELINE_PRICE, SEGMENT_PRICE
from forecourt.operators.frames import (
    aggregate,
    derive,
    project,
    stack,
    with_all_labels,
)
from forecourt.operators.lookups import lookup
from forecourt.operators.statistics import (
    count,
    mean,
    median,
    root_mean_square,
    summarise,
)
from forecourt.pricing.medians import (
    SEGMENT_KEYS,
    SEGMENT_LEVELS,
    SegmentMedianModel,
    SegmentMedians,
    with_age_band,
)
from forecourt.sources.scratch import materialize

ABSOLUTE_ERROR = "abs(price - prediction)"
ERROR_MEASURES = {
    "mae": mean(ABSOLUTE_ERROR),
    "rmse": root_mean_square(ABSOLUTE_ERROR),
    "median_absolute_error": median(ABSOLUTE_ERROR),
}

# Maps each baseline to its prediction column in the segment model's output.
MEDIAN_MODELS = {"global_median": "global_prediction", "segment_median": "prediction"}


def with_errors(scored_df: DataFrame) -> DataFrame:
    """Add each row's signed ``residual`` and its ``absolute_error``."""
    return derive(
        scored_df, residual="price - prediction", absolute_error=ABSOLUTE_ERROR
    )


def stack_with_baselines(
    scored_df: DataFrame, model_name: str, baseline: SegmentMedianModel
) -> DataFrame:
    """Return ``price``, ``model`` and ``prediction`` for both baselines and the scored model."""
    combined_df = baseline.transform(
        scored_df.withColumnRenamed("prediction", "challenger")
    )
    return _unpivot_predictions(combined_df, MEDIAN_MODELS | {model_name: "challenger"})


def model_errors(predictions_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute the row count, MAE, RMSE and median absolute error for each model."""
    errors_df = summarise(
        predictions_df, ["model"], test_rows=count(ABSOLUTE_ERROR), **ERROR_MEASURES
    )
    return with_all_labels(errors_df, {"model": models}, zeros=["test_rows"])


def with_best_model_flags(errors_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Flag the model with the lowest MAE and the one with the lowest median absolute error."""

    def is_lowest(metric: str) -> str:
        return (
            f"row_number() OVER (ORDER BY {metric}, {position_in(models, 'model')}) = 1"
        )

    return derive(
        errors_df,
        lowest_mae=is_lowest("mae"),
        lowest_median_error=is_lowest("median_absolute_error"),
    )


def with_improvement(errors_df: DataFrame) -> DataFrame:
    """Add each model's relative MAE improvement over the better median baseline."""
    baseline_mae = f"min(if(model IN ({literals(MEDIAN_MODELS)}), mae, NULL)) OVER ()"
    return derive(
        errors_df, mae_improvement=f"try_divide({baseline_mae} - mae, {baseline_mae})"
    )


def baseline_band_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute each model's errors per non-empty price band. Upper bounds are inclusive."""
    return _band_errors(predictions_df, BASELINE_PRICE)


def errors_in_every_band(predictions_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's errors for all six price bands. Lower bounds are inclusive."""
    labels = {"model": models, "price_band": SEGMENT_PRICE.labels}
    return with_all_labels(
        _band_errors(predictions_df, SEGMENT_PRICE), labels, ["listing_count"]
    )


def errors_by_fallback_level(scored_df: DataFrame) -> DataFrame:
    """Compute the segment median model's listing count, share and errors per fallback level."""
    errors_df = summarise(
        scored_df,
        ["segment_level"],
        listing_count=count(ABSOLUTE_ERROR),
        **ERROR_MEASURES,
    )
    levels_df = with_all_labels(
        errors_df, {"segment_level": list(SEGMENT_LEVELS)}, ["listing_count"]
    )
    share_expr = "listing_count / greatest(sum(listing_count) OVER (), 1) AS share"
    return project(
        levels_df, "segment_level", "listing_count", share_expr, *ERROR_MEASURES
    )


def weekly_backtest(listings_df: DataFrame, estimator: SegmentMedians) -> DataFrame:
    """Backtest both baselines on each week, fitting on an expanding window of earlier weeks.

    All weeks are fitted in one job: prices are counted once per week and segment, and never copied
    into later weeks. Vehicles seen in an earlier week are excluded from the test set.
    """
    weekly_df = materialize(
        project(
            with_age_band(listings_df),
            *SEGMENT_KEYS,
            *("vin", "year", "posting_date", "price"),
            week_start=utc_week_start("posting_date"),
        )
    )
    guide_df = materialize(estimator.past_price_guides(weekly_df, "week_start"))

    vins_df = aggregate(
        weekly_df.filter("vin IS NOT NULL"),
        ["vin"],
        first_week="min(week_start)",
        returns="min(week_start) < max(week_start)",
        copies="count(*)",
    )
    joined_df = lookup(
        weekly_df, vins_df, ["vin"], ["first_week"], demand="copies", matters="returns"
    )
    unseen_df = joined_df.filter("first_week IS NULL OR first_week = week_start")
    scored_df = SegmentMedianModel(guide_df, per=["week_start"]).transform(unseen_df)
    errors_df = summarise(
        _unpivot_predictions(scored_df, MEDIAN_MODELS, "week_start"),
        ["week_start", "model"],
        test_rows=count(ABSOLUTE_ERROR),
        **ERROR_MEASURES,
    )
    train_counts_df = project(
        guide_df.filter("segment_level = 'global'"), "week_start", "train_rows"
    )
    columns = ("week_start", "model", "train_rows", "test_rows", *ERROR_MEASURES)
    return project(errors_df.join(train_counts_df, "week_start"), *columns)


def _band_errors(predictions_df: DataFrame, bands: Bands) -> DataFrame:
    return summarise(
        derive(predictions_df, price_band=bands.label("price")),
        ["model", "price_band"],
        listing_count=count("price"),
        mae=mean(ABSOLUTE_ERROR),
        median_absolute_error=median(ABSOLUTE_ERROR),
        median_actual_price=median("price"),
        median_prediction=median("prediction"),
    )


def _unpivot_predictions(
    scored_df: DataFrame, models: Mapping[str, str], *columns: str
) -> DataFrame:
    projections = (
        {"model": literal(name), "prediction": column}
        for name, column in models.items()
    )
    return stack(scored_df, projections, *columns, "price")
