"""Tests for summaries, baselines and signal reports on small tables with hand-computed results."""

from datetime import date

import pytest
from pytest import approx

from forecourt.listings import features, splits
from forecourt.market import depreciation
from forecourt.operators.frames import create_local_dataframe
from forecourt.pricing import evaluation, priors
from forecourt.pricing.medians import SegmentMedians
from forecourt.signals import adaptive, evidence, opportunities
from forecourt.signals.conformal import with_intervals
from forecourt.sources.schemas import LISTING_UPDATE, POSTING_DATE, SCORED_LISTING
from tests.made_up import (
    ad,
    at,
    make_clean_listings,
    make_df,
    collect_sorted,
    make_splits,
    update,
)

SUNDAY = date(2020, 12, 20)
MONDAY = date(2020, 12, 21)


def make_scored_listings(spark, listings):
    """Build a scored listings DataFrame from (id, hours, manufacturer, price, prediction) tuples."""
    rows = (
        ad(
            n,
            manufacturer=manufacturer,
            price=price,
            prediction=prediction,
            posting_date=at(hours),
        )
        for n, hours, manufacturer, price, prediction in listings
    )
    return make_df(spark, rows, SCORED_LISTING | POSTING_DATE)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return six labelled listings predicted at 10,000, with an interval of 8,000 to 12,000."""
    prices_by_make = {
        "acme": (3_000, 7_000, 8_000),
        "bolt": (7_000, 15_000),
        "zed": (12_000,),
    }
    make_price_pairs = (
        (make, price) for make, prices in prices_by_make.items() for price in prices
    )
    scored_df = make_scored_listings(
        spark,
        ((n, 7 * n, *pair, 10_000) for n, pair in enumerate(make_price_pairs, start=1)),
    )
    return opportunities.with_labels(
        with_intervals(opportunities.with_segments(scored_df), {90: 2_000.0})
    )


def test_age_and_mileage_features_at_band_boundaries(spark):
    listings = [
        ad(1, year=2021.0, odometer=25_000.0),
        ad(2, year=2017.0, odometer=25_002.0),
        ad(3, year=2016.0),
    ]
    features_df = features.with_analysis_features(make_clean_listings(spark, listings))
    assert collect_sorted(
        features_df,
        "vehicle_age",
        "mileage_per_year",
        "vehicle_age_band",
        "mileage_band",
    ) == [
        (0, 25_000, "0-3 years", "0-25k"),
        (3, 8_334, "0-3 years", "25k-50k"),
        (4, 15_000, "4-7 years", "50k-100k"),
    ]


def test_model_features_normalize_raw_text(spark):
    raw_listing = ad(
        1,
        manufacturer=" Acme",
        model="F-150\t",
        fuel="GAS",
        drive="Unknown",
        size=" ",
        lat=1.0,
    )
    row = features.build_model_features(make_df(spark, [raw_listing])).first()
    assert (row.manufacturer_model, row.fuel, row.size) == (
        "acme__f-150",
        "gas",
        "unknown",
    )
    assert (row.listing_completeness, row.posting_day_of_week) == (2, "sunday")


def test_depreciation_separates_age_and_mileage_effects_when_identifiable(spark):
    def make_listing(model: str, age: int, mileage_10k: int) -> dict:
        price = 40_000 * 0.9**age * 0.97**mileage_10k
        return ad(
            0,
            model=model,
            year=2020.0 - age,
            odometer=10_000.0 * mileage_10k,
            price=price,
        )

    listings = [
        make_listing("comet", age, mileage_10k)
        for age in (0, 4, 20)
        for mileage_10k in (1, 5)
    ]
    listings += [make_listing("tied", n, 2 * n) for n in range(4)] + [
        make_listing("flat", 3, n) for n in range(4)
    ]
    listings += [make_listing("rare", n, n * n) for n in range(3)] + [
        ad(0, year=1999.0)
    ]
    assert collect_sorted(
        depreciation.depreciation_rates(make_clean_listings(spark, listings), min_ads=4)
    ) == [
        ("acme", "comet", 6, approx(40_000), approx(0.9), approx(0.97)),
        ("acme", "flat", 4, None, None, None),
        ("acme", "tied", 4, None, None, None),
    ]


def test_cross_split_vin_is_assigned_to_earliest_split(spark):
    vin_postings = [
        ("A", 0),
        ("A", 1),
        ("A", 2),
        ("A", 2),
        ("B", 1),
        ("B", 2),
        ("a", 2),
        (None, 0),
        (None, 2),
    ]
    listings_df = make_clean_listings(
        spark, [ad(0, hours, vin=vin) for vin, hours in vin_postings]
    )
    boundaries = splits.SplitBoundaries(
        *(int(at(hours).timestamp()) * 10**6 for hours in (1, 2))
    )
    assert collect_sorted(splits.find_cross_split_vins(listings_df, boundaries)) == [
        ("A", 1, 1, 2, "train", 3),
        ("B", 0, 1, 1, "calibration", 1),
    ]


def test_weekly_backtest_trains_only_on_prior_weeks(spark):
    listings = [
        *(
            ad(1, 0, price=1_000.0, vin="A"),
            ad(2, 23, price=5_000.0, manufacturer="bolt"),
        ),
        *(ad(3, 24, price=1_500.0), ad(4, 25, price=9_000.0, vin="A")),
        ad(5, 24 * 15, price=4_000.0, manufacturer="zed"),
    ]
    metrics_df = evaluation.weekly_backtest(
        make_clean_listings(spark, listings), SegmentMedians()
    )
    assert collect_sorted(
        metrics_df, "week_start", "model", "train_rows", "test_rows", "mae"
    ) == [
        (MONDAY, "global_median", 2, 1, 1_500),
        (MONDAY, "segment_median", 2, 1, 500),
        (date(2021, 1, 4), "global_median", 4, 1, 750),
        (date(2021, 1, 4), "segment_median", 4, 1, 750),
    ]


def test_prior_prices_use_only_strictly_earlier_training_rows(spark):
    train_rows = [
        ad(1, 0, price=1_000.0),
        ad(2, 0, price=3_000.0, model="star"),
        ad(3, 1, price=8_000.0),
    ]
    encoded_df = priors.prior_prices(
        make_splits(spark, train=train_rows, test=[ad(4, 2, region="south")])
    )
    assert collect_sorted(encoded_df.drop("split")) == [
        (1, 0, None, 0, None, 0, None),
        (2, 0, None, 0, None, 0, None),
        (3, 2, 2_000, 1, 1_000, 2, 2_000),
        (4, 3, 4_000, 2, 4_500, 0, None),
    ]


def test_errors_by_fallback_level(spark):
    rows = [
        ("detailed", 10.0, 9.0),
        ("detailed", 10.0, 17.0),
        ("global", 5.0, 8.0),
        ("global", 8.0, 5.0),
    ]
    scored_df = create_local_dataframe(
        spark, "segment_level string, price double, prediction double", rows
    )
    assert collect_sorted(evaluation.errors_by_fallback_level(scored_df)) == [
        ("detailed", 2, 0.5, 4, 5, 4),
        ("global", 2, 0.5, 3, 3, 3),
        ("manufacturer", 0, 0, None, None, None),
        ("manufacturer_age", 0, 0, None, None, None),
    ]


def test_manufacturers_are_ranked_by_underpriced_listings(labelled):
    ranking_df = opportunities.rank_manufacturers(labelled.filter("id > 1"))
    columns = (
        "manufacturer",
        "underpriced_count",
        "overpriced_count",
        "underpriced_rate",
        "signal_rank",
    )
    assert collect_sorted(ranking_df, *columns) == [
        ("acme", 1, 0, 0.5, 1),
        ("bolt", 1, 1, 0.5, 1),
        ("zed", 0, 0, 0, 3),
    ]


def test_underpriced_listings_are_flagged_if_any_description_matches(spark, labelled):
    descriptions = [
        (1, "Low DOWN\n payment"),
        (1, "parts only"),
        (2, "runs well"),
        (5, "does not run"),
    ]
    raw_df = make_df(
        spark, [ad(listing_id, description=text) for listing_id, text in descriptions]
    )
    flagged_df = evidence.caution_flags(labelled, raw_df)
    assert collect_sorted(flagged_df, "id", *evidence.CAUTION_PHRASES) == [
        (1, True, True),
        (2, False, False),
        (4, False, False),
    ]


def test_signal_outcomes_use_latest_update_per_listing(spark, labelled):
    feed = [
        update(1, "edit", 1, 1, ad(1, price=2_000.0)),
        update(2, "remove", 2, 2, {"id": 1}),
        update(3, "edit", 1, 1, ad(2, price=7_600.0)),
        update(4, "edit", 1, 1, ad(5, price=11_000.0)),
        update(5, "edit", 1, 1, ad(6, price=1.0)),
    ]
    assert collect_sorted(
        evidence.summarise_signal_outcomes(
            labelled, make_df(spark, feed, LISTING_UPDATE)
        )
    ) == [
        (opportunities.CONSISTENT, 2, 0, 0, 0, None),
        (opportunities.OVERPRICED, 1, 0, 1, 0, -4_000),
        (opportunities.UNDERPRICED, 3, 1, 0, 1, 600),
    ]


@pytest.fixture(scope="module")
def errors_up_to_99(spark):
    """Return calibration scores with residuals 1-99; the lowest ten use a different manufacturer."""
    return make_scored_listings(
        spark,
        (
            (n, 0, "acme" if n > 10 else "bolt", 10_000 + n, 10_000)
            for n in range(1, 100)
        ),
    )


def test_confidence_level_adapts_to_previous_day_coverage(spark, errors_up_to_99):
    errors = [(0, 91), (24, 87), (24, 88), (72, 99)]
    scored_df = make_scored_listings(
        spark, ((0, hours, "acme", 10_000 - error, 10_000) for hours, error in errors)
    )
    assert collect_sorted(adaptive.adapt_by_day(scored_df, errors_up_to_99)) == [
        (SUNDAY, 1, 0.9, 91, 1.0),
        # Floating-point rounding puts this level slightly above 0.85, increasing the rank by one.
        (MONDAY, 2, 0.9 + 0.5 * (0.9 - 1), 87, 0.5),
        (date(2020, 12, 23), 1, 0.999, 99, 1.0),
    ]
