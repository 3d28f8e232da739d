"""Scoring raw ads, retraining and promoting the serving model, and dashboard extract exports."""

import math
from threading import Barrier

import pytest

from forecourt.errors import DataCheckError, MissingColumnsError, MissingInputError
from forecourt.operators.frames import create_local_dataframe
from forecourt.plans import preparation, serving
from forecourt.pricing.boosting import BoostedTrees, Booster
from forecourt.pricing.medians import GlobalMedian
from forecourt.signals.conformal import CalibratedModel
from forecourt.signals.queries import publish_dashboard_extracts
from forecourt.sources import exports, store
from forecourt.sources.schemas import LISTING_UPDATE
from tests.made_up import ad, make_clean_listings, collect_sorted, update, write

TINY_BOOSTER = Booster(depth=3, learning_rate=0.5, max_trees=60)


def make_hourly_ads(ad_ids: range, acme_price: float) -> list[dict]:
    """Build one ad per hour: acme at ``acme_price`` for even IDs, bolt at 30,000 for odd IDs."""
    overrides = ({"price": acme_price}, {"manufacturer": "bolt", "price": 30_000.0})
    return [
        ad(n, n, vin=f"V{n}", odometer=60_000.0 + n, **overrides[n % 2]) for n in ad_ids
    ]


def test_price_ads_scores_raw_input(spark, tmp_path):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "out")
    train = make_hourly_ads(range(400), 8_000.0)
    CalibratedModel.fit(
        BoostedTrees(TINY_BOOSTER), make_clean_listings(spark, train)
    ).save(spark, model_path)
    ads = [
        ad(1, manufacturer="bolt"),
        ad(2, manufacturer=" BOLT ", price=None, lat=math.inf),
        ad(3, manufacturer=None, posting_date="soon"),
        ad(4, odometer=math.nan, year=1800.0),
    ]
    feed = [update(row["id"], "new", 0, 0, row) for row in ads * 2] + [
        update(9, "remove", 0, 0, {"id": 1})
    ]
    feed_path = write(tmp_path / "feed.parquet", feed, LISTING_UPDATE)

    clean, dirty, undated, outlier = collect_sorted(
        serving.price_ads(spark, model_path, feed_path, output_path)
    )
    assert clean[2:] == dirty[2:]
    assert clean[2:8] == (
        "bolt__comet",
        5,
        12_000,
        "sunday",
        0,
        pytest.approx(30_000, rel=0.05),
    )
    assert undated[2:6] == ("unknown__comet", None, None, "unknown")
    assert (
        outlier[3:5] == (220, None)
        and 500 <= outlier.lower_90 <= outlier.prediction <= outlier.upper_90
    )

    partial_schema_path = write(tmp_path / "partial.parquet", ads)
    with pytest.raises(MissingColumnsError, match="change_kind, update_id$"):
        serving.price_ads(spark, model_path, partial_schema_path, output_path)
    CalibratedModel.fit(
        GlobalMedian(), make_clean_listings(spark, train), levels=[80]
    ).save(spark, model_path)
    with pytest.raises(MissingInputError, match="90%"):
        serving.price_ads(spark, model_path, feed_path, output_path)


def test_independent_retraining_steps_run_concurrently(spark, tmp_path, monkeypatch):
    model_path, splits_path, ads_path, output_path = (
        str(tmp_path / name) for name in ("model", "old", "ads", "out")
    )
    store.publish_table(
        make_clean_listings(spark, make_hourly_ads(range(200), 8_000.0)), ads_path
    )
    preparation.split(spark, ads_path, splits_path)
    baseline_model = CalibratedModel.fit(
        GlobalMedian(), preparation.read_splits(spark, splits_path).train
    )
    baseline_model.save(spark, model_path)
    barrier = Barrier(2, timeout=60)

    def with_barrier(step):
        def wrapper(*args):
            barrier.wait()
            return step(*args)

        return wrapper

    monkeypatch.setattr(
        CalibratedModel, "fit", with_barrier(lambda *args: baseline_model)
    )
    monkeypatch.setattr(serving, "materialize", with_barrier(serving.materialize))
    monkeypatch.setattr(serving, "_judge", with_barrier(serving._judge))
    comparison_df = serving.retrain_and_promote(
        spark, model_path, splits_path, ads_path, output_path
    )
    actual = collect_sorted(comparison_df, "model", "listing_count", "in_service")
    assert actual == [("previous", 30, True)] * 2 + [("retrained", 30, False)] * 2


def test_only_a_better_model_is_promoted_and_a_failed_run_changes_nothing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "INTERVAL_BOOSTER", TINY_BOOSTER)
    model_path, splits_path, clean_path, output_path = (
        str(tmp_path / name) for name in ("model", "splits", "clean", "out")
    )

    def retrain(ads: list[dict]) -> list[tuple]:
        store.publish_table(make_clean_listings(spark, ads), clean_path)
        comparison_df = serving.retrain_and_promote(
            spark, model_path, splits_path, clean_path, output_path
        )
        return collect_sorted(
            comparison_df, "model", "split", "fit_rows", "listing_count", "in_service"
        )

    store.publish_table(
        make_clean_listings(spark, make_hourly_ads(range(100), 8_000.0)), clean_path
    )
    preparation.split(spark, clean_path, splits_path)
    CalibratedModel.fit(
        GlobalMedian(), preparation.read_splits(spark, splits_path).train
    ).save(spark, model_path)

    with pytest.raises(DataCheckError, match="no rows"):
        retrain([ad(1), ad(2)])
    assert len(store.versions(spark, model_path)) == 1

    # The last two ads overlap the previous model's training data, one by ID and one by VIN.
    new_ads = [
        *make_hourly_ads(range(1_000, 1_198), 5_000.0),
        ad(0, 1_198),
        ad(2_000, 1_199, vin="V1"),
    ]
    assert retrain(new_ads) == [
        *(
            ("previous", "calibration", 56, 30, False),
            ("previous", "test", 56, 28, False),
        ),
        *(
            ("retrained", "calibration", 112, 30, True),
            ("retrained", "test", 112, 28, True),
        ),
    ]
    assert [row.in_service for row in retrain(new_ads)] == [True, True, False, False]
    assert len(store.versions(spark, model_path)) == 2


def test_describe_columns_computes_stats_by_data_type(spark):
    rows = [
        (" é", 2.0, 1),
        ("", math.inf, None),
        (None, math.nan, 0),
        ("😀", -1.0, None),
    ]
    profile_df = exports.describe_columns(
        create_local_dataframe(spark, "a string, b double, c int", rows)
    )
    assert collect_sorted(profile_df) == [
        ("a", 1, 4, 2, 3, None, None),
        ("b", 2, 4, 3, None, -1, 2),
        ("c", 3, 4, 2, None, None, None),
    ]
