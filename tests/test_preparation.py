"""Outputs and input validation of the cleaning, feature and split jobs."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from forecourt.errors import DataCheckError, MissingColumnsError, MissingInputError
from forecourt.listings import quality, splits
from forecourt.listings.cleaning import clean_listings, filter_valid_listings
from forecourt.listings.features import build_model_features
from forecourt.operators import lookups
from forecourt.operators.frames import derive
from forecourt.plans import preparation
from forecourt.session import default_settings
from forecourt.sources import store
from forecourt.sources.schemas import LISTING
from tests.made_up import ad, make_df, write
from tests.scale import largest_partition_share, count_shuffled_rows


def clean_ads(spark, ads):
    return filter_valid_listings(make_df(spark, ads))


def test_bounds_are_inclusive_and_rejected_ads_count_towards_duplicate_vins(spark):
    ads = [
        ad(1, price=500.0, year=1900.0, odometer=0.0, vin="A", manufacturer=" "),
        ad(2, price=250_000.0, year=2022.0, odometer=500_000.0, vin="a"),
        ad(3, price=499.5, vin="A"),
        ad(4, year=float("nan")),
        ad(5),
    ]
    clean_df = clean_listings(make_df(spark, ads)).select(
        "id", "manufacturer", "fuel", "repeated_vin"
    )
    assert sorted(clean_df.collect()) == [
        (1, "", "unknown", True),
        (2, "acme", "unknown", False),
        (5, "acme", "unknown", False),
    ]


def test_quality_reports_handle_empty_input(spark):
    assert quality.summarise_retention(make_df(spark, [])).collect() == [
        (0, 0, 0, None)
    ]
    assert quality.summarise_load(make_df(spark, [])).collect() == [
        (0, 0, 0, None, None)
    ]
    assert {
        row[1:] for row in quality.summarise_flags(make_df(spark, [])).collect()
    } == {(0, 0, None)}


def test_clean_table_is_sorted_by_posting_date(spark, tiny_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "forecourt"):
        clean_count = preparation.clean(
            spark, f"{tiny_dir}/listings.parquet", str(tmp_path)
        ).count()

    sort_keys = ["posting_date", "id"]
    files = sorted(tmp_path.glob("*/*.parquet"))
    stored = pa.concat_tables(pq.read_table(file, columns=sort_keys) for file in files)
    assert stored == stored.sort_by([(key, "ascending") for key in sort_keys])
    assert f"kept: {clean_count}" in caplog.text


@pytest.mark.parametrize("job", [preparation.summarise_raw, preparation.validate])
def test_raw_jobs_report_missing_inputs_and_columns(spark, tmp_path, job):
    with pytest.raises(MissingInputError):
        job(spark, str(tmp_path / "absent.parquet"))
    partial_schema = {
        name: data_type
        for name, data_type in LISTING.items()
        if name not in ("year", "lat")
    }
    with pytest.raises(MissingColumnsError, match="lat, year$"):
        job(spark, write(tmp_path / "ads.parquet", [ad(1)], partial_schema))


def test_build_model_features_validates_columns_and_target(spark):
    listings_df = clean_ads(spark, [ad(1)])
    with pytest.raises(MissingColumnsError, match="fuel, year$"):
        build_model_features(listings_df.drop("year", "fuel"))
    for price in ("0D", "double(NULL)"):
        with pytest.raises(PySparkException, match="present and positive"):
            build_model_features(derive(listings_df, price=price)).collect()


@pytest.mark.parametrize(
    "shares", [(0.7, 0.3, 0.0), (0.7, 0.2, 0.2), (1.2, -0.1, -0.1)]
)
def test_split_fractions_must_be_positive_and_sum_to_one(shares):
    with pytest.raises(ValueError, match="fractions"):
        splits.SplitFractions(*shares)


def test_timestamps_and_vins_do_not_leak_across_splits(spark):
    hours = [0, 1, 2, 3, 4, 5, 5, 6, 7, 8]
    vins = ["A", None, None, None, None, "B", None, "A", "B", None]
    listings_df = clean_ads(spark, [ad(n, hours[n], vin=vins[n]) for n in range(10)])
    boundaries = splits.find_boundaries(
        listings_df, splits.SplitFractions(0.6, 0.2, 0.2)
    )
    result = splits.split_chronologically(listings_df, boundaries)

    ids_by_split = (
        result.rows.toArrow().to_pandas().groupby("split").id.agg(sorted).to_dict()
    )
    assert ids_by_split == {
        "train": [0, 1, 2, 3, 4],
        "calibration": [5, 6],
        "test": [9],
    }


@pytest.mark.parametrize(
    ("hours", "vins", "complaint"),
    [
        ([0, 1], "AB", "no rows: test"),
        ([0, 1, 1], "ABC", "calibration and test periods overlap"),
        ([0, 1, 2], "ABA", "share VINs: train, test"),
    ],
)
def test_invalid_splits_are_rejected(spark, hours, vins, complaint):
    listings_df = clean_ads(
        spark, [ad(n, hour, vin=vins[n]) for n, hour in enumerate(hours)]
    )
    splits_df = derive(listings_df, split="array('train', 'calibration', 'test')[id]")
    with pytest.raises(DataCheckError, match=complaint):
        splits.validate_splits(splits.Splits(splits_df))


def test_each_split_is_readable_as_its_own_partition(spark, tmp_path):
    clean_path = str(tmp_path / "clean")
    output_path = str(tmp_path / "splits")
    store.publish_table(clean_ads(spark, [ad(n, n) for n in range(20)]), clean_path)
    preparation.split(spark, clean_path, output_path)

    version_dir = store.get_latest_version(spark, output_path).folder
    assert [
        spark.read.parquet(f"{version_dir}/split={s}").count() for s in splits.SPLITS
    ] == [14, 3, 3]
    assert store.read_table(spark, f"{output_path}/summary").count() == 3


def test_nothing_is_written_if_a_split_is_empty(spark, tmp_path):
    store.publish_table(
        clean_ads(spark, [ad(n) for n in range(20)]), str(tmp_path / "clean")
    )
    with pytest.raises(DataCheckError, match="no rows"):
        preparation.split(spark, str(tmp_path / "clean"), str(tmp_path / "splits"))
    assert not (tmp_path / "splits").exists()


def test_read_splits_reports_missing_split(spark, tmp_path):
    train_only = splits.Splits(derive(clean_ads(spark, [ad(1)]), split="'train'"))
    preparation.publish_splits(train_only, str(tmp_path))
    with pytest.raises(MissingInputError, match="split=test"):
        preparation.read_splits(spark, str(tmp_path), "train", "test")


def test_conformal_split_breaks_timestamp_ties_by_id_and_keeps_duplicates_together(
    spark,
):
    train_df = clean_ads(
        spark, [ad(ad_id) for ad_id in (-5, 1, 2, 3, 4, 5, 6, 2**40, 2**40, 2**41)]
    )
    holdout_df = splits.conformal_split(train_df).where("subset = 'conformal'")
    assert sorted(row.id for row in holdout_df.collect()) == [2**40, 2**40, 2**41]


def test_conformal_split_requires_non_empty_subsets(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.conformal_split(clean_ads(spark, [ad(1)]), fraction=1.0)
    for ads in ([], [ad(1)] * 5):
        with pytest.raises(DataCheckError):
            splits.conformal_split(clean_ads(spark, ads))


@pytest.mark.usefixtures("as_if_large")
def test_cleaning_shuffles_only_candidate_duplicate_vins(spark, monkeypatch):
    vins = [*"AAB", "B", *map(str, range(96)), *[None] * 900]
    raw_df = make_df(spark, [ad(ad_id, vin=vin) for ad_id, vin in enumerate(vins)])
    expected = [(ad_id, ad_id < 4) for ad_id in range(len(vins))]

    clean_df = clean_listings(raw_df)
    assert sorted((row.id, row.repeated_vin) for row in clean_df.collect()) == expected
    assert count_shuffled_rows(clean_df) < len(vins) / 2

    monkeypatch.setattr(lookups, "FILTER_WORDS", 1)
    saturated_filter_rows = clean_listings(raw_df).collect()
    assert (
        sorted((row.id, row.repeated_vin) for row in saturated_filter_rows) == expected
    )


def test_split_written_by_one_task_is_read_in_parallel(spark, tmp_path):
    ids_df = spark.range(1_200_000, numPartitions=1)
    splits_df = derive(ids_df, split="'test'", price="rand(1)", odometer="rand(2)")
    preparation.publish_splits(splits.Splits(splits_df), str(tmp_path))
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        stored_df = preparation.read_splits(spark, str(tmp_path)).test
        assert largest_partition_share(stored_df.select("id")) < 0.4
    assert stored_df.count() == ids_df.count()
