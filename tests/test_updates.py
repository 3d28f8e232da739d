"""Tests for incremental table updates: ordering, replay and failure recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from forecourt.plans import updates
from forecourt.sources import store
from forecourt.sources.schemas import LISTING_UPDATE
from tests.made_up import ad, update, write

CRAWL = [
    ad(1, 0, vin="A"),
    ad(1, 0, vin="A"),
    ad(2, 24, price=1.0),
    ad(3, 48),
    ad(4, 72, vin="B"),
    ad(5, 96),
]
FEED = [
    update(10, "edit", 200, 200, ad(1, 0, vin="A", price=900.0)),
    update(11, "edit", 200, 200, ad(2, 24, price=2_000.0)),
    update(12, "remove", 210, 400, {"id": 3}),
    update(13, "new", 220, 400, ad(6, 0, vin="B", year=None)),
    update(14, "edit", 205, 600, ad(3, 48)),
    update(9, "edit", 200, 600, ad(1, 0, price=800.0)),
]
EXPECTED_MERGED = [
    (1, 900.0, False),
    (2, 2_000.0, False),
    (4, 10_000.0, True),
    (5, 10_000.0, False),
]


@pytest.fixture
def paths(tmp_path) -> tuple[str, str, str]:
    crawl_path = write(tmp_path / "crawl.parquet", CRAWL)
    write(tmp_path / "feed" / "first.parquet", FEED, LISTING_UPDATE)
    return crawl_path, str(tmp_path / "feed"), str(tmp_path / "out")


def collect_checked_columns(clean_df) -> list[tuple]:
    return sorted(clean_df.select("id", "price", "repeated_vin").collect())


@pytest.mark.parametrize("batch_days", [1, 1_000])
def test_merge_keeps_latest_update_and_is_idempotent_for_any_batch_size(
    spark, paths, batch_days
):
    assert (
        collect_checked_columns(updates.merge_updates(spark, *paths, batch_days))
        == EXPECTED_MERGED
    )

    versions_before = [
        store.versions(spark, f"{paths[2]}/{table}") for table in ("ledger", "clean")
    ]
    assert (
        collect_checked_columns(updates.merge_updates(spark, *paths, batch_days))
        == EXPECTED_MERGED
    )
    assert [
        store.versions(spark, f"{paths[2]}/{t}") for t in ("ledger", "clean")
    ] == versions_before


def test_interrupted_merge_leaves_table_readable_and_resumes(spark, paths, monkeypatch):
    original_commit = store._seal
    ledger_path = f"{paths[2]}/ledger"

    def fail_on_second_batch(session, version, manifest):
        if version.number == 3:
            raise InterruptedError
        original_commit(session, version, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "_seal", fail_on_second_batch)
        updates.merge_updates(spark, *paths)
    committed_versions = store.versions(spark, ledger_path)
    assert sorted(row.id for row in store.read_table(spark, ledger_path).collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]

    assert (
        collect_checked_columns(updates.merge_updates(spark, *paths)) == EXPECTED_MERGED
    )
    assert store.versions(spark, ledger_path)[:2] == committed_versions
    assert len(store.versions(spark, ledger_path)) == 4


def test_merge_applies_late_updates_for_processed_period(spark, paths, tmp_path):
    updates.merge_updates(spark, *paths)
    late_update = update(15, "remove", 199, 199, {"id": 5})
    write(tmp_path / "feed" / "second.parquet", [late_update], LISTING_UPDATE)
    assert (
        collect_checked_columns(updates.merge_updates(spark, *paths))
        == EXPECTED_MERGED[:-1]
    )


def test_merge_applies_distinct_feeds_with_same_size_and_period(spark, paths, tmp_path):
    crawl_path, _, output_dir = paths
    for listing_id, price in ((3, 7_000.0), (5, 8_000.0)):
        edit = update(listing_id, "edit", 200, 200, ad(listing_id, price=price))
        feed_path = write(
            tmp_path / f"feed{listing_id}.parquet", [edit], LISTING_UPDATE
        )
        clean_df = updates.merge_updates(spark, crawl_path, feed_path, output_dir)
    assert collect_checked_columns(clean_df.filter("id IN (3, 5)")) == [
        (3, 7_000.0, False),
        (5, 8_000.0, False),
    ]


def test_daily_summary_refresh_writes_only_affected_days(spark, paths):
    crawl_path, feed_path, output_dir = paths
    ledger_path = f"{output_dir}/ledger"
    summary_path = f"{output_dir}/daily"
    updates.start_ledger(spark, crawl_path, ledger_path)
    updates.refresh_daily_summary(spark, ledger_path, summary_path)
    updates.apply_updates(spark, feed_path, ledger_path)

    for _ in range(2):
        assert sorted(
            updates.refresh_daily_summary(spark, ledger_path, summary_path).collect()
        ) == [
            (date(2020, 12, 20), 1, 900.0),
            (date(2020, 12, 21), 1, 2_000.0),
            (date(2020, 12, 23), 1, 10_000.0),
            (date(2020, 12, 24), 1, 10_000.0),
        ]
    _, refresh_version = store.versions(spark, summary_path)
    written_rows = spark.read.parquet(refresh_version.folder).collect()
    assert sorted(row.posting_day.day for row in written_rows) == [20, 21, 22]
