"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from forecourt.sources import store
from forecourt.sources.listing_csv import HEADER_NAMES
from forecourt.sources.schemas import POSTING_DATE, SCORED_LISTING
from forecourt.streaming import coverage, deliveries, feed
from forecourt.streaming.runner import StreamConfig
from tests.made_up import ad, at, to_csv_text, write

ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1, state_partitions=3)


def deliver_part(input_dir: Path, source_path: str, part: int) -> None:
    """Write the last (part 0) or first (part 1) two thirds of a table; the two parts overlap."""
    table = pq.read_table(source_path)
    third = len(table) // 3
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        table[: 2 * third] if part else table[third:], input_dir / f"part{part}.parquet"
    )
    if part:
        # Backdate the modification time to simulate a restored file.
        os.utime(input_dir / "part1.parquet", (1e9, 1e9))


@pytest.fixture
def crash(monkeypatch) -> Callable[[Callable], None]:
    """Return a runner that fails a job after a sink commits a batch but before it is checkpointed."""
    original_commit = store._seal

    def commit_then_fail(spark, version, manifest):
        original_commit(spark, version, manifest)
        if version.batch:
            raise InterruptedError("staged")

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            patch.setattr(store, "_seal", commit_then_fail)
            job()

    return run


def test_coverage_batch_loads_state_only_for_affected_id_ranges(
    spark, tmp_path, monkeypatch
):
    state_bytes_read = spark.sparkContext.accumulator(0)
    original_state_func = coverage._pair_up

    def track_state_reads(key, pdf_iter, state):
        state_bytes_read.add(len(state.get[0]) if state.exists else 0)
        yield from original_state_func(key, pdf_iter, state)

    monkeypatch.setattr(coverage, "_pair_up", track_state_reads)
    calibration_path = write(
        tmp_path / "calibration.parquet", [ad(0, prediction=9e3)], SCORED_LISTING
    )
    scores_dir, dates_dir, output_dir = (
        str(tmp_path / name) for name in ("scores", "dates", "out")
    )
    bytes_per_batch = []
    # Each batch adds ten times as many new IDs as the previous one, plus a date for the first ID.
    for batch_id in range(3):
        ids = (
            n * coverage.IDS_PER_RANGE for n in range(10**batch_id, 2 * 10**batch_id)
        )
        write(
            Path(scores_dir, f"{batch_id}.parquet"),
            (ad(n, prediction=9e3) for n in ids),
            SCORED_LISTING,
        )
        late_date_row = {"id": coverage.IDS_PER_RANGE, "posting_date": at(batch_id)}
        write(Path(dates_dir, f"{batch_id}.parquet"), [late_date_row], POSTING_DATE)
        result_df = coverage.monitor_coverage(
            spark,
            scores_dir,
            calibration_path,
            dates_dir,
            output_dir,
            ONE_FILE_PER_BATCH,
        )
        bytes_per_batch.append(state_bytes_read.value - sum(bytes_per_batch))

    assert bytes_per_batch[2] == bytes_per_batch[1] > 0
    assert [row.listing_count for row in result_df.collect()] == [3]
    assert (
        len(list(Path(output_dir).glob("checkpoint/state/0/[0-9]*")))
        == ONE_FILE_PER_BATCH.state_partitions
    )


def test_delivered_files_are_ingested_exactly_once(spark, tmp_path, crash):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out"

    def run_stream():
        return deliveries.watch_deliveries(
            spark, str(input_dir), str(output_dir), ONE_FILE_PER_BATCH
        )

    input_dir.mkdir()
    (input_dir / "ads_1.csv").write_text(to_csv_text([ad(1), ad(2, price=1.0)]))
    crash(run_stream)
    (input_dir / "ads_2.csv").write_text("")
    (input_dir / "ads_3.csv").write_text(to_csv_text([ad(3)], HEADER_NAMES[1:]))
    (input_dir / "ads [100%]_4.csv").write_text(to_csv_text([ad(4)]))

    assert sorted(run_stream().drop("file_path").collect()) == [
        (1, True, 2, 1, 1),
        (2, False, 0, 0, 0),
        (3, False, 0, 0, 0),
        (4, True, 1, 1, 0),
    ]
    listings_df = store.read_table(spark, str(output_dir / "listings"))
    assert sorted(row.id for row in listings_df.collect()) == [1, 2, 4]
    quarantine_df = store.read_table(spark, str(output_dir / "quarantine"))
    assert quarantine_df.filter("file_id = 3").first().missing_columns == "id"


@pytest.mark.parametrize(
    "job", [deliveries.watch_deliveries, feed.clean_updates, feed.feed_health]
)
def test_empty_input_directory_returns_empty_table(spark, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    assert job(spark, str(tmp_path / "inbox"), str(tmp_path / "out")).isEmpty()


def test_polling_stream_records_empty_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    ledger_path = str(tmp_path / "out" / "ledger")
    input_dir.mkdir()
    (input_dir / "ads_1.csv").write_text(to_csv_text([ad(1)]))
    (input_dir / "ads_2.csv").touch()
    with ThreadPoolExecutor(1) as pool:
        paths = str(input_dir), str(tmp_path / "out")
        future = pool.submit(
            deliveries.watch_deliveries, spark, *paths, StreamConfig(poll_seconds=1)
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                ledger_rows = (
                    store.read_table(spark, ledger_path)
                    .select("file_id", "accepted")
                    .collect()
                )
            finally:
                query.stop()
        assert future.result().count() == 2
    assert sorted(ledger_rows) == [(1, True), (2, False)]
