"""Ingest listing CSV files exactly once as they arrive, with a ledger of per-file record counts."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.listings.quality import IS_VALID
from forecourt.operators.frames import aggregate, derive, project
from forecourt.session import default_settings, get_file_listing_settings
from forecourt.sources import files, listing_csv, store
from forecourt.sources.scratch import materialize
from forecourt.sources.text_files import TextFiles
from forecourt.streaming.runner import (
    StreamConfig,
    create_file_stream_reader,
    run_stream,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_COUNT_EXPRS = {
    "record_count": "count(*)",
    "clean_count": f"count_if({IS_VALID})",
    "rejected_count": f"count(*) - count_if({IS_VALID})",
}


def watch_deliveries(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Ingest CSV files as they arrive in a folder.

    Appends their records to ``listings``, rejected files to ``quarantine``, and one row per file to
    ``ledger``. Returns the ledger.
    """
    files.require_path(spark, input_path)
    listings, quarantine, ledger = (
        store.BatchWriter(spark, files.join(output_path, name))
        for name in ("listings", "quarantine", "ledger")
    )

    def record_empty_files() -> None:
        """Find and record zero-byte files separately, since the stream emits no rows for them."""
        empty_files = listing_csv.inspect_empty_files(TextFiles(spark, [input_path]))
        zero_counts = dict.fromkeys(_COUNT_EXPRS, "0L")
        for writer, entries in (
            (quarantine, listing_csv.get_rejected_files(empty_files)),
            (ledger, derive(_select_delivered_files(empty_files), **zero_counts)),
        ):
            new_entries = materialize(
                entries.join(writer.read(), "file_path", "left_anti")
            )
            if not new_entries.isEmpty():
                writer.append(new_entries, f"empty_{uuid4().hex}")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Safe to collect: the number of paths is bounded by pace.files_per_batch.
        source = TextFiles(spark, [row.path for row in batch_df.collect()])
        headers = listing_csv.inspect_files(source)
        quarantine.append(listing_csv.get_rejected_files(headers), batch_id)
        records = listings.append(listing_csv.read_records(source, headers), batch_id)
        counts = aggregate(records, ["file_path"], **_COUNT_EXPRS)
        ledger_entries = _select_delivered_files(headers).join(
            counts, "file_path", "left"
        )
        ledger.append(ledger_entries.fillna(0, list(_COUNT_EXPRS)), batch_id)
        # Empty files count toward the batch limit but emit no rows, so a full batch had none.
        if pace.poll_seconds and len(source.paths) < pace.files_per_batch:
            record_empty_files()

    with default_settings(spark, get_file_listing_settings(spark)):
        reader = create_file_stream_reader(spark, pace)
        file_stream = reader.load(
            input_path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
    # The stream provides only file paths; process_batch parses each file using its own header.
    run_stream(file_stream.select("path"), process_batch, output_path, pace)
    record_empty_files()
    return ledger.read()


def _select_delivered_files(headers: DataFrame) -> DataFrame:
    return project(headers, "file_path", "file_id", "accepted")
