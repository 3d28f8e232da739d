"""Jobs that incrementally update stored tables as listings are inserted, updated and deleted."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import DataCheckError
from forecourt.functions.sql import literals, struct
from forecourt.functions.times import SECONDS_PER_DAY, epoch_period, instant
from forecourt.listings import updates
from forecourt.listings.cleaning import (
    clean_listings,
    clean_listings_for_ids,
    filter_valid_listings,
)
from forecourt.market.summaries import by_day
from forecourt.operators.frames import (
    aggregate,
    create_local_dataframe,
    project,
    require_columns,
)
from forecourt.plans.reports import log
from forecourt.signals import refresh
from forecourt.signals.conformal import SIGNAL_LEVEL, CalibratedModel
from forecourt.signals.opportunities import LABELLED_LISTING
from forecourt.sources import files, store
from forecourt.sources.schemas import LISTING_UPDATE
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_raw_listings, read_with_schema

BATCH_DAYS = 7


def start_ledger(spark: SparkSession, listings_path: str, ledger_path: str) -> None:
    """Initialise the ledger from the raw listings if it does not exist yet."""
    if not store.versions(spark, ledger_path):
        raw_df = read_raw_listings(spark, listings_path)
        store.publish_table(updates.start_ledger(raw_df), ledger_path)


def apply_updates(
    spark: SparkSession,
    updates_path: str,
    ledger_path: str,
    batch_days: int = BATCH_DAYS,
) -> None:
    """Apply the update feed to the ledger in ``received_at`` batches, skipping committed ones.

    Each batch writes only the listings that changed.
    """
    ledger_writer = store.BatchWriter(spark, ledger_path)
    _apply_in_batches(
        spark, updates_path, batch_days, ledger_writer, updates.effective_updates
    )


def merge_updates(
    spark: SparkSession,
    listings_path: str,
    updates_path: str,
    output_path: str,
    batch_days: int = BATCH_DAYS,
) -> DataFrame:
    """Merge updates into the raw ``ledger`` and refresh the derived ``clean`` table."""
    ledger_path = files.join(output_path, "ledger")
    start_ledger(spark, listings_path, ledger_path)
    apply_updates(spark, updates_path, ledger_path, batch_days)
    return refresh_clean_table(spark, ledger_path, files.join(output_path, "clean"))


def refresh_clean_table(
    spark: SparkSession, ledger_path: str, clean_path: str
) -> DataFrame:
    """Refresh the clean table from the ledger, rewriting only the ids that changed."""

    def build_incremental(listings: DataFrame, changes_df: DataFrame) -> DataFrame:
        ids_df = materialize(updates.find_ids_to_reclean(listings, changes_df))
        return ids_df.join(clean_listings_for_ids(listings, ids_df), "id", "left")

    return _refresh(
        spark,
        ledger_path,
        clean_path,
        clean_listings,
        build_incremental,
        "id",
        "price IS NULL",
    )


def refresh_daily_summary(
    spark: SparkSession, ledger_path: str, summary_path: str
) -> DataFrame:
    """Refresh the daily summary from the ledger, recomputing only the days that changed."""

    def build_full(listings: DataFrame) -> DataFrame:
        return by_day(filter_valid_listings(listings))

    def build_incremental(listings: DataFrame, changes_df: DataFrame) -> DataFrame:
        days = [
            day
            for (day,) in project(changes_df, "posting_day")
            .dropna()
            .distinct()
            .collect()
        ]
        summary_df = build_full(
            listings.filter(f"posting_day IN ({literals(days or [None])})")
        )
        changed_days_df = create_local_dataframe(spark, "posting_day date", zip(days))
        return changed_days_df.join(summary_df, "posting_day", "left")

    delete_where = "listing_count IS NULL"
    return _refresh(
        spark,
        ledger_path,
        summary_path,
        build_full,
        build_incremental,
        "posting_day",
        delete_where,
    )


def refresh_signals(
    spark: SparkSession,
    model_path: str,
    extract_path: str,
    updates_path: str,
    output_path: str,
    batch_days: int = BATCH_DAYS,
) -> DataFrame:
    """Refresh a dashboard extract's signals, repricing only the listings that changed.

    The first run initialises the ``ledger`` from the extract, which must come from the same
    calibrated model. Every run applies pending batches and publishes the ranked ``signals`` as CSV.
    """
    model = CalibratedModel.load(spark, model_path)
    log.info(
        "Intervals reach %.0f dollars.", model.calibration.half_width(SIGNAL_LEVEL)
    )
    ledger_writer = store.BatchWriter(spark, files.join(output_path, "ledger"))
    initial_batch_id = (
        "model_" + store.get_latest_version(spark, model_path).folder.rpartition("/")[2]
    )
    if not ledger_writer.has_batches:
        extract_df = read_with_schema(spark, extract_path, LABELLED_LISTING)
        ledger_writer.upsert(
            refresh.start_ledger(extract_df), initial_batch_id, keys=["id"]
        )
    if initial_batch_id not in ledger_writer:
        raise DataCheckError(
            f"The signals at {output_path} were priced by another model."
        )

    reprice = partial(refresh.changed_signals, model=model)
    _apply_in_batches(spark, updates_path, batch_days, ledger_writer, reprice)
    ranked_df = refresh.ranked_signals(materialize(ledger_writer.read()))
    return store.publish_csv(ranked_df, files.join(output_path, "signals"))


def _apply_in_batches(
    spark: SparkSession,
    updates_path: str,
    batch_days: int,
    ledger_writer: store.BatchWriter,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """For each period, upsert by id the result of ``compute_changes(updates, current ledger)``.

    The batch id combines the period with a digest of its updates, so a committed period is applied
    again if its updates have changed in any way.
    """
    if batch_days < 1:
        raise ValueError("A batch must span at least one day.")
    updates_df = store.read_table(spark, updates_path)
    require_columns(updates_df, LISTING_UPDATE, updates_path)
    batch_seconds = batch_days * SECONDS_PER_DAY
    row_hash = f"xxhash64(to_json({struct(*LISTING_UPDATE)}))"
    periods_df = aggregate(
        project(
            updates_df,
            period=epoch_period("received_at", batch_seconds),
            content=row_hash,
        ),
        ["period"],
        digest="md5(concat(count(*), ' ', sum(CAST(content AS DECIMAL(38, 0)))))",
    )
    for period, digest in sorted(periods_df.collect()):
        batch_id = f"day{period * batch_days}_{digest}"
        if batch_id in ledger_writer:
            continue
        start, end = (
            instant(bound * batch_seconds * 1_000_000) for bound in (period, period + 1)
        )
        batch_df = updates_df.filter(f"received_at >= {start} AND received_at < {end}")
        ledger_writer.upsert(
            compute_changes(batch_df, ledger_writer.read()), batch_id, keys=["id"]
        )
        log.info("Applied batch %s", batch_id)


def _refresh(
    spark: SparkSession,
    ledger_path: str,
    target_path: str,
    build_full: Callable[[DataFrame], DataFrame],
    build_incremental: Callable[[DataFrame, DataFrame], DataFrame],
    merge_key: str,
    delete_where: str,
) -> DataFrame:
    """Incrementally refresh a table derived from the ledger and return it.

    The first run publishes the result of ``build_full`` on the active listings. Later runs upsert
    the result of ``build_incremental`` on the active listings and the ledger diff. Each version
    uses its source ledger version as the batch id.
    """
    ledger_version = store.get_latest_version(spark, ledger_path).number
    history = store.versions(spark, target_path)
    ledger_df = store.read_table(
        spark, ledger_path, as_of=ledger_version, sieve=not history
    )
    if not history:
        return store.publish_table(
            build_full(updates.get_active_ads(ledger_df)),
            target_path,
            batch=str(ledger_version),
        )
    if history[-1].batch != str(ledger_version):
        previous_df = store.read_table(spark, ledger_path, as_of=int(history[-1].batch))
        upsert_df = build_incremental(
            updates.get_active_ads(ledger_df),
            materialize(updates.diff_ledgers(previous_df, ledger_df)),
        )
        store.BatchWriter(spark, target_path).upsert(
            upsert_df, str(ledger_version), [merge_key], delete_where=delete_where
        )
    return store.read_table(spark, target_path)
