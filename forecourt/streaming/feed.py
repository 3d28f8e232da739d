"""Streaming jobs over the feed of new, edited and removed listings (at-least-once delivery)."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.times import seconds_between, utc_hour
from forecourt.listings.cleaning import filter_valid_listings
from forecourt.listings.features import POSTING_DAY
from forecourt.listings.quality import with_core_flags
from forecourt.listings.updates import IS_REMOVAL
from forecourt.operators.frames import aggregate, project
from forecourt.signals.conformal import CalibratedModel
from forecourt.signals.opportunities import IS_CONSISTENT, with_labels
from forecourt.sources import files, store
from forecourt.sources.schemas import LISTING_UPDATE
from forecourt.sources.tables import read_raw_listings
from forecourt.streaming.runner import (
    StreamConfig,
    upsert_streaming_aggregates,
    read_parquet_stream,
    run_stream,
)

LATE_SECONDS = 3_600

_IS_NEW = "change_kind = 'new'"
_ALERT_COLUMNS = "update_id id price prediction lower_90 upper_90 opportunity_90 opportunity_gap_90".split()


def clean_updates(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append valid updates to the ``clean`` table and invalid updates to ``quarantine``."""
    clean_writer = store.BatchWriter(spark, files.join(output_path, "clean"))
    quarantine_writer = store.BatchWriter(spark, files.join(output_path, "quarantine"))

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        clean_writer.append(
            filter_valid_listings(batch_df).drop("received_at"), batch_id
        )
        flagged_df = with_core_flags(
            project(batch_df, "*", posting_date_text="posting_date")
        )
        quarantine_writer.append(flagged_df.filter("fails_core_validation"), batch_id)

    feed_df = read_parquet_stream(spark, feed_path, LISTING_UPDATE, pace)
    run_stream(
        _deduplicate_updates(feed_df.filter(f"NOT {IS_REMOVAL}")),
        write_batch,
        output_path,
        pace,
    )
    return clean_writer.read()


def daily_market(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain counts and price statistics for new valid listings by posting day and state."""
    listings_df = filter_valid_listings(
        read_parquet_stream(spark, feed_path, LISTING_UPDATE, pace).filter(_IS_NEW)
    )
    keys = ["posting_day", "state"]
    daily_stats_df = aggregate(
        _deduplicate_updates(
            project(listings_df, "update_id", "state", "price", posting_day=POSTING_DAY)
        ),
        keys,
        listing_count="count(*)",
        mean_price="avg(price)",
        min_price="min(price)",
        max_price="max(price)",
    )
    return upsert_streaming_aggregates(daily_stats_df, keys, output_path, pace)


def feed_health(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain feed volume, latency and data quality metrics by crawl hour."""
    updates_df = project(
        with_core_flags(read_parquet_stream(spark, feed_path, LISTING_UPDATE, pace)),
        "update_id",
        "fails_core_validation",
        crawl_hour=utc_hour("crawled_at"),
        is_removal=IS_REMOVAL,
        lacks_vin="vin IS NULL",
        delay=seconds_between("crawled_at", "received_at"),
    )
    hourly_metrics_df = aggregate(
        _deduplicate_updates(updates_df),
        ["crawl_hour"],
        update_count="count(*)",
        removal_count="count_if(is_removal)",
        invalid_count="count_if(fails_core_validation AND NOT is_removal)",
        null_vin_count="count_if(lacks_vin AND NOT is_removal)",
        late_count=f"count_if(delay > {LATE_SECONDS})",
        max_delay_seconds="max(delay)",
    )
    return upsert_streaming_aggregates(
        hourly_metrics_df, ["crawl_hour"], output_path, pace
    )


def repeated_vins(
    spark: SparkSession,
    listings_path: str,
    feed_path: str,
    output_path: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Track VINs that new listings share with previously crawled listings or with each other.

    The crawled listings are ingested once, in the first micro-batch, so the cost of later batches
    depends only on their own size. The state holds one small entry per listing and one per VIN,
    never a list of all listings for a VIN.
    """
    known_path = files.join(output_path, "known_ads")
    if not store.versions(spark, known_path):
        crawled_df = project(read_raw_listings(spark, listings_path), "vin", "id")
        store.publish_table(crawled_df.filter("vin IS NOT NULL").distinct(), known_path)
    reader = spark.readStream.schema("vin string, id bigint")
    known_df = reader.parquet(store.get_latest_version(spark, known_path).folder)
    feed_df = read_parquet_stream(spark, feed_path, LISTING_UPDATE, pace)
    new_df = feed_df.filter(f"{_IS_NEW} AND vin IS NOT NULL")

    distinct_listings_df = project(new_df, "vin", "id").union(known_df).dropDuplicates()
    combined_df = distinct_listings_df.unionByName(
        project(known_df, "vin", known_id="id"), allowMissingColumns=True
    ).unionByName(project(new_df, "vin", "crawled_at"), allowMissingColumns=True)
    vin_stats_df = aggregate(
        combined_df,
        ["vin"],
        known_ads="count(known_id)",
        new_ads="count(id) - count(known_id)",
        first_crawled_at="min(crawled_at)",
        last_crawled_at="max(crawled_at)",
    )
    repeated_df = vin_stats_df.filter("new_ads >= 1 AND known_ads + new_ads >= 2")
    return upsert_streaming_aggregates(repeated_df, ["vin"], output_path, pace)


def opportunity_alerts(
    spark: SparkSession,
    model_path: str,
    feed_path: str,
    output_path: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append an alert for each valid update priced outside the 90% interval of a saved model."""
    model = CalibratedModel.load(spark, model_path)
    writer = store.BatchWriter(spark, output_path)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        alerts_df = with_labels(model.transform(batch_df)).filter(
            f"NOT {IS_CONSISTENT}"
        )
        writer.append(project(alerts_df, *_ALERT_COLUMNS), batch_id)

    feed_df = read_parquet_stream(spark, feed_path, LISTING_UPDATE, pace)
    run_stream(
        _deduplicate_updates(
            filter_valid_listings(feed_df.filter(f"NOT {IS_REMOVAL}"))
        ),
        write_batch,
        output_path,
        pace,
    )
    return writer.read()


def _deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    return updates_df.dropDuplicates(["update_id"])
