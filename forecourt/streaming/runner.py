"""Helpers for reading file streams and writing them to idempotent sinks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from forecourt.session import (
    default_settings,
    forced_setting,
    get_file_listing_settings,
)
from forecourt.sources import files, store
from forecourt.sources.schemas import to_ddl

# Without a watermark the state grows with the feed, so it is kept on disk, not on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A sink takes a micro-batch and its ID. It must be idempotent, since a batch may be replayed.
Sink = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamConfig:
    """File stream settings. If ``poll_seconds`` is 0, the stream stops once it has caught up.

    ``state_partitions`` applies only on the first run, after which the checkpoint fixes the
    partition count. Choose it based on the eventual state size, not the current cluster size.
    """

    files_per_batch: int = 1_000
    poll_seconds: int = 0
    state_partitions: int = 200


def create_file_stream_reader(
    spark: SparkSession, config: StreamConfig
) -> DataStreamReader:
    """Create a stream reader for files of any age; Spark's default skips those over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=config.files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Mapping[str, str], config: StreamConfig
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the given schema."""
    files.require_path(spark, path)
    return create_file_stream_reader(spark, config).schema(to_ddl(schema)).parquet(path)


def checkpoint_path(output_path: str) -> str:
    """Return the checkpoint path, colocated with the output since neither is usable alone."""
    return files.join(output_path, "checkpoint")


def run_stream(
    stream_df: DataFrame,
    sink: Sink,
    output_path: str,
    config: StreamConfig,
    mode: str = "append",
) -> None:
    """Write a stream to a sink in micro-batches, resuming from the last checkpoint."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store. Materialize it exactly once, whether the
        # sink reads the batch several times or skips it because it was already written.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            sink(batch_df, str(batch_id))
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": f"{config.poll_seconds} seconds"}
        if config.poll_seconds
        else {"availableNow": True}
    )
    with default_settings(spark, _STATE_SETTINGS | get_file_listing_settings(spark)):
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with forced_setting(
            spark, "spark.sql.shuffle.partitions", str(config.state_partitions)
        ):
            query = writer.start(checkpointLocation=checkpoint_path(output_path))
        query.awaitTermination()
    if not files.glob(spark, checkpoint_path(output_path), "commits/[0-9]*"):
        # No data has arrived yet. Write an empty batch so the output tables exist for readers.
        sink(spark.createDataFrame([], stream_df.schema), "-1")


def upsert_streaming_aggregates(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_path: str,
    config: StreamConfig,
) -> DataFrame:
    """Run a streaming aggregation, upserting the groups updated by each micro-batch."""
    writer = store.BatchWriter(aggregated_df.sparkSession, output_path)
    run_stream(
        aggregated_df,
        partial(writer.upsert, keys=keys),
        output_path,
        config,
        mode="update",
    )
    return writer.read()
