"""Backfills that replay archived tables through a streaming job and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.inputs import narrow_split_ads
from forecourt.pricing.medians import SOURCE_COLUMNS, SegmentMedians
from forecourt.signals.conformal import CalibratedModel
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import load_table, table_path
from forecourt.streaming import coverage, deliveries, feed
from forecourt.streaming.runner import StreamConfig

STATE_ROWS_PER_PARTITION = 5_000_000


def _build_backfill_config(archive_df: DataFrame, files_per_batch: int) -> StreamConfig:
    """Build a stream config with state partitions sized for at most one entry per archived row."""
    num_cores = archive_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, archive_df.count() // STATE_ROWS_PER_PARTITION)
    return StreamConfig(files_per_batch, state_partitions=num_partitions)
