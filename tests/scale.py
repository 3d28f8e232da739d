"""Helpers to force large-data code paths on small tables and measure partition skew and shuffle size."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import lookups
from forecourt.session import default_settings


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and lower the broadcast and hot-key limits."""
    auto_broadcast_disabled = default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with pytest.MonkeyPatch.context() as patch, auto_broadcast_disabled:
        patch.setattr(lookups, "BROADCAST_BYTES", 2_000)
        patch.setattr(lookups, "HOT_KEY_ROWS", 10)
        patch.setattr(lookups, "MAX_HOT_KEYS", 3)
        yield


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.selectExpr("*", "spark_partition_id() AS part").toArrow()["part"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )
