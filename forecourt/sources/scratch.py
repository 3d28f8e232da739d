"""Store intermediate tables in the cluster's shared folder so they survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import ForecourtError
from forecourt.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors for the lifetime of the application."""
    return files.join(
        _get_run_folder(spark, get_shared_folder(spark)), f"{label}-{uuid4().hex[:12]}"
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: object
) -> DataFrame:
    """Write a DataFrame to temporary Parquet and read it back, truncating its lineage.

    Unlike caching, this allows downstream column pruning and gives the planner the table's size.
    The result uses ``spark``, or the session of ``rows`` by default. Options go to the writer.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.save(path, "parquet", **options)
    return spark.read.schema(rows.schema).parquet(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise ForecourtError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )


@cache
def _get_run_folder(spark: SparkSession, shared: str) -> str:
    folder = files.join(shared, f"forecourt-{uuid4().hex}")
    files.create_temp_folder(spark, folder)
    return folder
