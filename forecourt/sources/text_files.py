"""Read files line by line with Spark's text source, from any storage the session supports.

A path is a file or a folder, which is read recursively. Names starting with ``.`` or ``_`` are
ignored, and compressed files are decompressed. Lines are split on LF and keep any carriage return.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.frames import aggregate, derive, project
from forecourt.session import (
    default_settings,
    get_java_class,
    get_file_listing_settings,
    clone_session,
)
from forecourt.sources import files
from forecourt.sources.scratch import materialize

IS_BLANK = r"text IN ('', '\r')"

# After its first line is read, each file stays open until the task ends.
_OPEN_FILES_PER_TASK = 32
_ONE_FILE_PER_PARTITION = {
    "spark.sql.files.maxPartitionBytes": str(2**50),
    "spark.sql.files.openCostInBytes": str(2**50),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class TextFiles(NamedTuple):
    """A text source over the files at ``paths`` whose names match the ``names`` glob."""

    spark: SparkSession
    paths: Sequence[str]
    names: str = "*"

    @classmethod
    def at(cls, spark: SparkSession, path: str, name_glob: str = "*") -> "TextFiles":
        """Create a source for a single path; raise if the path does not exist."""
        files.require_path(spark, path)
        return cls(spark, [path], name_glob)

    def lines(self) -> DataFrame:
        """Return each line's ``text``, ``uri``, split offset (``start``) and position (``place``).

        Positions are unique and increase within a split. Positions and splits vary between scans.
        """
        return project(
            self._load("text"),
            uri="_metadata.file_path",
            start="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            text="make_valid_utf8(value)",
        )

    def first_lines(self) -> DataFrame:
        """Materialize each ``file_path`` with its first non-blank line as ``text``, or '' if none.

        No file is read beyond that line.
        """
        per_file_source = self._replace(
            spark=clone_session(self.spark, _ONE_FILE_PER_PARTITION)
        )
        source = per_file_source._load("text")
        files_df, file_count = _input_files(source)
        lines = project(
            source, file_path=uri_to_path("_metadata.file_path"), text="value"
        )
        first_rows = _first_row_per_partition(lines.filter(f"NOT {IS_BLANK}"))
        coalesced = first_rows.coalesce(
            math.ceil(file_count / _OPEN_FILES_PER_TASK) or 1
        )
        with_defaults = coalesced.union(derive(files_df, text="''"))
        headers = aggregate(
            with_defaults, ["file_path"], text="make_valid_utf8(max(text))"
        )
        return materialize(headers, self.spark)

    def without_content(self) -> DataFrame:
        """Return the ``file_path`` of each zero-byte file, for which Spark's sources emit no rows."""
        source = self._load("binaryFile")
        files_df, _ = _input_files(source)
        return files_df.subtract(project(source, uri_to_path("_metadata.file_path")))

    def _load(self, file_format: str) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": self.names,
            "lineSep": "\n",
        }
        with default_settings(self.spark, get_file_listing_settings(self.spark)):
            return self.spark.read.load(
                list(map(files.escape, self.paths)), file_format, **options
            )


def uri_to_path(uri: str) -> str:
    """Build a SQL expression converting a URI to a Hadoop path, such as ``file:/in box/a.csv``."""
    return rf"url_decode(replace(regexp_replace({uri}, r'^([^/]+):///', '$1:/'), '+', '%2B'))"


def _input_files(source: DataFrame) -> tuple[DataFrame, int]:
    """Return ``inputFiles`` as a DataFrame and a count, without fetching each path from the JVM."""
    spark = source.sparkSession
    uris = source._jdf.inputFiles()
    encoder = get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    uri_seq = get_java_class(spark, "scala.Predef").genericWrapArray(uris).toSeq()
    files_df = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, encoder).toDF(), spark
    )
    return project(files_df, file_path=uri_to_path("value")), len(uris)


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Stop each partition's scan after one row, using only the LocalLimit of ``limit(1)``."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    dataset_class = get_java_class(spark, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)
