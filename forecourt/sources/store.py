"""Versioned storage for published tables, models and reports.

Every write goes to a new numbered folder under the output path and commits by adding a manifest::

    clean/v000001-5f0c1d2e/part-00000-....parquet
    clean/v000001-5f0c1d2e/_manifest.json
    clean/v000002-9b1a77c0/part-00000-....parquet     (no manifest: this run was interrupted)

Readers see only folders that have a manifest. A rerun therefore replaces a result atomically, an
interrupted run leaves the last committed version readable, and nothing is ever deleted. Each path
supports only one writer at a time.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.errors import MissingInputError
from forecourt.functions.sql import quoted, struct
from forecourt.operators.frames import derive, project
from forecourt.operators.lookups import split_by_bloom_filter
from forecourt.sources import files

MANIFEST = "_manifest.json"
REPORT_FILE = "report.md"
_VERSION_FOLDER_GLOB = "v" + "[0-9]" * 6 + "*-*"

# Compact the table after this many upserts to bound the merge-on-read cost.
MAX_PENDING_UPSERTS = 32

# Standard CSV quoting, whitespace preserved, times in UTC, null as an empty field and '' as "".
_CSV_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": CSV_WRITE_OPTIONS}
# With the default null marker, which is the empty string, a quoted "" would be read as null too.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": "true", "nullValue": "\0", "lineSep": "\n"},
}


class Version(NamedTuple):
    """A committed write; ``batch`` is the ID of the input batch that produced it, or empty."""

    number: int
    batch: str
    folder: str


def versions(spark: SparkSession, path: str) -> list[Version]:
    """List the committed versions at a path, oldest first."""
    committed = []
    for manifest in files.glob(spark, path, f"{_VERSION_FOLDER_GLOB}/{MANIFEST}"):
        folder = manifest.rpartition("/")[0]
        number, _, *batch = folder.rpartition("/")[2].split("-", 2)
        committed.append(Version(int(number[1:]), "".join(batch), folder))
    return sorted(committed)


def get_latest_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version at a path, or raise ``MissingInputError``."""
    history = versions(spark, path)
    if not history:
        raise MissingInputError(f"Nothing complete is stored at {path}")
    return history[-1]


def open_latest_version(spark: SparkSession, path: str) -> tuple[str, dict[str, Any]]:
    """Return the folder and manifest of the latest committed version."""
    version = get_latest_version(spark, path)
    return version.folder, _manifest(spark, version)


@contextmanager
def publishing(
    spark: SparkSession, path: str, manifest: dict[str, Any]
) -> Iterator[str]:
    """Yield a new output folder and commit it as the latest version if the block succeeds."""
    version = _next_version(path, versions(spark, path))
    yield version.folder
    _seal(spark, version, manifest)


def publish_report(spark: SparkSession, markdown: str, path: str) -> None:
    """Replace the Markdown report at a path."""
    with publishing(spark, path, {"format": "markdown"}) as folder:
        files.write_text(spark, files.join(folder, REPORT_FILE), markdown)


def publish_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    batch: str = "",
    **options: object,
) -> DataFrame:
    """Replace the Parquet table at a path and read it back. Options are passed to the writer."""
    version = _next_version(path, versions(rows.sparkSession, path), batch)
    return _write_version(
        rows, version, since=version.number, partition_by=partition_by, **options
    )


def publish_csv(rows: DataFrame, path: str) -> DataFrame:
    """Replace the CSV table at a path and read it back. Every file has a header."""
    version = _next_version(path, versions(rows.sparkSession, path))
    return _write_version(rows, version, since=version.number, file_format="csv")


class BatchWriter:
    """Idempotent batch writer for a versioned table. It must be the table's only writer.

    Versions are listed once at construction, so the cost of a write does not grow with the table's
    history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._history = versions(spark, path)
        self._batches = {version.batch: version for version in self._history}

    def __contains__(self, batch: str) -> bool:
        return batch in self._batches

    @property
    def has_batches(self) -> bool:
        """Whether any batch has been committed."""
        return bool(self._history)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return _read_versions(self._spark, self._path, self._history)

    def append(self, rows: DataFrame, batch: str) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        if batch not in self:
            self._add(rows, batch, since=1)
        version = self._batches[batch]
        return _load(self._spark, [version], _manifest(self._spark, version))

    def upsert(
        self,
        rows: DataFrame,
        batch: str,
        keys: Sequence[str],
        delete_where: str = "false",
    ) -> None:
        """Upsert a batch unless it is already committed.

        The batch's rows for a key replace all stored rows for that key; rows matching
        ``delete_where`` act as tombstones. Only the batch is written, and it is merged on read.
        """
        if batch in self:
            return
        if not self._history:
            self._add(rows.filter(f"NOT ({delete_where})"), batch, since=1)
            return
        next_number = self._history[-1].number + 1
        since = _manifest(self._spark, self._history[-1])["since"]
        self._add(
            derive(rows, _version=str(next_number), _deleted=delete_where),
            batch,
            since,
            keys,
        )
        if next_number - since >= MAX_PENDING_UPSERTS:
            self._add(self.read(), batch, since=next_number + 1)

    def _add(
        self, rows: DataFrame, batch: str, since: int, keys: Sequence[str] = ()
    ) -> None:
        version = _next_version(self._path, self._history, batch)
        _write_version(rows, version, since, keys)
        self._history.append(version)
        self._batches[batch] = version


def read_table(
    spark: SparkSession, path: str, as_of: int | None = None, sieve: bool = False
) -> DataFrame:
    """Read a published table, optionally as of a version number, or fall back to plain Parquet.

    Args:
        sieve: Use a Bloom filter so that only rows an upsert may have replaced are shuffled. This
            scans the table twice and is intended for callers that read all rows and columns.
    """
    history = [v for v in versions(spark, path) if as_of is None or v.number <= as_of]
    return _read_versions(spark, path, history, sieve)


def _read_versions(
    spark: SparkSession, path: str, history: Sequence[Version], sieve: bool = False
) -> DataFrame:
    if not history:
        return _read_plain_parquet(spark, path)

    manifest = _manifest(spark, history[-1])
    active = [version for version in history if version.number >= manifest["since"]]
    if not manifest["keys"]:
        return _load(spark, active, manifest)
    base_df = _load(spark, active[:1], _manifest(spark, active[0]))
    return _merge_changes(
        base_df, _load(spark, active[1:], manifest), manifest["keys"], sieve
    )


def _read_plain_parquet(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path)
    try:
        return spark.read.parquet(files.escape(path))
    except AnalysisException as error:
        # Spark finds no data files because it does not scan uncommitted version folders.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise MissingInputError(f"Nothing complete is stored at {path}") from error
        raise


def _merge_changes(
    whole: DataFrame, changes: DataFrame, keys: Sequence[str], sieve: bool
) -> DataFrame:
    # A plain join allows predicate pushdown and lets adaptive query execution handle skewed keys.
    key = struct(*keys)
    base_df = derive(whole, _key=key)
    changed_keys = project(changes, _key=key)
    if sieve:
        candidates, unmatched = split_by_bloom_filter(base_df, changed_keys, "_key")
        unchanged = candidates.join(changed_keys, "_key", "left_anti").unionByName(
            unmatched
        )
    else:
        unchanged = base_df.join(changed_keys, "_key", "left_anti")
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY _version DESC)"
    latest_changes = derive(changes, _age=rank_expr).filter("_age = 1 AND NOT _deleted")
    return unchanged.drop("_key").unionByName(
        project(latest_changes, *map(quoted, whole.columns))
    )


def _next_version(path: str, history: Sequence[Version], batch: str = "") -> Version:
    number = history[-1].number + 1 if history else 1
    # The random suffix prevents a retry from colliding with files left by an interrupted attempt.
    name = f"v{number:06d}-{uuid4().hex[:8]}" + (f"-{batch}" if batch else "")
    return Version(number, batch, files.join(path, name))


def _write_version(
    rows: DataFrame,
    version: Version,
    since: int,
    keys: Sequence[str] = (),
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Write and commit a version whose table snapshot spans the versions from ``since`` onward."""
    spark = rows.sparkSession
    rows.write.save(
        version.folder,
        format=file_format,
        partitionBy=list(partition_by) or None,
        **_WRITE_OPTIONS[file_format] | options,
    )
    schema = rows.schema.jsonValue()
    manifest = {
        "format": file_format,
        "since": since,
        "keys": list(keys),
        "schema": schema,
    }
    _seal(spark, version, manifest)
    return _load(spark, [version], manifest)


def _load(
    spark: SparkSession, parts: Sequence[Version], manifest: dict[str, Any]
) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    df = spark.read.load(
        [files.escape(version.folder) for version in parts],
        format=manifest["format"],
        schema=schema,
        **_READ_OPTIONS[manifest["format"]],
    )
    return df if df.columns == schema.names else project(df, *map(quoted, schema.names))


def _seal(spark: SparkSession, version: Version, manifest: dict[str, Any]) -> None:
    files.write_text(spark, files.join(version.folder, MANIFEST), json.dumps(manifest))


def _manifest(spark: SparkSession, version: Version) -> dict[str, Any]:
    return json.loads(files.read_text(spark, files.join(version.folder, MANIFEST)))
