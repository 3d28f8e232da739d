"""File utilities built on the Hadoop FileSystem API, for any path Spark can resolve."""

import re
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from forecourt.errors import MissingInputError
from forecourt.session import get_java_class

_COPY_BUFFER_BYTES = 2**20


class Workspace:
    """A new hidden staging folder under ``parent``, owned by the run that creates it."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, f"_staged-{uuid4().hex}")
        self._system, self._location = _create_new_folder(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve(spark, join(escape(folder), pattern))
    statuses = fs.globStatus(hadoop_path)
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    if not paths:
        return []
    # Concatenate in the JVM: fetching thousands of paths with one Py4J call each takes seconds.
    return (
        get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting any existing target. Atomic on local file systems and HDFS."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    gateway = spark.sparkContext._gateway
    if is_instance_of(gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        # Hadoop's rename with overwrite would leave a stale checksum file next to the new content.
        raw_fs = fs.getRawFileSystem()
        checksum_path = fs.getChecksumFile(source_path)
        if raw_fs.exists(checksum_path):
            raw_fs.rename(checksum_path, fs.getChecksumFile(target_path))
        if not raw_fs.rename(source_path, target_path):
            raise OSError(f"Could not create {target}")
    else:
        options = get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
        overwrite = gateway.new_array(options, 1)
        overwrite[0] = options.OVERWRITE
        get_java_class(spark, "org.apache.hadoop.fs.FileUtil").rename(
            fs, source_path, target_path, overwrite
        )


def concatenate(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate files into a new file in the same folder. Do not use the sources afterwards.

    HDFS only relinks their blocks. Without native concat, the bytes are streamed through the JVM.
    """
    fs, target_path = _resolve(spark, target)
    parts = [_resolve(spark, source)[1] for source in sources]
    parts = [part for part in parts if fs.getFileStatus(part).getLen()]
    supports_concat = fs.hasPathCapability(target_path, "fs.capability.paths.concat")
    output_stream = fs.create(target_path, False)
    try:
        for part in () if supports_concat else parts:
            input_stream = fs.open(part, _COPY_BUFFER_BYTES)
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
    finally:
        output_stream.close()
    if supports_concat:
        path_class = get_java_class(spark, "org.apache.hadoop.fs.Path")
        paths = spark.sparkContext._gateway.new_array(path_class, len(parts))
        for index, part in enumerate(parts):
            paths[index] = part
        fs.concat(target_path, paths)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _create_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


def _create_new_folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")
    return fs, hadoop_path


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
