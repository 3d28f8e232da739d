"""Helpers for running this package's NumPy kernels in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.sources import files
from forecourt.sources.scratch import new_scratch_path

# Sanitized ``text`` column for kernels: null becomes empty, and invalid UTF-8 becomes U+FFFD.
VALID_UTF8_TEXT = "make_valid_utf8(coalesce(text, ''))"

# Spark's 64 MB default is too large: batches are held in several copies, off-heap and per worker.
BATCH_BYTES = 2**21
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed kernel overhead per row, even for empty text, in equivalent bytes of text.
_ROW_BYTES = 128

Batches = Iterator[pa.RecordBatch]


def apply_to_text(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply a kernel to ``text`` as an Arrow UDF, in slices of about ``slice_bytes`` bytes."""

    def apply_in_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _release_memory_after(arrays):
            batches = split_batches([pa.record_batch({"text": texts})], slice_bytes)
            yield pa.concat_arrays([kernel(batch["text"]) for batch in batches])

    _prepare_workers(spark)
    return arrow_udf(apply_in_slices, result_type)(expr(VALID_UTF8_TEXT))


def apply_to_values(
    spark: SparkSession,
    function: Callable[..., object],
    result_type: str,
    *columns: str,
) -> Column:
    """Apply a Python function to each row's values, transferring them in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(values.to_pylist() for values in arrays)), arrow_type
        )

    _prepare_workers(spark)
    return arrow_udf(map_rows, result_type)(*map(expr, columns))


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply a kernel to each group. The caller must bound group sizes."""
    _prepare_workers(left.sparkSession)
    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(kernel, schema)
    )


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that depends on this package."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: _release_memory_after(kernel(batches)), schema)


def split_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches into smaller ones with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, target_bytes)
        )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding the last row, is below ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    text_indices = word_lists.value_parent_indices().filter(is_word).to_numpy()
    return word_lists.flatten().filter(is_word), text_indices.astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _release_memory_after[Item](items: Iterator[Item]) -> Iterator[Item]:
    """Yield all items, then release Arrow's unused memory to the operating system."""
    yield from items
    pa.default_memory_pool().release_unused()


@cache
def _prepare_workers(spark: SparkSession) -> None:
    """Set a small default Arrow batch size and ship this package to the workers."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which ``--py-files`` has already shipped.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, package_dir.name) + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
