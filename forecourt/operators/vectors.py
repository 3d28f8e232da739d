"""Distributed element-wise summation of NumPy arrays of statistics."""

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Partial sums from up to this many tasks are collected directly; more are first merged by shuffle.
MAX_FETCHED_SUMS = 8

_CHUNK_SIZE = 2**14
_CHUNK_SCHEMA = "name string, start long, kind string, cells binary"
_NUMPY_TYPES = {"bigint": np.int64, "double": np.float64}

_Chunks = Iterable[tuple[tuple[str, int], np.ndarray]]


def sum_arrays(
    rows: DataFrame,
    compute: Callable[[Any], Iterable[tuple[str, np.ndarray]]],
    element_type: str,
    condense: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]] | None = None,
    copies: int = 1,
    gather: Callable[[Iterator[pa.RecordBatch]], Iterable] = iter,
) -> dict[str, np.ndarray]:
    """Run ``compute`` on every batch of a materialized table and sum the resulting arrays by name.

    Each task computes partial sums and splits them into chunks, which are merged across the
    cluster. The totals are returned flattened. They are independent of the partitioning if
    ``element_type`` is 'bigint', but not if it is 'double'.

    Args:
        condense: Callback applied to the totals at each aggregation stage. It may replace totals
            that it knows are complete with their final results. Each name is then summed by a
            single task, so only those results reach the driver.
        copies: Replication factor of the rows, where each replica yields differently named arrays.
            If the partition count does not exceed it, every task can condense its own totals.
        gather: Regroups a task's record batches into the inputs passed to ``compute``.
    """
    dtype = _NUMPY_TYPES[element_type]

    def finalize_sums(pieces: _Chunks) -> dict[str, np.ndarray]:
        totals = _sum_by_key(pieces, dtype)
        by_name = groupby(sorted(totals), key=lambda key: key[0])
        arrays = {
            name: np.concatenate([totals[key] for key in keys])
            for name, keys in by_name
        }
        return condense(arrays) if condense else arrays

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_key(
            (pair for batch in gather(batches) for pair in compute(batch)), dtype
        )
        return _encode_chunks(
            _split_into_chunks(condense(totals) if condense else totals)
        )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = _decode_chunks(batches)
        return _encode_chunks(
            _split_into_chunks(finalize_sums(partials))
            if condense
            else _sum_by_key(partials, dtype).items()
        )

    chunks = rows.mapInArrow(compute_chunks, _CHUNK_SCHEMA)
    num_tasks = rows.rdd.getNumPartitions()
    if num_tasks > (copies if condense else MAX_FETCHED_SUMS):
        num_reducers = min(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        keys = ["name"] if condense else ["name", "start"]
        chunks = chunks.repartition(num_reducers, *keys).mapInArrow(
            merge_chunks, _CHUNK_SCHEMA
        )
    return finalize_sums(_decode_chunks(chunks.toArrow().to_batches()))


def _split_into_chunks(totals: dict[str, np.ndarray]) -> _Chunks:
    for name, values in totals.items():
        for start in range(0, len(values), _CHUNK_SIZE):
            yield (name, start), values[start : start + _CHUNK_SIZE]


def _sum_by_key(arrays: Iterable[tuple[Hashable, np.ndarray]], kind: type) -> dict:
    totals = {}
    for key, values in arrays:
        if key in totals:
            np.add(
                totals[key],
                values.ravel(),
                out=totals[key],
                dtype=kind,
                casting="unsafe",
            )
        else:
            totals[key] = values.astype(kind).ravel()
    return totals


def _encode_chunks(pieces: _Chunks) -> Iterator[pa.RecordBatch]:
    rows = []
    for (name, start), values in pieces:
        if values.dtype == np.int64 and np.abs(values).max() < 2**31:
            values = values.astype(np.int32)
        rows.append(
            dict(name=name, start=start, kind=values.dtype.str, cells=values.tobytes())
        )
    return iter([pa.RecordBatch.from_pylist(rows)] if rows else [])


def _decode_chunks(batches: Iterable[pa.RecordBatch]) -> _Chunks:
    for batch in batches:
        metadata = (batch[name].to_pylist() for name in ("name", "start", "kind"))
        for name, start, dtype, payload in zip(*metadata, batch["cells"]):
            yield (name, start), np.frombuffer(payload.as_buffer(), dtype)
