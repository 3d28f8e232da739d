"""Training data stored as size-bounded shards, and the per-shard aggregations run in each pass.

Every result of a pass is a sum of integers, one per row, that depend only on that row and on the
trees. The fitted model is therefore independent of how the rows are sharded.

Histogram size does not depend on the row count. When there are too few rows to use all cores, the
table is therefore replicated, and each replica (a "lane") processes a subset of the trees.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from forecourt.operators.frames import derive
from forecourt.operators.vectors import sum_arrays
from forecourt.pricing.base import PRICE_FLOOR
from forecourt.pricing.boosting.histograms import GradientStats, Offer
from forecourt.pricing.boosting.trees import (
    Objective,
    Trees,
    to_matrix,
    gather_steps,
    to_prices,
)
from forecourt.sources import files
from forecourt.sources.scratch import materialize, new_scratch_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per shard, and the number of shards a task needs to amortise the cost of its histograms.
SHARD_ROWS = 20_000
SHARDS_PER_TASK = 5
# A file with this many shards is still read as one split, which keeps tasks balanced in every pass.
MAX_SHARDS_PER_TASK = 100
# Number of shards that a task merges into one. The result still fits in the CPU cache.
JOINED_SHARDS = 3
# Histograms are built from this many shards at a time, which bounds task memory.
SHARDS_PER_SWEEP = 42
# Maximum number of bin edges per feature, so that a bin index fits in one byte.
MAX_EDGES = 255
DOLLAR_UNITS = 1_000
# Number of trees for which a single task sums the histograms and selects the splits.
TREES_PER_SUM = 8
# Checkpointing a row's scores costs about as much as evaluating CHECKPOINT_TREES trees on it.
# Starting that job takes as long as a task needs to evaluate one tree on STORE_START_ADS rows.
CHECKPOINT_TREES = 300
STORE_START_ADS = 10**8

# Row roles: used for fitting, for computing the training loss, or for computing the held-out loss.
FIT, TRAIN_LOSS, HELD_OUT_LOSS = range(3)

_SHARD_SCHEMA = "lane int, role int, inputs binary, prices binary, scores binary"
# Each shard takes megabytes, and by default Parquet buffers 100 rows before checking their size.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**25,
}
# Number of low-order float bits that are ignored when computing bin edges.
_IGNORED_BITS = 16
_NUM_RADIX_BUCKETS = 2 ** (32 - _IGNORED_BITS)
_GOLDEN_SECTION = 0.618034


class Shard(NamedTuple):
    """Samples of one role. ``inputs`` has one row per feature and ``scores`` one row per model."""

    lane: int
    role: int
    inputs: np.ndarray
    prices: np.ndarray
    scores: np.ndarray


class PassPlan(NamedTuple):
    """The work to run for one model in one pass. Its tree thresholds are bin indices.

    Attributes:
        measured: Trees already evaluated since the last score checkpoint.
        fresh: The subsequent trees, which this pass evaluates.
        offers: Candidate splits for the trees that are still growing.
    """

    objective: Objective
    measured: Trees
    fresh: Trees
    offers: Sequence[Offer]

    def on(
        self, shards: Sequence[Shard], model: int, share: int, num_shares: int
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield ``losses<role>``, or ``leaf_rows`` and ``histograms<part>``, for a slice of trees.

        All shards must have the same role, and the caller sums results with the same name. Each
        histogram array has its row count appended as the last element.
        """
        start, end = _bounds(len(self.fresh.steps), share, num_shares)
        prior_trees = self.measured.followed_by(self.fresh.part(0, start))
        gradients = []
        for shard in shards:
            scores = prior_trees.add_to(shard.scores[model], shard.inputs)
            new_trees = self.fresh.part(start, end)
            metrics = []
            for steps, leaf in zip(
                new_trees.steps.astype(float), new_trees.leaves(shard.inputs)
            ):
                scores += gather_steps(steps, leaf)
                if shard.role == FIT:
                    metrics.append(np.bincount(leaf, minlength=len(steps)))
                else:
                    metrics.append(self._loss(shard.prices, scores))
            if shard.role != FIT:
                yield f"losses{shard.role}", np.array(metrics)
                continue
            yield "leaf_rows", np.array(metrics)
            scores = self.fresh.part(end).add_to(scores, shard.inputs)
            gradients.append(self.objective.pulls(shard.prices, scores))
        if not gradients:
            return
        bins = np.hstack([shard.inputs for shard in shards])
        stats = GradientStats(*np.hstack(gradients))
        for label, candidates in self.offers_of(share, num_shares).items():
            yield f"histograms{label}", np.append(
                candidates.histograms_of(bins, stats), bins.shape[1]
            )

    def offers_of(self, share: int, num_shares: int) -> dict[str, Offer]:
        """Return a tree slice's candidate splits, in chunks keyed by ``<offer>/<first tree>``."""
        chunks = {}
        for index, candidates in enumerate(self.offers):
            first, end = _bounds(len(candidates.inputs), share, num_shares)
            for start in range(first, end, TREES_PER_SUM):
                chunks[f"{index}/{start}"] = candidates.part(
                    start, min(start + TREES_PER_SUM, end)
                )
        return chunks

    def _loss(self, prices: np.ndarray, scores: np.ndarray) -> float:
        predicted = to_prices(scores, self.objective.first_score, self.objective.loss)
        losses = self.objective.losses(prices - np.maximum(predicted, PRICE_FLOOR))
        return np.rint(losses * DOLLAR_UNITS).sum()


class ShardTable:
    """A table in shared storage with one row per shard, holding its bins, prices and scores.

    Passes are read-only and keep no executor state, so any task can be retried on any executor.

    Attributes:
        edges: Strictly increasing bin edges per feature, at approximate training set quantiles.
        store_cost: The cost of :meth:`store_scores`, as an equivalent number of recomputed trees.
    """

    def __init__(
        self,
        encoded_df: DataFrame,
        rows: int,
        num_models: int,
        first_score: float,
        prior_trees: Trees,
    ) -> None:
        """Shard ``rows`` rows of ``role``, ``price`` and ``_vector``, scored by ``prior_trees``."""
        input_df = encoded_df.select("role", "price", "_vector")
        shards_df = input_df.mapInArrow(
            partial(_pack_shards, shard_rows=SHARD_ROWS), _SHARD_SCHEMA
        )
        shards_df = materialize(shards_df, **_LARGE_ROW_WRITE_OPTIONS)
        counts = _value_counts(shards_df.filter(f"role = {FIT}"))
        self.edges = edges = list(map(_compute_bin_edges, counts))
        self._train_rows = counts[0].sum()

        def bin_and_score(shard: Shard) -> Shard:
            bins = np.array(list(map(_assign_bins, edges, shard.inputs)))
            scores = np.tile(
                prior_trees.add_to(first_score, shard.inputs), (num_models, 1)
            )
            return shard._replace(inputs=bins, scores=scores)

        num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
        num_shards = rows / SHARD_ROWS
        num_tasks = min(num_cores, math.ceil(num_shards / SHARDS_PER_TASK))
        self._lanes = min(
            num_cores // num_tasks, num_models * math.ceil(num_shards + 1)
        )
        num_waves = math.ceil(num_shards / num_tasks / MAX_SHARDS_PER_TASK)
        shards_df = _distribute_to_lanes(shards_df, self._lanes, num_tasks * num_waves)
        self.store_cost = CHECKPOINT_TREES + STORE_START_ADS * num_tasks / rows
        self._table, self._folder = _rewrite_shards(
            shards_df, np.float32, bin_and_score
        )

    def add_up(self, plans: Mapping[int, PassPlan]) -> dict[int, dict[str, np.ndarray]]:
        """Run each model's plan over all shards in a single pass and sum the results by name.

        As soon as a histogram sum covers all training rows, it is reduced to ``choices<n>``.
        """
        num_lanes = self._lanes
        num_shares = max(1, self._lanes // len(plans))
        jobs = list(enumerate(product(plans, range(num_shares))))
        train_rows = self._train_rows
        max_rows = SHARDS_PER_SWEEP * SHARD_ROWS

        def read_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Shard]]:
            shards = (
                shard for batch in batches for shard in _unpack_shards(batch, np.uint8)
            )
            return _group_shards(shards, max_rows)

        def run_plans(shards: list[Shard]) -> Iterator[tuple[str, np.ndarray]]:
            for job, (model, share) in jobs[shards[0].lane :: num_lanes]:
                for name, values in plans[model].on(shards, model, share, num_shares):
                    yield f"{job}/{name}", values

        def select_splits(totals: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
            for job, (model, share) in jobs:
                for label, candidates in (
                    plans[model].offers_of(share, num_shares).items()
                ):
                    name = f"{job}/histograms{label}"
                    if name in totals and totals[name][-1] == train_rows:
                        totals[f"{job}/choices{label}"] = candidates.choose(
                            totals.pop(name)[:-1]
                        )
            return totals

        totals = sum_arrays(
            self._table,
            run_plans,
            "bigint",
            select_splits,
            copies=num_lanes,
            gather=read_groups,
        )
        results: dict[int, dict[str, np.ndarray]] = {model: {} for model in plans}
        for label in sorted(
            totals, key=lambda label: list(map(int, label.split("/")[::2]))
        ):
            job, name, *_ = label.split("/")
            _, (model, _) = jobs[int(job)]
            accumulated = results[model].get(name, np.empty(0, np.int64))
            results[model][name] = np.append(accumulated, totals[label])
        return results

    def store_scores(self, trees_by_model: Mapping[int, Trees]) -> None:
        """Apply each model's trees and checkpoint the scores, so later passes skip those trees."""

        def update_scores(shard: Shard) -> Shard:
            scores = shard.scores.copy()
            for model, trees in trees_by_model.items():
                scores[model] = trees.add_to(scores[model], shard.inputs)
            return shard._replace(scores=scores)

        old_workspace = self._folder
        self._table, self._folder = _rewrite_shards(
            self._table, np.uint8, update_scores
        )
        old_workspace.remove()


def _pack_shards(
    batches: Iterator[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.RecordBatch]:
    def pack_by_role(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        roles = chunk["role"].to_numpy()
        for role in np.unique(roles):
            role_rows = chunk.filter(roles == role)
            features = to_matrix(role_rows["_vector"])
            prices = role_rows["price"].to_numpy()
            yield _serialize_shard(Shard(0, role, features, prices, scores=np.empty(0)))

    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= shard_rows:
            yield from pack_by_role(buffer[:shard_rows])
            buffer = buffer[shard_rows:]
    if buffer:
        yield from pack_by_role(buffer)


def _distribute_to_lanes(
    shards_df: DataFrame, num_lanes: int, num_tasks: int
) -> DataFrame:
    """Replicate the shards to every lane and partition them round-robin across its tasks."""
    # Offset each input partition by a golden-ratio fraction of the tasks to avoid skew.
    offset_expr = f"bigint(spark_partition_id() * {num_tasks * _GOLDEN_SECTION}D)"
    task_expr = (
        f"int((monotonically_increasing_id() % {2**33} + {offset_expr}) % {num_tasks})"
    )
    replicas_df = derive(
        derive(shards_df, turn=task_expr), lane=f"explode(sequence(0, {num_lanes - 1}))"
    )
    return replicas_df.repartitionById(
        num_lanes * num_tasks, replicas_df.lane * num_tasks + replicas_df.turn
    ).drop("turn")


def _serialize_shard(shard: Shard) -> pa.RecordBatch:
    keys = [pa.array([key], pa.int32()) for key in shard[:2]]
    arrays = [pa.array([values.tobytes()]) for values in shard[2:]]
    return pa.record_batch(keys + arrays, names=Shard._fields)


def _unpack_shards(batch: pa.RecordBatch, feature_dtype: type) -> Iterator[Shard]:
    for lane, role, features, prices, scores in zip(*batch.columns):
        prices = np.frombuffer(prices.as_py())
        features = np.frombuffer(features.as_py(), feature_dtype).reshape(
            -1, len(prices)
        )
        scores = np.frombuffer(scores.as_py()).reshape(-1, len(prices))
        yield Shard(lane.as_py(), role.as_py(), features, prices, scores)


def _rewrite_shards(
    shards_df: DataFrame, feature_dtype: type, transform: Callable[[Shard], Shard]
) -> tuple[DataFrame, files.Workspace]:
    """Write the transformed shards to a new workspace, and return the table and the workspace."""
    spark = shards_df.sparkSession
    max_rows = JOINED_SHARDS * SHARD_ROWS

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transformed = (
            transform(shard)
            for batch in batches
            for shard in _unpack_shards(batch, feature_dtype)
        )
        return map(_serialize_shard, map(_joined, _group_shards(transformed, max_rows)))

    workspace = files.Workspace(spark, new_scratch_path(spark, "shards"))
    path = files.join(workspace.path, "table")
    shards_df.mapInArrow(transform_partition, _SHARD_SCHEMA).write.save(
        path, "parquet", **_LARGE_ROW_WRITE_OPTIONS
    )
    return spark.read.schema(_SHARD_SCHEMA).parquet(path), workspace


def _group_shards(shards: Iterator[Shard], max_rows: int) -> Iterator[list[Shard]]:
    """Group shards by lane and role, starting a new group when it would exceed ``max_rows``."""
    pending: dict[tuple[int, int], list[Shard]] = {}
    for shard in shards:
        group = pending.get(shard[:2], [])
        if group and sum(len(member.prices) for member in (*group, shard)) > max_rows:
            yield group
            group = []
        pending[shard[:2]] = [*group, shard]
    yield from pending.values()


def _joined(shards: Sequence[Shard]) -> Shard:
    lanes, roles, *arrays = zip(*shards)
    return Shard(lanes[0], roles[0], *map(np.hstack, arrays))


def _bounds(num_trees: int, share: int, num_shares: int) -> tuple[int, int]:
    return num_trees * share // num_shares, num_trees * (share + 1) // num_shares


def _value_counts(shards_df: DataFrame) -> list[np.ndarray]:
    """Count the rows in each radix bucket (values with the same high-order bits), per feature."""

    def count_buckets(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for shard in _unpack_shards(batch, np.float32):
            for feature_id, buckets in enumerate(_to_radix_buckets(shard.inputs)):
                yield str(feature_id), np.bincount(
                    buckets, minlength=_NUM_RADIX_BUCKETS
                )

    counts = sum_arrays(shards_df, count_buckets, "bigint", condense=dict)
    return [counts[feature_id] for feature_id in sorted(counts, key=int)]


def _compute_bin_edges(counts: np.ndarray) -> np.ndarray:
    """Return the upper bounds of a feature's quantile buckets, except its last non-empty bucket."""
    cumulative = counts.cumsum()
    quantiles = np.arange(1, MAX_EDGES + 1) / (MAX_EDGES + 1)
    buckets = np.unique(cumulative.searchsorted(quantiles * cumulative[-1]))
    buckets = buckets[cumulative[buckets] < cumulative[-1]] - _NUM_RADIX_BUCKETS // 2
    return _flip_sortable_bits(
        (((buckets + 1) << _IGNORED_BITS) - 1).astype(np.int32)
    ).view(np.float32)


def _assign_bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the edges below each value by bucket lookup, as each edge is a bucket's upper bound."""
    widths = np.diff(
        _to_radix_buckets(edges), prepend=-1, append=_NUM_RADIX_BUCKETS - 1
    )
    bucket_to_bin = np.arange(len(widths), dtype=np.uint8).repeat(widths)
    # Map 0.0 to -0.0: they compare equal, but 0.0 starts a bucket and -0.0 ends the previous one.
    return bucket_to_bin.take(
        _to_radix_buckets(np.where(values == 0, np.float32(-0.0), values))
    )


def _to_radix_buckets(values: np.ndarray) -> np.ndarray:
    """Map floats to zero-based, order-preserving bucket indices using their high-order bits."""
    return (
        _flip_sortable_bits(values.view(np.int32)) >> _IGNORED_BITS
    ) + _NUM_RADIX_BUCKETS // 2


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to integers with the same sort order, or vice versa."""
    return np.where(bits < 0, bits ^ (2**31 - 1), bits)
