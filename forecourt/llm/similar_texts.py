"""Cluster similar texts using signatures, LSH banding, exact verification and union-find.

Texts whose signatures match in a band share a bucket. Candidate pairs are never materialised.
Instead, buckets with the same minimum digest form a *pool*. Each distinct text is shuffled once per
pool, and a task compares the pool's texts exactly and returns a spanning forest.

A pool too large for one block is hash-partitioned into blocks twice, with different seeds. The
blocks overlap, so a dense cluster of any size merges into one component at linear cost. Only texts
still outside their pool's largest component are then compared with the rest of the pool, block by
block. If there are many, e.g. when different texts quote the same long passage, those with too many
unique shingles are pruned first. Every pair that shares a bucket is therefore resolved.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.functions.sql import literal
from forecourt.llm.shingles import Bags, odd_constants, run_starts, mix64
from forecourt.llm.tables import attach, build_fingerprint_exprs, store
from forecourt.llm.tasks import (
    VALID_UTF8_TEXT,
    Batches,
    apply_to_text,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    split_batches,
    slice_by_size,
)
from forecourt.llm.tiles import in_tiles, with_block_counts
from forecourt.llm.union_find import find_connected_components, union_edges
from forecourt.operators.frames import aggregate, derive, project

# Approximate limits per block: total text bytes, and number of texts regardless of their length.
BLOCK_BYTES = 2**20
BLOCK_TEXTS = 512
# Above this many unresolved blocks, counting their shingles is cheaper than comparing them.
UNCOUNTED_BLOCKS = 8

# Hot buckets are detected by their frequency in a row sample. They keep all their members, but
# their pool is assigned by a size-capped broadcast join instead of a window function.
_HOT_BUCKET_MIN_SAMPLES = 4
_ROWS_PER_SAMPLE = 64
_MAX_HOT_BUCKETS = 200_000

_SLICE_BYTES = 2**18
_MATRIX_CELLS = 2**22
_DEDUP_KEYS = ["digest", "checksum"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for text similarity and LSH candidate generation.

    Attributes:
        elements: Extracts the items, at least one per text, that are compared as sets.
        signatures: Computes the requested number of hashes per text. Two texts match on each hash
            with a probability equal to their Jaccard similarity.
        threshold: Minimum Jaccard similarity required to link two texts.
        bands, band_size: A pair with similarity s is missed with probability
            (1 - s ** band_size) ** bands.
    """

    elements: Callable[[Sequence[str]], Bags]
    signatures: Callable[[Sequence[str], int], np.ndarray]
    threshold: float
    bands: int
    band_size: int

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.bands, self.band_size) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and there must be a band."
            )

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Compute each text's LSH bucket in every band."""
        num_hashes = self.bands * self.band_size
        weighted = self.signatures(texts.to_pylist(), num_hashes) * odd_constants(
            num_hashes
        )
        band_hashes = weighted.reshape(len(texts), self.bands, self.band_size).sum(
            axis=2
        )
        return to_list_array(mix64(band_hashes).view(np.int64))


def group_similar_texts(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group texts that are identical, similar, or transitively connected through similar texts.

    Args:
        df: Rows with a ``place`` of any sortable type and a non-null ``text``.

    Returns:
        Each row's ``place`` and ``first_place``: the minimum place in its group, or null if the
        group has no other rows.
    """
    fingerprinted = derive(df, **build_fingerprint_exprs("text"))
    buckets = apply_to_text(
        df.sparkSession, config.buckets, "array<long>", _SLICE_BYTES
    )
    sketches = store(
        fingerprinted.select("place", *_DEDUP_KEYS, buckets.alias("buckets"))
    )
    candidates = _build_candidate_nodes(
        fingerprinted, _assign_candidate_pools(sketches)
    )
    components = candidates.select("node", *_DEDUP_KEYS).join(
        _find_similarity_components(candidates, config), "node"
    )

    distinct_texts = aggregate(
        sketches, _DEDUP_KEYS, own_first="min(place)", copies="count(*)"
    )
    duplicates = store(
        distinct_texts.join(components, _DEDUP_KEYS, "left").filter(
            "copies > 1 OR node IS NOT NULL"
        )
    )
    near_duplicates = duplicates.filter("component IS NOT NULL")
    representatives = store(
        aggregate(near_duplicates, ["component"], group_first="min(own_first)")
    )
    group_lookup = project(
        attach(duplicates, representatives, ["component"]),
        *_DEDUP_KEYS,
        "copies",
        first_place="coalesce(group_first, own_first)",
    )
    result = attach(
        sketches.drop("buckets"), store(group_lookup), _DEDUP_KEYS, demand="copies"
    )
    return result.select("place", "first_place")


def _assign_candidate_pools(sketches: DataFrame) -> DataFrame:
    """Assign ``pools``, at most one per band, to each ``digest`` that shares a bucket."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        return project(df, "digest", bucket="explode(buckets)")

    sample = explode_buckets(
        sketches.filter(f"pmod(xxhash64(place, digest), {_ROWS_PER_SAMPLE}) = 0")
    )
    # Scale the threshold with the sample size so that at most _MAX_HOT_BUCKETS are broadcast.
    hot_threshold = max(
        _HOT_BUCKET_MIN_SAMPLES, math.ceil(sample.count() / _MAX_HOT_BUCKETS)
    )
    bucket_counts = aggregate(
        sample, ["bucket"], pool="min(digest)", sightings="count(*)"
    )
    hot_buckets = broadcast(
        store(bucket_counts.filter(f"sightings >= {hot_threshold}").drop("sightings"))
    )

    regular_entries = derive(
        explode_buckets(sketches).join(hot_buckets, "bucket", "left_anti"),
        pool="min(digest) OVER (PARTITION BY bucket)",
        highest="max(digest) OVER (PARTITION BY bucket)",
    )
    collisions = regular_entries.filter("pool != highest").drop("highest")
    members = collisions.unionByName(
        explode_buckets(sketches).join(hot_buckets, "bucket")
    )
    return store(
        aggregate(members, ["digest"], pools="collect_set(pool)", entries="count(*)")
    )


def _build_candidate_nodes(fingerprinted: DataFrame, pools: DataFrame) -> DataFrame:
    """Assign each distinct pooled text a ``node`` ID and a ``load`` used for sizing blocks."""
    candidate_digests = project(pools, "digest", "entries", wanted="true")
    matched = attach(
        fingerprinted.drop("place"),
        candidate_digests,
        ["digest"],
        "entries",
        sieve=True,
    ).filter("wanted")
    return store(
        project(
            matched.dropDuplicates(["digest"]).join(pools, "digest"),
            *_DEDUP_KEYS,
            "pools",
            node="monotonically_increasing_id()",
            load=f"greatest(octet_length(text), {BLOCK_BYTES // BLOCK_TEXTS})",
            text=VALID_UTF8_TEXT,
        )
    )


def _find_similarity_components(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the connected ``component`` of each ``node`` that is similar to another node."""
    members = project(candidates, "node", "load", "text", pool="explode(pools)")
    pool_sizes = aggregate(
        members, ["pool"], blocks=f"ceil(sum(load) / {BLOCK_BYTES})", texts="count(*)"
    )
    oversized_pools = store(pool_sizes.filter("blocks > 1"))
    members = attach(members, oversized_pools, ["pool"], demand="texts")

    tile_ids = "array(pmod(xxhash64(1, node), blocks), blocks + pmod(xxhash64(2, node), blocks))"
    tiled_members = derive(
        members, tile=f"explode(if(blocks IS NULL, array(0L), {tile_ids}))"
    )
    links = _verify_candidate_links(tiled_members, config)
    if oversized_pools.isEmpty():
        return find_connected_components(links)
    unresolved = _filter_unresolved_pools(
        members.filter("blocks IS NOT NULL"), find_connected_components(links), config
    )
    return find_connected_components(
        links.union(_verify_candidate_links(in_tiles(unresolved), config))
    )


def _filter_unresolved_pools(
    members: DataFrame, known: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of pools that could still contain a link between two known components."""
    labelled = store(
        members.join(known.withColumnRenamed("component", "settled"), "node", "left")
    )
    with_counts = with_block_counts(labelled, ["pool"], BLOCK_BYTES)
    prune_candidates = with_counts.filter(f"outside > {UNCOUNTED_BLOCKS}")
    if prune_candidates.isEmpty():
        return with_counts
    remaining = labelled.join(
        _find_prunable_members(prune_candidates, config), ["node", "pool"], "left_anti"
    )
    return with_block_counts(store(remaining), ["pool"], BLOCK_BYTES)


def _find_prunable_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``node`` and ``pool`` of texts that cannot match any other text in that pool.

    A text can only share its non-unique elements with another text, and that text is at least as
    large as the smallest in the pool. This gives an upper bound on their Jaccard similarity.
    """

    def build_postings(batches: Batches) -> Batches:
        for batch in split_batches(batches, _SLICE_BYTES):
            bags = config.elements(batch["text"].to_pylist())
            postings = pa.table(
                {"element": bags.items.view(np.int64), "owner": bags.owners()}
            )
            postings = postings.group_by(
                ["element", "owner"], use_threads=False
            ).aggregate([])
            elements, text_ids = (column.to_numpy() for column in postings)
            sizes = np.bincount(text_ids)
            nodes = batch["node"].to_numpy()
            yield pa.record_batch(
                {"element": elements, "node": nodes[text_ids], "size": sizes[text_ids]}
            )

    texts = members.select("node", "text").dropDuplicates(["node"])
    postings = store(
        map_batches(texts, build_postings, "element long, node long, size long")
    )
    doc_frequencies = aggregate(
        postings, ["element"], node="min(node)", holders="count(*)"
    )
    unique_counts = aggregate(
        doc_frequencies.filter("holders = 1"), ["node"], own="count(*)"
    )
    node_stats = (
        postings.select("node", "size").distinct().join(unique_counts, "node", "left")
    )
    member_stats = store(members.select("node", "pool").join(node_stats, "node"))

    pool_stats = store(
        aggregate(member_stats, ["pool"], smallest="min(size)", texts="count(*)")
    )
    upper_bound = "(size - own) / greatest(smallest + own, size)"
    joined = attach(member_stats, pool_stats, ["pool"], demand="texts")
    return joined.filter(f"{upper_bound} < {literal(config.threshold)}").select(
        "node", "pool"
    )


def _verify_candidate_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return spanning forest edges (``a``, ``b``) linking similar texts within each pool tile."""

    def verify_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(batch["bytes"].to_numpy(), _SLICE_BYTES):
                yield _build_spanning_forest(batch["members"][row_slice], config)

    tiles = aggregate(
        members,
        ["pool", "tile"],
        members="collect_list(struct(node, text))",
        bytes="sum(octet_length(text))",
    )
    candidate_tiles = tiles.filter("size(members) > 1").select("members", "bytes")
    return store(map_batches(candidate_tiles, verify_tiles, "a long, b long"))


def _build_spanning_forest(
    tiles: pa.ListArray, config: SimilarityConfig
) -> pa.RecordBatch:
    nodes, texts = tiles.flatten().flatten()
    bags = config.elements(texts.to_pylist())
    text_ids = bags.owners()
    item_offsets = sizes_to_offsets(bags.sizes)
    pairs = []
    for start, end in pairwise(
        sizes_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    ):
        span = slice(item_offsets[start], item_offsets[end])
        is_similar = (
            _pairwise_jaccard(bags.items[span], text_ids[span] - start, end - start)
            >= config.threshold
        )
        pairs.append(np.add(is_similar.nonzero(), start))
    nodes = nodes.to_numpy()
    roots = nodes[union_edges(np.arange(len(nodes)), *np.hstack(pairs))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _pairwise_jaccard(items: np.ndarray, set_ids: np.ndarray, count: int) -> np.ndarray:
    """Compute Jaccard similarities among ``count`` sets from an incidence matrix of shared items."""
    # Pack the set ID into the low bits so one sort serves both deduplication and grouping by item.
    id_bits = (count - 1).bit_length()
    entries = np.sort(items.view(np.int64) << id_bits | set_ids)
    entries = entries[run_starts(entries)]
    set_ids = entries & (2**id_bits - 1)
    sizes = np.bincount(set_ids)

    is_item_start = run_starts(entries >> id_bits)
    is_shared = ~is_item_start
    is_shared[:-1] |= ~is_item_start[1:]
    set_ids = set_ids[is_shared]
    columns = is_item_start[is_shared].cumsum() - 1

    intersections = np.zeros((count, count))
    num_columns = columns[-1] + 1 if len(columns) else 0
    step = _MATRIX_CELLS // count
    for start in range(0, num_columns, step):
        span = slice(*columns.searchsorted([start, start + step]))
        incidence = np.zeros((count, min(step, num_columns - start)), np.float32)
        incidence[set_ids[span], columns[span] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)
