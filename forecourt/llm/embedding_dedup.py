"""Find near-duplicate embeddings with a pigeonhole similarity join over low-dimensional subspaces.

Identical vectors are counted and deduplicated before the join. In each subspace, a grid co-locates
points that may be within the distance bound; see :mod:`forecourt.llm.subspaces`. Each task
range-joins the quantised codes (one byte per component) of one cell and returns the points that
still have a candidate match. Full vectors are shuffled only for those points, then verified by
exact cosine similarity. A pair is counted only in the first subspace that finds it, so candidate
pairs need no deduplication shuffle: a task returns just a link count and a union-find root per
linked point. There are no false negatives.

A large cluster of near-identical vectors would still need pairwise comparison. However, all points
within half the threshold angle of a centre are linked to each other, so links within these
*cliques* are computed from counts alone.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.subspaces import Subspaces
from forecourt.llm.tables import attach, build_fingerprint_exprs, store
from forecourt.llm.tasks import Batches, map_batches, sizes_to_offsets
from forecourt.llm.tiles import in_tiles, with_block_counts
from forecourt.llm.union_find import find_connected_components, union_edges
from forecourt.operators.frames import aggregate, derive, project, require_columns

# Target average number of home points per grid cell. A cell with more than BLOCK_COMPONENTS vector
# components, including points replicated from neighbouring cells, is split into multiple tiles.
CELL_POINTS = 16_384
BLOCK_COMPONENTS = 2**21

# Approximate sample size for finding clique centres. Centres affect performance, never results.
_SAMPLE_SIZE = 2_000
_MIN_CLIQUE_SAMPLES = 8

_MIN_BISECTIONS = 2
_MAX_PASSES = 8
_CODES_PER_VECTOR = 2
_ASSIGNMENTS_PER_SLICE = 2**18
_STRIP_SIZE = 32
_DEDUP_KEYS = ["digest", "checksum"]
_CELL_KEYS = ["dimensions", "subspace", "cell"]


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    width: int = 8,
    waves: int | None = None,
) -> DataFrame:
    """Link all vector pairs whose double-precision cosine similarity is at least ``threshold``.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite component, is
    never linked, nor are two vectors of different lengths. Each row counts as a separate vector, so
    duplicate rows link to each other and get the same result. A null ``vec_id`` is used as a
    component id only if the component has no other id. Other columns are ignored, and empty input
    returns no rows.

    Args:
        width: Number of dimensions per subspace. Narrow subspaces give better grid pruning, while
            wide ones yield fewer candidates.
        waves: Number of sequential passes over the subspaces. Each is a job that frees its shuffle
            files before the next starts. By default the code join uses two passes, or up to eight
            if each has enough cells for all cores. Does not affect the result.

    Returns:
        One row per input row with ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
        lowest id in its connected component) and ``kept`` (whether that id is the row's own).
    """
    require_columns(embeddings, ["vec_id", "embedding"], "the embeddings")
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and subspaces need a dimension."
        )
    if waves is not None and waves < 1:
        raise ValueError("There must be at least one wave.")
    geometry = partial(Subspaces, width=width, threshold=threshold)

    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = project(
        embeddings,
        "vec_id",
        "embedding",
        usable=is_valid,
        **build_fingerprint_exprs("embedding"),
    )
    vectors = _deduplicate_vectors(rows.filter("usable"))
    points = _encode_points(vectors, geometry)
    candidates = _filter_candidate_points(
        points, geometry, waves or max(_estimate_pass_count(points), 2)
    )
    to_verify = attach(
        vectors.select("node", "copies", "embedding"), candidates, ["node"], sieve=True
    )
    to_verify = store(to_verify.filter("stays IS NOT NULL"))
    cell_links = _verify(to_verify, geometry, waves or _estimate_pass_count(to_verify))
    all_links = cell_links.unionByName(store(_compute_clique_links(points)))

    degrees = aggregate(all_links, ["node"], links="sum(links)")
    components = find_connected_components(project(all_links, a="node", b="root"))
    linked = points.select("node", "first_id", "copies", *_DEDUP_KEYS).join(
        degrees.join(components, "node"), "node", "left"
    )
    linked = store(linked.filter("copies > 1 OR links > 0"))
    min_ids = aggregate(
        linked.filter("links > 0"), ["component"], lowest_id="min(first_id)"
    )
    results = project(
        attach(linked, store(min_ids), ["component"]),
        *_DEDUP_KEYS,
        "copies",
        usable="true",
        n_links="coalesce(links, 0) + copies - 1",
        lowest_id="coalesce(lowest_id, first_id)",
    )
    return project(
        attach(
            rows.drop("embedding"),
            store(results),
            [*_DEDUP_KEYS, "usable"],
            demand="copies",
        ),
        "vec_id",
        n_links="coalesce(n_links, 0)",
        component_id="coalesce(lowest_id, vec_id)",
        kept="coalesce(lowest_id, vec_id) <=> vec_id",
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``first_id`` and number of ``copies``."""
    distinct = aggregate(
        rows, [*_DEDUP_KEYS, "embedding"], first_id="min(vec_id)", copies="count(*)"
    )
    return store(
        derive(
            distinct, node="monotonically_increasing_id()", dimensions="size(embedding)"
        )
    )


def _encode_points(vectors: DataFrame, geometry: partial[Subspaces]) -> DataFrame:
    """Replace each vector with its ``code``, cell assignments (``stays``) and ``clique``."""
    count = vectors.count()
    bisections = max((count // CELL_POINTS).bit_length(), _MIN_BISECTIONS)
    sample = vectors.filter(f"pmod(digest, {count + 1}) < {_SAMPLE_SIZE}").toArrow()
    centres_by_dim = {
        dim: geometry(dim).clique_centres(
            _to_scaled_vectors(group["embedding"]), _MIN_CLIQUE_SAMPLES
        )
        for dim, group in _group_by_dimensions(sample)
    }

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for dim, group in _group_by_dimensions(batch):
                subspaces = geometry(dim)
                step = max(_ASSIGNMENTS_PER_SLICE // len(subspaces) >> bisections, 1)
                # Vector lengths too rare to appear in the sample have no cliques.
                centres = centres_by_dim.get(dim, np.empty((0, dim)))
                for start in range(0, len(group), step):
                    yield _assign_cells(
                        group[start : start + step], subspaces, bisections, centres
                    )

    schema = (
        f"{vectors.drop('embedding').schema.toDDL()}, code binary,"
        " stays array<struct<subspace: int, cell: long, at_home: boolean>>, clique long"
    )
    return store(map_batches(vectors, encode_batches, schema))


def _group_by_dimensions[Points: (pa.Table, pa.RecordBatch)](
    points: Points,
) -> Iterator[tuple[int, Points]]:
    for dim in pc.unique(points["dimensions"]):
        yield dim.as_py(), points.filter(pc.equal(points["dimensions"], dim))


def _assign_cells(
    points: pa.RecordBatch, subspaces: Subspaces, bisections: int, centres: np.ndarray
) -> pa.RecordBatch:
    vectors = _to_scaled_vectors(points["embedding"])
    codes = subspaces.encode(vectors)
    in_clique = subspaces.in_cliques(vectors, centres)
    cliques = pa.array(
        (in_clique.cumsum(axis=1) == 0).sum(axis=1), mask=~in_clique.any(axis=1)
    )
    by_subspace = [
        subspaces.cells(codes, index, bisections) for index in range(len(subspaces))
    ]
    rows, cells, is_home = map(np.concatenate, zip(*by_subspace))
    subspace_ids = np.arange(len(subspaces), dtype=np.int32).repeat(
        [len(s[0]) for s in by_subspace]
    )
    assignments = pa.StructArray.from_arrays(
        [subspace_ids, cells, is_home], ["subspace", "cell", "at_home"]
    )
    by_point = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows)), assignments.take(rows.argsort())
    )
    new_columns = {
        "code": [code.tobytes() for code in codes],
        "stays": by_point,
        "clique": cliques,
    }
    metadata = points.drop_columns("embedding")
    return pa.record_batch(
        dict(zip(metadata.column_names, metadata.columns)) | new_columns
    )


def _compute_clique_links(points: DataFrame) -> DataFrame:
    """Return the number of intra-clique ``links`` and the clique ``root`` for each ``node``."""
    keys = ["dimensions", "clique"]
    members = points.filter("clique IS NOT NULL").select("node", "copies", *keys)
    cliques = aggregate(members, keys, root="min(node)", total="sum(copies)")
    linked = project(
        attach(members, store(cliques), keys), "node", "root", links="total - copies"
    )
    return linked.filter("links > 0")


def _estimate_pass_count(points: DataFrame) -> int:
    """Estimate the pass count as a subspace's cells per core, clamped to [1, ``_MAX_PASSES``]."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    return min(max(points.count() // (CELL_POINTS * cores), 1), _MAX_PASSES)


def _filter_candidate_points(
    points: DataFrame, geometry: partial[Subspaces], waves: int
) -> DataFrame:
    """Keep points with a candidate match, restricting ``stays`` to the cells where one occurs."""

    def filter_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile, is_candidate = _sort_home_points_first(tile), np.zeros(len(tile), bool)
        for queries, others, pair_mask in _generate_candidate_pairs(
            key, tile, geometry
        ):
            is_candidate[queries[pair_mask.any(axis=1)]] = is_candidate[others] = True
        return tile.drop_columns(["block", "low", "high"]).filter(is_candidate)

    schema = (
        "node long, dimensions int, code binary, settled long,"
        " subspace int, cell long, at_home boolean"
    )
    encoded = points.select("node", "dimensions", "code", "clique", "stays")
    assignments = _apply_per_tile(
        encoded, filter_tile, schema, _CODES_PER_VECTOR * BLOCK_COMPONENTS, waves
    )
    return store(
        aggregate(
            assignments.withColumnRenamed("settled", "clique"),
            ["node", "dimensions", "code", "clique"],
            stays="collect_set(struct(subspace, cell, at_home))",
        )
    )


def _verify(points: DataFrame, geometry: partial[Subspaces], waves: int) -> DataFrame:
    """Verify candidates by exact cosine, returning ``links`` and ``root`` per ``node`` and tile."""

    def count_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = _sort_home_points_first(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _to_scaled_vectors(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        threshold = geometry(vectors.shape[1]).threshold
        links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for queries, others, pair_mask in _generate_candidate_pairs(
            key, tile, geometry
        ):
            cosines = (
                vectors[queries]
                @ vectors[others].T
                / (norms[queries, None] * norms[others])
            )
            is_linked = pair_mask & (cosines >= threshold)
            links[queries] += is_linked @ copies[others]
            links[others] += copies[queries] @ is_linked
            a, b = (is_linked & (roots[queries, None] != roots[others])).nonzero()
            roots = union_edges(roots, queries[a], others[b])
        return pa.table({"node": nodes, "root": nodes[roots], "links": links}).filter(
            links > 0
        )

    return _apply_per_tile(
        points, count_links, "node long, root long, links long", BLOCK_COMPONENTS, waves
    )


def _apply_per_tile(
    points: DataFrame,
    kernel: Callable[..., pa.Table],
    schema: str,
    capacity: int,
    waves: int,
) -> DataFrame:
    """Shuffle points to their assigned cells (``stays``) and apply ``kernel`` to each tile."""
    weighted = derive(points, settled="clique", load="dimensions")
    assignments = weighted.selectExpr("*", "inline(stays)").drop("stays", "clique")
    tiles = in_tiles(with_block_counts(assignments, _CELL_KEYS, capacity)).select(
        "*", "tile.*"
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_tiles = tiles.filter(f"subspace % {waves} = {pass_index}").drop(
            "tile", "load"
        )
        return store(
            pass_tiles.groupBy(*_CELL_KEYS, "low", "high").applyInArrow(kernel, schema)
        )

    return reduce(DataFrame.union, map(run_pass, range(waves)))


def _sort_home_points_first(tile: pa.Table) -> pa.Table:
    return tile.sort_by([("at_home", "descending")])


def _generate_candidate_pairs(
    key: tuple[pa.Scalar, ...], tile: pa.Table, geometry: partial[Subspaces]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of home point indices, later point indices and a mask of candidate pairs.

    A candidate pair is within the distance bound in both the tile's subspace and the full space,
    but not in any earlier subspace.
    """
    dimensions, subspace, _, low, high = (part.as_py() for part in key)
    subspaces = geometry(dimensions)
    blocks = tile["block"].to_numpy()
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(
        -1, dimensions
    )
    cliques = pc.coalesce(tile["settled"], -1 - np.arange(len(tile))).to_numpy()
    left, right = subspaces.range_factors(codes, subspace)
    full_codes, bound = subspaces.undivided().block(codes, 0)
    squared_norms = np.einsum("ij,ij->i", full_codes, full_codes)
    home_count = pc.sum(tile["at_home"]).as_py()

    for start in range(0, home_count, _STRIP_SIZE):
        queries = np.arange(start, min(start + _STRIP_SIZE, home_count))
        margins = left[queries] @ right[:, start:]
        others = np.flatnonzero(margins.max(axis=0) >= 0) + start
        scores = 2 * full_codes[queries] @ full_codes[others].T - squared_norms[others]
        others, pair_mask = _drop_unpaired(
            others, scores >= squared_norms[queries, None] - bound
        )

        pair_mask &= (margins[:, others - start] >= 0) & (queries[:, None] < others)
        pair_mask &= cliques[queries, None] != cliques[others]
        if low != high:
            pair_mask &= blocks[queries, None] != blocks[others]
        others, pair_mask = _drop_unpaired(others, pair_mask)
        for prior_subspace in range(subspace):
            if len(others):
                is_seen = subspaces.within_budget(
                    codes[queries], codes[others], prior_subspace
                )
                others, pair_mask = _drop_unpaired(others, pair_mask & ~is_seen)
        if len(others):
            yield queries, others, pair_mask


def _drop_unpaired(
    others: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_pair = pair_mask.any(axis=0)
    return others[has_pair], pair_mask[:, has_pair]


def _to_scaled_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to doubles, scaling each by a power of two to avoid overflow when squared."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents, out=vectors)
