"""Distributed union-find.

Each task runs union-find on its local edges and assigns a root to each node. When tasks assign
different roots to the same node, edges between those roots form a smaller, contracted graph that is
solved recursively. Roots are chosen by new random priorities at each level, so even long chains
shrink by a constant factor. A task processes at most ``LINKS_PER_STEP`` edges at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.shingles import mix64
from forecourt.llm.tables import attach, store
from forecourt.llm.tasks import Batches, map_batches
from forecourt.operators.frames import aggregate, project

LINKS_PER_STEP = 500_000


def find_connected_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Find the connected components of an edge list with long columns ``a`` and ``b``.

    Returns:
        One row per ``node`` that has an edge, with a representative node as its ``component``.
    """
    roots = "sort_array(collect_set(struct(priority, root))).root"
    nodes = store(aggregate(_find_local_roots(links, level), ["node"], roots=roots))
    node_leaders = project(nodes, "node", leader="roots[0]")
    root_edges = project(nodes, a="roots[0]", b="explode(roots)").filter("a != b")

    edge_count = root_edges.count()
    if not edge_count:
        return node_leaders.withColumnRenamed("leader", "component")
    if edge_count <= LINKS_PER_STEP:
        components = project(
            _find_local_roots(root_edges.repartition(1), level),
            "node",
            component="root",
        )
    else:
        components = find_connected_components(root_edges.distinct(), level + 1)
    labelled = attach(
        node_leaders, store(components.withColumnRenamed("node", "leader")), ["leader"]
    )
    return project(labelled, "node", component="coalesce(component, leader)")


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges ``(a, b)`` and return each node's root, which is the lowest node in its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        parents = roots.copy()
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots := parents[parents], parents):
            parents = roots
    return roots


def _find_local_roots(links: DataFrame, level: int) -> DataFrame:
    max_edges = LINKS_PER_STEP

    def find_roots(batches: Batches) -> Batches:
        for edges in _rebatch(batches, max_edges):
            endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
            priorities, first_indices, ranks = np.unique(
                mix64(endpoints, level).view(np.int64),
                return_index=True,
                return_inverse=True,
            )
            nodes = endpoints[first_indices]
            roots = union_edges(np.arange(len(nodes)), *ranks.reshape(2, -1))
            columns = {
                "node": nodes,
                "root": nodes[roots],
                "priority": priorities[roots],
            }
            yield pa.record_batch(columns)

    return map_batches(
        links.select("a", "b"), find_roots, "node long, root long, priority long"
    )


def _rebatch(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of exactly ``rows`` rows; the last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > rows:
            yield table[:rows]
            table = table[rows:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
