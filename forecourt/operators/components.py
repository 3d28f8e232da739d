"""Connected components by iterative graph contraction.

Each iteration maps every node to a representative, the lowest-priority node in its closed
neighbourhood, and rewrites the edges between representatives. With new pseudo-random priorities in
each iteration, the graph shrinks by a constant factor regardless of its shape (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). Long chains therefore take a
logarithmic number of iterations, and no neighbourhood is ever collected into a single task.
"""

from pyspark.sql import DataFrame

from forecourt.operators.frames import aggregate, derive, project, stack
from forecourt.operators.lookups import lookup
from forecourt.sources.scratch import materialize

# Estimated broadcast memory for one node and its label.
_NODE_BYTES = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with integer columns ``a`` and ``b``.

    Returns:
        ``node`` and ``component`` for every node that has an edge to another node. Each component
        is identified by one of its nodes.
    """
    contractions: list[tuple[DataFrame, int]] = []
    edges = _deduplicate_edges(edges)
    while edge_count := edges.count():
        leaders = materialize(_choose_leaders(edges, step=len(contractions)))
        contractions.append((leaders, 2 * edge_count * _NODE_BYTES))
        edges = _deduplicate_edges(_contract_edges(edges, *contractions[-1]))

    components = project(edges, node="a", component="b")
    components_bytes = 0
    for leaders, leaders_bytes in reversed(contractions):
        labels = components.withColumnRenamed("node", "leader")
        joined = lookup(
            leaders, labels, ["leader"], ["component"], table_bytes=components_bytes
        )
        components = materialize(
            project(joined, "node", component="coalesce(component, leader)")
        )
        components_bytes = leaders_bytes
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = project(edges.filter("a != b"), a="least(a, b)", b="greatest(a, b)")
    return materialize(ordered.distinct())


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    def priority_expr(node: str) -> str:
        # Callers link each group to its smallest member, so using the node id as the priority
        # contracts these star graphs in the first iteration.
        return f"xxhash64({step}, {node})" if step else node

    candidates = derive(
        edges, best=f"if({priority_expr('a')} < {priority_expr('b')}, a, b)"
    )
    nodes = stack(candidates, [{"node": "a"}, {"node": "b"}], "best")
    return aggregate(
        nodes,
        ["node"],
        leader=f"min_by(best, {priority_expr('best')})",
        degree="count(*)",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, size_bytes: int) -> DataFrame:
    for endpoint in ("a", "b"):
        table = leaders.withColumnRenamed("node", endpoint)
        edges = lookup(
            edges,
            table,
            [endpoint],
            ["leader"],
            demand="degree",
            table_bytes=size_bytes,
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
