"""Minimum-cost flow for small transportation problems, using successive shortest paths."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, demands: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the supplier-by-consumer flow matrix that meets all demand at minimum cost.

    All inputs must be non-negative integers, and total demand must equal total supply.
    """
    supplies = supplies.copy()
    demands = demands.copy()
    flow = np.zeros(costs.shape, np.int64)
    zero_cost_edges = iter(np.argwhere(costs == 0))
    while supplies.any():
        # A zero-cost flow is already optimal for its size, so these edges need no path search.
        edge = next(zero_cost_edges, None)
        path = (
            _find_augmenting_path(supplies, demands, costs, flow)
            if edge is None
            else edge
        )
        # Increase flow on the path's forward edges and reduce it on its backward edges.
        suppliers, consumers = path[::2], path[1::2]
        backward_edges = suppliers[1:], consumers[:-1]
        bottleneck = min(
            supplies[suppliers[0]], demands[consumers[-1]], *flow[backward_edges]
        )
        flow[suppliers, consumers] += bottleneck
        flow[backward_edges] -= bottleneck
        supplies[suppliers[0]] -= bottleneck
        demands[consumers[-1]] -= bottleneck
    return flow


def _find_augmenting_path(
    supplies: np.ndarray, demands: np.ndarray, costs: np.ndarray, flow: np.ndarray
) -> np.ndarray:
    """Find the cheapest augmenting path, as alternating suppliers and consumers (Bellman-Ford)."""
    supplier_dist = np.where(supplies > 0, 0, np.inf)
    consumer_dist = np.full(len(demands), np.inf)
    supplier_pred = np.full(len(supplies), -1)
    consumer_pred = np.full(len(demands), -1)
    backward_costs = np.where(flow > 0, -costs, np.inf).T
    while _relax(supplier_dist[:, None] + costs, consumer_dist, consumer_pred):
        _relax(consumer_dist[:, None] + backward_costs, supplier_dist, supplier_pred)

    path = []
    consumer = np.where(demands > 0, consumer_dist, np.inf).argmin()
    while consumer >= 0:
        path += [consumer, consumer_pred[consumer]]
        consumer = supplier_pred[path[-1]]
    return np.array(path[::-1])


def _relax(
    candidates: np.ndarray, distances: np.ndarray, predecessors: np.ndarray
) -> bool:
    """Lower each distance in place to its column's best candidate; return whether any improved."""
    improved = candidates.min(axis=0) < distances
    distances[improved] = candidates[:, improved].min(axis=0)
    predecessors[improved] = candidates[:, improved].argmin(axis=0)
    return bool(improved.any())
