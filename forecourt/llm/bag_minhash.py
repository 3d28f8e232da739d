"""BagMinHash signatures of weighted sets (Ertl, "BagMinHash", KDD 2018).

An element of weight w covers weight levels 1 to w. Each level is a Poisson process of rate 1,
seeded by element and level, whose points are assigned to random signature slots. A slot stores the
level with the earliest arrival. Every level in the union of two bags is equally likely to arrive
first, so the collision probability per slot is exactly the bags' weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is modelled as one process with their
combined rate, and is bisected only if its first arrival is early enough to affect the signature.
The cost per bag therefore scales with its distinct element count and the signature size, not with
its weights.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from forecourt.llm.shingles import Bags, run_starts, mix64
from forecourt.llm.tasks import sizes_to_offsets


class WeightedBags(NamedTuple):
    """Parallel arrays of each bag's distinct elements, their integer weights and bag indices."""

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray


class _LevelProcesses(NamedTuple):
    """Poisson processes for individual weight levels, with the next arrival time of each."""

    seeds: np.ndarray
    times: np.ndarray
    owners: np.ndarray


def to_weighted_bags(bags: Bags) -> WeightedBags:
    """Deduplicate each bag's items and weight them by frequency. Bags must be non-empty."""
    items = bags.items.copy()
    offsets = sizes_to_offsets(bags.sizes)
    for start, end in pairwise(offsets.tolist()):
        items[start:end].sort()
    is_run_start = run_starts(items)
    is_run_start[offsets[:-1]] = True
    run_offsets = np.flatnonzero(is_run_start)
    return WeightedBags(
        items[run_offsets],
        np.diff(run_offsets, append=len(items)),
        bags.owners()[run_offsets],
    )


def to_level_sets(bags: WeightedBags) -> Bags:
    """Expand each element into one item per weight level, preserving multiset overlap exactly."""
    levels = np.arange(bags.weights.sum()) - np.repeat(
        sizes_to_offsets(bags.weights)[:-1], bags.weights
    )
    items = np.repeat(bags.elements, bags.weights) + levels.view(np.uint64)
    return Bags(items, np.bincount(bags.owners, bags.weights).astype(np.int64))


def bag_minhash(bags: WeightedBags, num_hashes: int) -> np.ndarray:
    """Compute a signature of length ``num_hashes`` for each bag."""
    total_weights = np.bincount(bags.owners, bags.weights)
    min_times = np.full(len(total_weights) * num_hashes, np.inf)
    signatures = np.zeros(len(total_weights) * num_hashes, np.uint64)
    # Most bags fill every slot by this time, so later points cannot change their signatures. The
    # rest are retried with a longer horizon, making the result independent of this estimate.
    horizons = num_hashes * (np.log(num_hashes) + 2.5) / total_weights
    while len(bags.owners):
        for flat_slots, times, seeds in _generate_points(
            _find_active_levels(bags, horizons), horizons, num_hashes
        ):
            np.minimum.at(min_times, flat_slots, times)
            min_indices = np.flatnonzero(times == min_times[flat_slots])
            signatures[flat_slots[min_indices]] = seeds[min_indices]
        is_incomplete = (
            np.isinf(min_times).reshape(-1, num_hashes).any(axis=1)[bags.owners]
        )
        bags = WeightedBags(*(column[is_incomplete] for column in bags))
        horizons *= 1.5
    return signatures.reshape(-1, num_hashes)


def _find_active_levels(bags: WeightedBags, horizons: np.ndarray) -> _LevelProcesses:
    """Find the levels whose first arrival is within their bag's time horizon.

    The top-level ranges are (0, 1], (1, 2], (2, 4], (4, 8] and so on, so the common case of
    weight 1 needs no splitting.
    """
    lower_bounds = [
        0,
        *(2**power for power in range(int(bags.weights.max() - 1).bit_length())),
    ]
    processes = (
        _split_range(bags, horizons, lower_bound, max(lower_bound, 1))
        for lower_bound in lower_bounds
    )
    return _LevelProcesses(*map(np.concatenate, zip(*processes)))


def _split_range(
    bags: WeightedBags, horizons: np.ndarray, lower_bound: int, width: int
) -> _LevelProcesses:
    """Repeatedly bisect the ``width`` levels above ``lower_bound`` into single-level processes."""
    element_indices = np.flatnonzero(bags.weights > lower_bound)
    lower_bounds = np.full(len(element_indices), lower_bound)
    times = np.zeros(len(element_indices))
    inherits_arrival = np.zeros(len(element_indices), bool)
    while True:
        seeds = mix64(
            bags.elements[element_indices] + lower_bounds.view(np.uint64), stream=width
        )
        # One half inherits the parent range's first arrival; the other adds a new waiting time.
        times = times + np.where(inherits_arrival, 0, _waiting_times(seeds) / width)
        bag_indices = bags.owners[element_indices]
        active = np.flatnonzero(
            (times <= horizons[bag_indices])
            & (lower_bounds < bags.weights[element_indices])
        )
        if width == 1:
            return _LevelProcesses(seeds[active], times[active], bag_indices[active])
        width //= 2
        in_upper_half = (seeds[active] & np.uint64(1)).astype(bool)
        inherits_arrival = np.concatenate([~in_upper_half, in_upper_half])
        lower_bounds = np.concatenate(
            [lower_bounds[active], lower_bounds[active] + width]
        )
        element_indices = np.tile(element_indices[active], 2)
        times = np.tile(times[active], 2)


def _generate_points(
    levels: _LevelProcesses, horizons: np.ndarray, num_hashes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the flat slot index, arrival time and level seed of each point within the horizons.

    Points are generated in batches, with an increasing number of draws per process.
    """
    seeds, times, bag_indices = levels
    num_drawn = 0
    while len(seeds):
        batch_size = num_drawn // 2 + 1
        draws = mix64(
            seeds + mix64(np.arange(num_drawn, num_drawn + batch_size))[:, None]
        )
        arrivals = np.vstack([times, _waiting_times(draws)])
        for i in range(batch_size):
            arrivals[i + 1] += arrivals[i]
        within_horizon = arrivals <= horizons[bag_indices]

        point_indices = np.flatnonzero(within_horizon[:-1])
        level_indices = point_indices % len(seeds)
        slots = (
            draws.ravel()[point_indices].view(np.int64) & (2**24 - 1)
        ) * num_hashes >> 24
        yield bag_indices[level_indices] * num_hashes + slots, arrivals.ravel()[
            point_indices
        ], seeds[level_indices]

        active = np.flatnonzero(within_horizon[-1])
        seeds = seeds[active]
        times = arrivals[-1, active]
        bag_indices = bag_indices[active]
        num_drawn += batch_size


def _waiting_times(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of each draw to an exponential variate with mean 1."""
    return -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
