"""Bin packing on a histogram: Martello–Toth reduction, then best fit decreasing.

Chunks of equal length are interchangeable, so both steps work on counts and fill entire ranges of
sequences at once. Running time and plan size depend only on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """An assignment of ``each`` equal-length chunks to every sequence in a range, at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int
    fixed: bool


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack a histogram of chunk lengths (1 to ``capacity``) into sequences numbered from 0."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count

    placements, next_sequence = [], 0
    for length_counts, num_sequences in _extract_dominant_sets(counts):
        offset = 0
        for length, per_sequence in length_counts.items():
            placements.append(
                Placement(
                    length,
                    next_sequence,
                    num_sequences,
                    per_sequence,
                    offset,
                    fixed=True,
                )
            )
            offset += length * per_sequence
        next_sequence += num_sequences
    return placements + list(_pack_best_fit(counts, next_sequence))


def _extract_dominant_sets(counts: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Remove all dominant sets from ``counts`` in place, yielding each with its multiplicity.

    A set remains dominant when other chunks are removed, so all its copies are extracted at once.
    """
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_partners(counts, length)) is not None
            ):
                length_counts = Counter([length, *partners])
                num_sequences = int(
                    min(
                        counts[size] // per_sequence
                        for size, per_sequence in length_counts.items()
                    )
                )
                for size, per_sequence in length_counts.items():
                    counts[size] -= per_sequence * num_sequences
                changed = True
                yield length_counts, num_sequences


def _find_dominant_partners(counts: np.ndarray, length: int) -> list[int] | None:
    """Return up to two chunk lengths that are provably optimal to pack with ``length``, or None.

    Partners dominate if every other way to fill the free space can be partitioned into subsets no
    longer than those partners. Swapping the subsets for the partners then never requires an extra
    sequence (Martello and Toth, "Lower bounds and reduction procedures for the bin packing
    problem", 1990).
    """
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    # The checks below use at most three chunks, so three of each length are enough.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return []

    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two chunks fit. Pair each candidate with the longest earlier one that fits with it.
    pair_indices = (
        np.minimum(
            candidates.searchsorted(free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_indices])[pair_indices >= 0].max() <= longest:
        return [longest]
    if (
        pair_indices[-1] >= 0
        and candidates[pair_indices[-1]] == candidates[pair_indices.max()]
    ):
        return [longest, int(candidates[pair_indices[-1]])]
    return None


def _pack_best_fit(counts: np.ndarray, next_sequence: int) -> Iterator[Placement]:
    """Assign each chunk, longest first, to the fullest sequence that has room for it."""
    capacity = len(counts) - 1
    # Ranges of equally full sequences, as (free space, first sequence, count), fullest first.
    ranges = [(capacity, next_sequence, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, first_sequence, num_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            yield Placement(
                length,
                first_sequence,
                num_used,
                per_sequence,
                capacity - free_space,
                fixed=False,
            )
            remaining -= num_used * per_sequence
            insort(
                ranges, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                insort(
                    ranges,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
