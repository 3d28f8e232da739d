"""Compute pairwise divergences between groups using matrix products of one-hot encoded counts.

A term's contribution to the divergence of two groups depends only on its count in each. A pair
therefore needs only its contingency table: the number of terms with each combination of counts.
Build a matrix with one row per term and one indicator column per group and count level. Its Gram
matrix contains the contingency tables of all pairs, so the contribution is computed once per
non-zero cell rather than once per term.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Probabilities are fixed-point integers at this scale, so all arithmetic is exact.
PROBABILITY_SCALE = 1_000_000_000

# Maximum terms and columns per matrix product. Term counts up to this limit are exact in float32.
BLOCK_TERMS = 2_048
BLOCK_COLUMNS = 512


class _OneHotBlock(NamedTuple):
    """A block's indicator matrix, with the group and probability of each column."""

    indicators: np.ndarray
    groups: np.ndarray
    shares: np.ndarray


def price_tile(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Compute one term shard's contribution to the divergences between the groups of two panels.

    Args:
        cells: The non-zero ``occurrences`` per ``term`` and ``source``.
        groups: Each ``source`` in panels ``low`` and ``high``, with its ``panel`` and
            ``denominator``. Terms absent from all these sources appear in no shard. To account for
            them, ``blank_terms`` makes one shard score the whole vocabulary as unseen, and every
            shard subtracts that baseline for the terms it contains.

    Returns:
        ``source``, ``other`` and ``value`` for each pair across the two panels, or within the panel
        if ``low`` equals ``high``.
    """
    sources = groups["source"].combine_chunks()
    panels = groups["panel"].to_numpy()
    denominators = groups["denominator"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(terms.dictionary), len(sources)), np.int64)
    source_indices = pc.index_in(cells["source"].combine_chunks(), sources)
    counts[terms.indices.to_numpy(), source_indices.to_numpy()] = cells[
        "occurrences"
    ].to_numpy()

    unseen_probs = _smoothed_probabilities(
        np.zeros(len(sources), np.int64), denominators
    )
    values = (groups["blank_terms"][0].as_py() - len(counts)) * _chi_square_term(
        unseen_probs[:, None], unseen_probs
    )
    # Sort by frequency: similarly frequent terms share count levels, so blocks need fewer columns.
    for block in _blocks(counts[counts.sum(axis=1).argsort()], denominators):
        gram = block.indicators.T @ block.indicators
        own, other = gram.nonzero()
        contributions = gram[own, other].astype(np.int64) * _chi_square_term(
            block.shares[own], block.shares[other]
        )
        np.add.at(
            values.ravel(),
            block.groups[own] * len(sources) + block.groups[other],
            contributions,
        )

    sides = np.arange(len(sources)) if groups["low"][0] == groups["high"][0] else panels
    own, other = (sides[:, None] != sides).nonzero()
    pairs = {
        "source": sources.take(own),
        "other": sources.take(other),
        "value": values[own, other],
    }
    return pa.table({"lang": groups["lang"].take(own)} | pairs)


def _blocks(counts: np.ndarray, denominators: np.ndarray) -> Iterator[_OneHotBlock]:
    """Yield one-hot blocks, bisecting the terms until a block fits the limits or has one term."""
    num_terms, num_groups = counts.shape
    if num_terms <= BLOCK_TERMS:
        columns, indices = np.unique(
            counts * num_groups + np.arange(num_groups), return_inverse=True
        )
        if num_terms <= 1 or len(columns) <= BLOCK_COLUMNS:
            indicators = np.zeros((num_terms, len(columns)), np.float32)
            np.put_along_axis(indicators, indices.reshape(counts.shape), 1, axis=1)
            levels, groups = np.divmod(columns, num_groups)
            yield _OneHotBlock(
                indicators,
                groups,
                _smoothed_probabilities(levels, denominators[groups]),
            )
            return
    for half in np.array_split(counts, 2):
        yield from _blocks(half, denominators)


def _smoothed_probabilities(counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    # Use Python integers: the product overflows int64 for a term with ten billion occurrences.
    return 1 + (
        PROBABILITY_SCALE * (counts.astype(object) + 1) // denominators.astype(object)
    ).astype(np.int64)


def _chi_square_term(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other
