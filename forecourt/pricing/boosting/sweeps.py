"""Compute several histograms in a single scan of the rows.

Splits on the same feature are nested, so ``k`` of them have only ``k + 1`` combined outcomes. A
scan therefore assigns each row to a joint cell, indexed by one mixed-radix digit per feature: the
number of that feature's thresholds it exceeds. Each histogram is an exact marginal of the joint sums.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps a joint cell index within two bytes, and the sums of all cells within the CPU cache.
MAX_JOINT_CELLS = 2**16

_BYTE_CARDINALITY = 256


def compute_pooled_histograms(
    bins: np.ndarray,
    feature_ids: np.ndarray,
    thresholds: np.ndarray,
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum per-row integer statistics by statistic, histogram and combination of split outcomes.

    Args:
        feature_ids: The features that each histogram splits on.
        thresholds: The bins they must exceed. The first split is a cell index's highest bit.
    """
    num_histograms, depth = feature_ids.shape
    splits, inverse = np.unique(
        feature_ids.astype(int) * _BYTE_CARDINALITY + thresholds, return_inverse=True
    )
    feature_ids, thresholds = np.divmod(splits, _BYTE_CARDINALITY)
    # The offset that each distinct split adds to each histogram's cell index when it is true.
    offsets = np.zeros((num_histograms, len(splits)), np.uint16)
    for bit, split_ids in enumerate(inverse.reshape(num_histograms, depth).T[::-1]):
        offsets[np.arange(num_histograms), split_ids] += 2**bit

    sums = np.zeros((len(stats), num_histograms, 2**depth), np.int64)
    for pool in _group_into_pools(offsets > 0, feature_ids):
        splits_by_feature: dict[int, list[int]] = {}
        for split_id in np.flatnonzero(offsets[pool].any(axis=0)).tolist():
            splits_by_feature.setdefault(feature_ids[split_id], []).append(split_id)
        joint_cells = _compute_joint_cells(
            [
                (bins[i], thresholds[ids].tolist())
                for i, ids in splits_by_feature.items()
            ]
        )
        marginal_indices = _compute_marginal_indices(
            offsets[pool], list(splits_by_feature.values())
        )
        for totals, values in zip(sums, stats):
            joint_sums = np.zeros(marginal_indices.shape[1], np.int64)
            np.add.at(joint_sums, joint_cells, values)
            nonzero = np.flatnonzero(joint_sums != 0)
            joint_sums = joint_sums[nonzero]
            for histogram, cells in zip(pool, marginal_indices):
                np.add.at(totals[histogram], cells.take(nonzero), joint_sums)
    return sums


def _group_into_pools(
    uses_split: np.ndarray, feature_ids: np.ndarray
) -> Iterator[list[int]]:
    """Group histograms by the splits they use into pools small enough for a single scan."""
    feature_one_hot = (feature_ids[:, None] == np.unique(feature_ids)).astype(float)
    initial_radices = uses_split @ feature_one_hot + 1
    sizes = initial_radices.prod(axis=1)
    pending = np.ones(len(uses_split), bool)
    while pending.any():
        pool = []
        unused = np.ones(len(feature_ids), bool)
        radices = initial_radices
        # Seed each pool with the largest histogram, then greedily add the most similar ones.
        similarity = sizes * pending
        while similarity.any():
            pool.append(similarity.argmax())
            new_splits = np.flatnonzero(uses_split[pool[-1]] & unused)
            pending[pool[-1]] = unused[new_splits] = False
            radices = radices + ~uses_split[:, new_splits] @ feature_one_hot[new_splits]
            pooled_sizes = radices.prod(axis=1)
            similarity = (
                sizes / pooled_sizes * (pending & (pooled_sizes <= MAX_JOINT_CELLS))
            )
        yield pool


def _compute_joint_cells(
    features: Sequence[tuple[np.ndarray, list[int]]],
) -> np.ndarray:
    """Compute each row's joint cell from ``(bins, thresholds)`` pairs, most significant first."""
    # Pack the digits one byte at a time, since arithmetic on wider integers is slower.
    parts, sizes = [], []
    mask_bytes = np.empty(len(features[0][0]), np.uint8)
    mask = mask_bytes.view(bool)
    for bins, thresholds in features:
        radix = len(thresholds) + 1
        if sizes and sizes[-1] * radix <= _BYTE_CARDINALITY:
            parts[-1] *= radix
            sizes[-1] *= radix
        else:
            parts.append((bins > thresholds[0]).view(np.uint8))
            sizes.append(radix)
            thresholds = thresholds[1:]
        for threshold in thresholds:
            np.greater(bins, threshold, mask)
            parts[-1] += mask_bytes
    cells = parts[0].astype(np.uint16)
    for part, size in zip(parts[1:], sizes[1:]):
        cells *= size
        cells += part
    return cells


def _compute_marginal_indices(
    offsets: np.ndarray, feature_splits: Sequence[list[int]]
) -> np.ndarray:
    """Map joint cells to each histogram's cells. Each feature's splits must be sorted ascending."""
    cells = np.zeros(
        (len(offsets), math.prod(len(ids) + 1 for ids in feature_splits)), np.uint16
    )
    end = 1
    for split_ids in reversed(feature_splits):
        stride = end
        for split_id in split_ids:
            np.add(
                cells[:, end - stride : end],
                offsets[:, split_id, None],
                cells[:, end : end + stride],
            )
            end += stride
    return cells
