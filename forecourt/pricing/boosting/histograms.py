"""Select tree splits from histograms aggregated over all training rows.

A split tests whether a feature's bin exceeds a threshold. Each tree gets several panels (groups of
candidate splits) and one histogram per panel, with a cell for each combination of outcomes of the
tree's existing splits and the panel's candidates. One histogram can thus determine several levels.
"""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from forecourt.pricing.boosting.sweeps import compute_pooled_histograms
from forecourt.pricing.boosting.trees import LEAF_PENALTY, compute_node_indices

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gradients and weights are rounded to fixed point, so their sums are exact in any order.
FIXED_POINT_SCALE = 2**12
# Two panels share a histogram if its cell count exceeds neither this nor twice the row count.
MAX_SHARED_CELLS = 2**16
# Minimum row count at which pooling panels across trees into one scan is worth the planning cost.
FEWEST_POOLED_ADS = 80_000


class GradientStats:
    """Per-row gradients and weights in fixed point, stored in ``lines`` as arrays to be summed.

    Values are doubles, or 64-bit integers for pooled scans. If no sum can exceed the type's exact
    integer range, gradient and weight are packed into the high and low digits of one number so
    that a single scan sums both. Otherwise they are stored as separate arrays.
    """

    def __init__(self, gradient: np.ndarray, weight: np.ndarray) -> None:
        self.are_pooled = len(gradient) >= FEWEST_POOLED_ADS
        dtype, bits = (np.int64, 62) if self.are_pooled else (np.float64, 53)
        gradient = np.rint(gradient * float(FIXED_POINT_SCALE))
        weight = np.rint(weight * float(FIXED_POINT_SCALE))
        self._unit = max(weight[0], 1) if (weight == weight[0]).all() else 1
        self._base = weight.sum() / self._unit + 1
        max_abs_sum = max(gradient.clip(min=0).sum(), -gradient.clip(max=0).sum())
        if (max_abs_sum + 1) * self._base < 2**bits:
            self.lines = [
                gradient.astype(dtype) * dtype(self._base)
                + (weight / self._unit).astype(dtype)
            ]
        else:
            self.lines = [gradient.astype(dtype), weight.astype(dtype)]

    def apart(self, sums: np.ndarray) -> np.ndarray:
        """Unpack the sums of ``lines`` into gradient and weight sums along a new last axis."""
        if len(sums) == 1:
            packed = sums[0].astype(np.int64)
            base = int(self._base)
            gradient = packed // base
            sums = gradient, (packed - gradient * base) * int(self._unit)
        return np.stack(sums, axis=-1)


class PartialTrees(NamedTuple):
    """The splits selected so far for a block of trees, with one row per tree."""

    inputs: np.ndarray
    cuts: np.ndarray


class Offer(NamedTuple):
    """Panels of candidate splits from which each partial tree selects ``levels`` more splits."""

    stems: PartialTrees
    inputs: np.ndarray
    cuts: np.ndarray
    levels: int

    def part(self, start: int, stop: int) -> "Offer":
        """Return the candidates for the trees in ``[start, stop)``."""
        partial_trees = PartialTrees(*(field[start:stop] for field in self.stems))
        return Offer(
            partial_trees, self.inputs[start:stop], self.cuts[start:stop], self.levels
        )

    def histograms(
        self, bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Sum the rows' gradients and weights by tree, panel and cell."""
        return self.histograms_of(bins, GradientStats(gradient, weight))

    def histograms_of(self, bins: np.ndarray, amounts: GradientStats) -> np.ndarray:
        """Compute :meth:`histograms` from gradient statistics that can be reused across blocks."""
        (num_trees, num_panels, num_candidates), num_nodes = (
            self.inputs.shape,
            2 ** self.stems.inputs.shape[1],
        )
        if amounts.are_pooled:
            splits = (
                np.hstack(
                    [
                        existing.repeat(num_panels, axis=0),
                        candidates.reshape(-1, num_candidates),
                    ]
                )
                for existing, candidates in zip(self.stems, (self.inputs, self.cuts))
            )
            sums = compute_pooled_histograms(bins, *splits, amounts.lines)
            return amounts.apart(sums).reshape(num_trees, num_panels, -1)

        # One scan builds a joint histogram for two panels; its marginals are the per-panel histograms.
        can_share = num_nodes * 4**num_candidates <= min(
            MAX_SHARED_CELLS, 2 * bins.shape[1]
        )
        panels_per_scan = 2 if can_share and num_panels % 2 == 0 else 1
        cells_per_node = 2 ** (panels_per_scan * num_candidates)
        ones = np.ones(2**num_candidates)
        scan_shape = (num_trees, num_panels // panels_per_scan)
        features = self.inputs.reshape(*scan_shape, -1)
        split_bins = self.cuts.reshape(*scan_shape, -1)

        sums = np.empty(
            (
                len(amounts.lines),
                *scan_shape,
                panels_per_scan,
                num_nodes,
                2**num_candidates,
            )
        )
        for tree_idx, partial_tree in enumerate(zip(*self.stems)):
            cell_offsets = (
                compute_node_indices(bins, *partial_tree).astype(np.uint16)
                * cells_per_node
            )
            for scan_idx, splits in enumerate(
                zip(features[tree_idx], split_bins[tree_idx])
            ):
                cell_indices = (
                    cell_offsets + compute_node_indices(bins, *splits)
                ).astype(np.intp)
                for scan_sums, values in zip(
                    sums[:, tree_idx, scan_idx], amounts.lines
                ):
                    histogram = np.bincount(
                        cell_indices, values, num_nodes * cells_per_node
                    ).reshape(num_nodes, 2**num_candidates, -1)
                    scan_sums[:] = (
                        (histogram @ ones, ones @ histogram)
                        if panels_per_scan == 2
                        else histogram[..., 0]
                    )
        return amounts.apart(sums).reshape(num_trees, num_panels, -1)

    def choose(self, histograms: np.ndarray) -> np.ndarray:
        """Greedily select each panel's splits from the summed histograms, and keep the best panel.

        Returns:
            One integer row per tree: the selected split indices, followed by the per-node sums.
        """
        num_trees, num_panels, num_candidates = self.inputs.shape
        sums = (
            histograms.reshape(
                num_trees * num_panels, -1, 2**num_candidates, 2
            ).transpose(3, 0, 1, 2)
            / FIXED_POINT_SCALE
        )
        panel_indices = np.arange(num_trees * num_panels)
        remaining = np.tile(np.arange(num_candidates), (len(panel_indices), 1))
        selected = []
        for _ in range(self.levels):
            gains = _compute_split_gains(sums)
            best_splits = gains.argmax(axis=1)
            selected.append(remaining[panel_indices, best_splits])
            remaining = remaining[remaining != selected[-1][:, None]].reshape(
                len(panel_indices), -1
            )
            sums = _split(sums, best_splits)

        best_panels = gains.max(axis=1).reshape(num_trees, num_panels).argmax(axis=1)
        best_flat_indices = np.arange(num_trees) * num_panels + best_panels
        split_indices = (
            best_panels[:, None] * num_candidates
            + np.column_stack(selected)[best_flat_indices]
        )
        return np.hstack(
            [split_indices, *sums[:, best_flat_indices].sum(axis=3) * FIXED_POINT_SCALE]
        ).astype(np.int64)

    def outcome(
        self, choices: np.ndarray
    ) -> tuple[PartialTrees, np.ndarray, np.ndarray]:
        """Return the trees extended by the :meth:`choose` splits, with node gradients and weights."""
        split_indices, sums = np.hsplit(
            choices.reshape(len(self.inputs), -1), [self.levels]
        )
        extended = (
            np.hstack(
                [
                    existing,
                    np.take_along_axis(
                        candidates.reshape(len(split_indices), -1),
                        split_indices,
                        axis=1,
                    ),
                ]
            )
            for existing, candidates in zip(self.stems, (self.inputs, self.cuts))
        )
        return PartialTrees(*extended), *np.hsplit(sums / FIXED_POINT_SCALE, 2)


def _compute_split_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting all nodes on each remaining candidate."""
    combinations = np.arange(sums.shape[3])
    goes_right = (
        combinations[:, None] >> np.arange(len(combinations).bit_length() - 1)[::-1] & 1
    )
    child_sums = sums.reshape(-1, len(combinations)) @ np.hstack(
        [goes_right, 1.0 - goes_right]
    )
    gradient, weight = child_sums.reshape(*sums.shape[:2], -1, goes_right.shape[1])
    return (gradient**2 / (weight + LEAF_PENALTY)).sum(axis=1)


def _split(sums: np.ndarray, split_indices: np.ndarray) -> np.ndarray:
    """Apply the selected candidate split to each histogram, doubling its node count."""
    _, num_histograms, num_nodes, num_combinations = sums.shape
    result = np.empty((2, num_histograms, 2 * num_nodes, num_combinations // 2))
    for split_idx in np.unique(split_indices):
        matching = np.flatnonzero(split_indices == split_idx)
        child_sums = sums[:, matching].reshape(
            2, len(matching), num_nodes, 2**split_idx, 2, -1
        )
        result[:, matching] = child_sums.swapaxes(3, 4).reshape(
            2, len(matching), 2 * num_nodes, -1
        )
    return result
