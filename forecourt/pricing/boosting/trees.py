"""NumPy routines for tree evaluation and losses, which each task runs on its own partition.

Trees are symmetric (oblivious): all nodes at a level share one split, so a sample's leaf index is
its split outcomes read as a binary number. ``features`` always has shape (features, samples), and
``scores`` are raw predictions on the scale of the model's loss; see :func:`to_prices`.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_PENALTY = 3.0
# Log errors below this are treated as squared errors, which keeps the loss smooth at zero.
SMOOTHING = 0.1

ABSOLUTE, SQUARED = LOSSES = ("absolute", "squared")


class Trees(NamedTuple):
    """A tree ensemble: a feature and threshold per level, and a log-price increment per leaf."""

    inputs: np.ndarray
    thresholds: np.ndarray
    steps: np.ndarray

    @classmethod
    def none(cls, depth: int, threshold_dtype: type = np.float32) -> "Trees":
        """Create an empty ensemble of the given depth."""
        feature_ids = np.empty((0, depth), np.int32)
        steps = np.empty((0, 2**depth), np.float32)
        return cls(feature_ids, feature_ids.astype(threshold_dtype), steps)

    def part(self, start: int, stop: int | None = None) -> "Trees":
        """Return the trees in the slice ``start:stop``."""
        return Trees(*(field[start:stop] for field in self))

    def followed_by(self, other: "Trees") -> "Trees":
        """Concatenate these trees with ``other``."""
        return Trees(*map(np.concatenate, zip(self, other)))

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf indices of all samples, one tree at a time."""
        for feature_ids, thresholds in zip(self.inputs, self.thresholds):
            yield compute_node_indices(features, feature_ids, thresholds).astype(
                np.intp
            )

    def add_to(self, scores: np.ndarray | float, features: np.ndarray) -> np.ndarray:
        """Return ``scores`` plus the predictions of all trees."""
        scores = np.full(features.shape[1], scores)
        for steps, leaf in zip(self.steps.astype(float), self.leaves(features)):
            scores += gather_steps(steps, leaf)
        return scores


def compute_node_indices(
    features: np.ndarray, feature_ids: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Compute each sample's node index, with one bit per ``feature > threshold`` comparison."""
    if len(feature_ids) > 8:
        # Pack the bits one byte at a time, since adding integers of different widths is slow.
        indices = compute_node_indices(
            features, feature_ids[:-8], thresholds[:-8]
        ).astype(np.uint16)
        indices *= 256
        indices += compute_node_indices(features, feature_ids[-8:], thresholds[-8:])
        return indices
    if not len(feature_ids):
        return np.zeros(features.shape[1], np.uint8)
    indices = (features[feature_ids[0]] > thresholds[0]).view(np.uint8)
    mask_bytes = np.empty_like(indices)
    mask = mask_bytes.view(bool)
    for feature_id, threshold in zip(feature_ids[1:].tolist(), thresholds[1:]):
        np.greater(features[feature_id], threshold, mask)
        indices += indices
        indices += mask_bytes
    return indices


def gather_steps(steps: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``steps[indices]`` without NumPy's costly bounds check; indices are always valid."""
    return steps.take(indices, mode="wrap")


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one column per list."""
    return np.ascontiguousarray(
        list_array.flatten().to_numpy().reshape(len(list_array), -1).T
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of :func:`to_matrix`."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def to_prices(scores: np.ndarray, first_score: float, loss: str) -> np.ndarray:
    """Convert scores (log prices, or multiples of the base price for squared loss) to dollars."""
    if loss == SQUARED:
        return np.exp(first_score) * (1 + scores - first_score)
    return np.exp(scores)


class Objective(NamedTuple):
    """The loss function and learning rate. ``first_score`` is the log of the base price."""

    loss: str
    percentile: float
    learning_rate: float
    first_score: float

    def pulls(
        self, prices: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-sample negative gradients and weights; the ratio of their sums is a leaf step.

        Absolute loss uses iteratively reweighted least squares because, unlike percentiles, its
        sums are additive across tasks. The same log-price error costs more dollars on a more
        expensive vehicle, so samples are also weighted by their predicted price.
        """
        score_delta = scores - self.first_score
        if self.loss == SQUARED:
            return prices / np.exp(self.first_score) - 1 - score_delta, np.ones(
                len(prices)
            )
        errors = np.log(prices) - scores
        weights = (
            SMOOTHING
            / np.maximum(np.abs(errors), SMOOTHING)
            * np.exp(score_delta.clip(-3, 3))
        )
        if self.percentile != 0.5:
            weights *= 1 + (2 * self.percentile - 1) * np.sign(errors)
        return weights * errors, weights

    def leaf_steps(
        self, gradient_sum: np.ndarray, weight_sum: np.ndarray
    ) -> np.ndarray:
        """Compute leaf values from their sums. The L2 penalty shrinks leaves with few samples."""
        return self.learning_rate * gradient_sum / (weight_sum + LEAF_PENALTY)

    def losses(self, errors: np.ndarray) -> np.ndarray:
        """Compute the loss for each error, with both in dollars.

        Absolute loss is twice the pinball loss, which equals the absolute error at the median.
        Squared loss is the squared error divided by the base price.
        """
        if self.loss == SQUARED:
            return errors**2 / np.exp(self.first_score)
        return np.abs(errors) + (2 * self.percentile - 1) * errors


def compute_node_contributions(
    steps: np.ndarray, leaf_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per level, each node's change in expected value from its parent and its row count."""
    # The epsilon gives nodes with no training rows the unweighted mean of their leaves.
    support = leaf_counts + 1e-9
    weighted = steps * support
    expected = weighted.sum(axis=1, keepdims=True) / support.sum(axis=1, keepdims=True)
    while expected.shape != steps.shape:
        parent_expected = np.repeat(expected, 2, axis=1)
        node_counts = support.reshape(*parent_expected.shape, -1).sum(axis=2)
        expected = (
            weighted.reshape(*parent_expected.shape, -1).sum(axis=2) / node_counts
        )
        yield expected - parent_expected, node_counts
