"""Schedule tree growth for one boosted model and decide when training stops.

Trees are started in small blocks, one block per pass. Each pass adds levels to every unfinished
block, sets the leaf values of the block it completes, and evaluates the previously completed block.
All splits are scored against the residuals of the completed trees.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from forecourt.pricing.boosting.histograms import Offer, PartialTrees
from forecourt.pricing.boosting.model import BoostedModel
from forecourt.pricing.boosting.shards import HELD_OUT_LOSS, TRAIN_LOSS, PassPlan
from forecourt.pricing.boosting.trees import ABSOLUTE, LOSSES, Objective, Trees

MAX_DEPTH = 12
# Each tree chooses among PANELS groups of candidate splits. A panel has enough candidates to fill
# a histogram index of HISTOGRAM_BITS bits, and at least MIN_CANDIDATES.
PANELS = 6
HISTOGRAM_BITS = 10
MIN_CANDIDATES = 4
# Fraction of candidate splits sampled from the features that recent trees used at the root.
FAVOURED_SHARE = 0.7
FAVOUR_DECAY = 0.8

# Per-block limits on leaf count, which bounds a pass's aggregates, and on total learning rate.
BLOCK_LEAVES = 2**15
MAX_STEP = 8


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for one boosted model.

    With held-out rows, training stops after ``patience`` trees without a lower held-out loss, and
    the trees after the best one are dropped. The ``absolute`` loss targets a price percentile, by
    default the median; the ``squared`` loss minimises squared error in dollars.
    """

    depth: int = 8
    learning_rate: float = 0.05
    max_trees: int = 1_000
    patience: int = 100
    percentile: float = 0.5
    loss: str = ABSOLUTE

    def __post_init__(self) -> None:
        if min(self.depth, self.learning_rate, self.max_trees, self.patience) <= 0:
            raise ValueError(
                "Depth, learning rate, tree limit and patience must be positive."
            )
        if self.depth > MAX_DEPTH:
            raise ValueError(f"Trees can be at most {MAX_DEPTH} levels deep.")
        if not 0 < self.percentile < 1:
            raise ValueError("The percentile must lie between 0 and 1.")
        if self.loss not in LOSSES:
            raise ValueError(
                f"Unknown loss '{self.loss}'. The losses are: {', '.join(LOSSES)}"
            )


class TreeGrower:
    """Adds trees to a model, one pass at a time.

    Call :meth:`plan`, run the pass and give its totals to :meth:`take`, until :attr:`has_ended`.

    Attributes:
        started: The number of trees started so far.
        losses: The summed training and held-out loss after each evaluated tree.
    """

    def __init__(
        self,
        booster: Booster,
        start: BoostedModel,
        edges: Sequence[np.ndarray],
        seed: int,
        stops_early: bool,
    ) -> None:
        self.started = 0
        self.losses = np.empty((0, 2), np.int64)
        self._booster = booster
        self._start = start
        self._stops_early = stops_early
        self._objective = Objective(
            start.loss, booster.percentile, booster.learning_rate, start.first_score
        )
        self._random = np.random.default_rng(seed)
        self._stages = _stages(booster.depth)
        self._cycle = _compute_block_sizes(booster)
        self._blocks = 0

        # Constant features get an infinite threshold and a near-zero sampling probability.
        self._edges = [
            bin_edges if len(bin_edges) else np.float32([np.inf]) for bin_edges in edges
        ]
        self._even_chances = np.array(
            [1 if len(bin_edges) else 1e-9 for bin_edges in edges]
        )
        self._favour = self._even_chances.astype(float)

        self._trees = Trees.none(booster.depth, np.uint8)
        self._leaf_rows = self._trees.steps
        self._stored = 0
        self._unfinished: list[PartialTrees] = []

    @property
    def has_ended(self) -> bool:
        """Whether all trees up to the tree limit have been evaluated."""
        return len(self.losses) == self._tree_limit()

    @property
    def unstored(self) -> int:
        """The number of evaluated trees not yet included in the shards' running scores."""
        return len(self.losses) - self._stored

    def hand_over(self) -> Trees:
        """Return the :attr:`unstored` trees and mark them as stored.

        The caller must add them to the running scores.
        """
        start, self._stored = self._stored, len(self.losses)
        return self._trees.part(start, self._stored)

    def plan(self) -> PassPlan:
        """Start a new block if the tree limit allows, and return the plan for the next pass."""
        if block_size := self._next_block_size():
            self._unfinished.append(
                PartialTrees(
                    *(
                        np.empty((block_size, 0), dtype)
                        for dtype in (np.int32, np.uint8)
                    )
                )
            )
            self.started += block_size
            self._blocks += 1
        evaluated_trees = self._trees.part(self._stored, len(self.losses))
        new_trees = self._trees.part(len(self.losses))
        return PassPlan(
            self._objective,
            evaluated_trees,
            new_trees,
            list(map(self._offer, self._unfinished)),
        )

    def take(self, pass_plan: PassPlan, totals: Mapping[str, np.ndarray]) -> None:
        """Record losses and leaf counts for newly completed trees, and extend unfinished ones."""
        if num_trees := len(pass_plan.fresh.steps):
            zero_losses = np.zeros(num_trees, np.int64)
            loss_curves = [
                totals.get(f"losses{subset}", zero_losses)
                for subset in (TRAIN_LOSS, HELD_OUT_LOSS)
            ]
            self.losses = np.vstack([self.losses, np.column_stack(loss_curves)])
            self._leaf_rows = np.vstack(
                [self._leaf_rows, totals["leaf_rows"].reshape(num_trees, -1)]
            )

        self._unfinished = []
        for block_idx, candidates in enumerate(pass_plan.offers):
            partial_trees, gradient, weight = candidates.outcome(
                totals[f"choices{block_idx}"]
            )
            if partial_trees.inputs.shape[1] == candidates.levels:
                root_counts = np.bincount(
                    partial_trees.inputs[:, 0], minlength=len(self._favour)
                )
                self._favour = FAVOUR_DECAY * self._favour + root_counts
            if partial_trees.inputs.shape[1] < self._booster.depth:
                self._unfinished.append(partial_trees)
            else:
                leaf_values = self._objective.leaf_steps(gradient, weight).astype(
                    np.float32
                )
                self._trees = self._trees.followed_by(
                    Trees(*partial_trees, leaf_values)
                )

    def model(self) -> BoostedModel:
        """Return the trained model, truncated to the best iteration if early stopping is enabled."""
        features, split_bins, leaf_values = self._trees
        edge_offsets = np.cumsum([0, *map(len, self._edges)])
        trees = Trees(
            features,
            np.concatenate(self._edges)[edge_offsets[features] + split_bins],
            leaf_values,
        )
        num_trees = self._best() if self._stops_early else len(leaf_values)
        full_model = self._start.with_more_trees(trees, self._leaf_rows)
        return full_model.cut_to(self._start.tree_count + num_trees)

    def _best(self) -> int:
        return int(self.losses[:, 1].argmin()) + 1 if len(self.losses) else 1

    def _tree_limit(self) -> int:
        """Return the number of trees that training is certain to reach, regardless of later losses."""
        if not self._stops_early:
            return self._booster.max_trees
        return min(self._booster.max_trees, self._best() + self._booster.patience)

    def _next_block_size(self) -> int:
        small, medium, large = self._cycle
        # Leave room to finish with the two smaller blocks, which correct a large block's overshoot.
        large = min(
            large, max(small, self._booster.max_trees - self.started - small - medium)
        )
        block_size = (small, medium, large)[self._blocks % 3]
        if self._stops_early:
            # Divide the patience among the in-progress blocks and the one being evaluated.
            block_size = min(
                block_size, max(1, self._booster.patience // (len(self._stages) + 1))
            )
        return min(block_size, self._tree_limit() - self.started)

    def _offer(self, partial_trees: PartialTrees) -> Offer:
        num_trees, level = partial_trees.inputs.shape
        shape = (num_trees, PANELS, max(HISTOGRAM_BITS - level, MIN_CANDIDATES))
        favoured_probs, uniform_probs = (
            weights / weights.sum() for weights in (self._favour, self._even_chances)
        )
        probs = FAVOURED_SHARE * favoured_probs + (1 - FAVOURED_SHARE) * uniform_probs
        features = self._random.choice(len(probs), shape, p=probs).astype(np.int32)
        split_bins = self._random.integers(
            np.array(list(map(len, self._edges)))[features]
        )
        return Offer(
            partial_trees, features, split_bins.astype(np.uint8), self._stages[level]
        )


def _stages(depth: int) -> dict[int, int]:
    """Map a tree's depth at the start of each pass to the number of levels that pass adds."""
    initial_levels = min(depth, 4, max(depth - 4, 2))
    return {0: initial_levels} | {
        level: min(2, depth - level) for level in range(initial_levels, depth, 2)
    }


def _compute_block_sizes(booster: Booster) -> list[int]:
    """Return three successive block sizes that together reduce every component of the residual.

    All trees in a block fit the same residuals, so a component that a fraction ``s`` of them can
    represent is multiplied by ``1 - s * rate * size``. A large block therefore overshoots on common
    components. Two smaller blocks nearly eliminate those components, which makes a large block
    safe (as in Chebyshev iteration).
    """
    rate = booster.learning_rate
    max_size = BLOCK_LEAVES >> max(booster.depth, 8)
    small, medium = (min(max_size, max(1, round(step / rate))) for step in (1, 2))
    fractions = np.linspace(0.2, 1, 17)
    residual_factors = np.abs(
        (1 - fractions * rate * small) * (1 - fractions * rate * medium)
    )
    step = min(
        MAX_STEP, ((1 + 0.7 / np.maximum(residual_factors, 1e-9)) / fractions).min()
    )
    return [small, medium, min(max_size, max(1, int(step / rate)))]
