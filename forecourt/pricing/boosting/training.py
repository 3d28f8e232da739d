"""Train boosted trees in a few dozen passes over a compact copy of the data.

MLlib's ``GBTRegressor`` makes one pass over the data per level of each tree, 12,000 for the largest
candidate here, and its early stopping has no patience setting. Here each pass processes dozens of
trees for every model being trained. Tasks only build histograms, which Spark sums; splits and leaf
values are then derived from the totals. Every training row therefore contributes to every split,
and the model does not depend on how the rows are partitioned.

Trees predict log price. A percentile of log price is the log of that percentile of price, so the
median model still minimises absolute error in dollars. With squared loss, the trees predict
dollars directly.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from forecourt.errors import DataCheckError
from forecourt.functions.numbers import is_finite
from forecourt.listings.features import MODEL_SOURCE_COLUMNS, normalise_source_columns
from forecourt.operators.frames import (
    aggregate,
    derive,
    create_local_dataframe,
    project,
    require_columns,
)
from forecourt.pricing.base import PriceEstimator
from forecourt.pricing.boosting import encoding
from forecourt.pricing.boosting.growth import Booster, TreeGrower
from forecourt.pricing.boosting.model import BoostedModel
from forecourt.pricing.boosting.shards import (
    DOLLAR_UNITS,
    FIT,
    HELD_OUT_LOSS,
    TRAIN_LOSS,
    ShardTable,
)
from forecourt.sources.scratch import materialize

SEED = 42
# Force a score checkpoint once a pass would have to recompute this many trees for any model.
MAX_UNSTORED_TREES = 256


class Training(NamedTuple):
    """A fitted model, with its mean training and held-out loss after each tree."""

    model: BoostedModel
    losses: np.ndarray
    train_rows: int
    held_out_rows: int

    @property
    def trees_grown(self) -> int:
        """The number of trees trained, including those after the best iteration."""
        return len(self.losses)

    @property
    def held_out_loss(self) -> float:
        """The model's mean held-out loss, which is the minimum over all iterations."""
        return float(self.losses[:, 1].min())

    def learning_curve(self) -> DataFrame:
        """Return the losses per iteration, flagging the one at which the model was truncated."""
        best_iteration = int(self.losses[:, 1].argmin()) + 1
        return create_local_dataframe(
            self.model.spark,
            "tree_count int, train_rows bigint, calibration_rows bigint,"
            " train_mae double, calibration_mae double, is_best boolean",
            (
                (
                    iteration,
                    self.train_rows,
                    self.held_out_rows,
                    *loss,
                    iteration == best_iteration,
                )
                for iteration, loss in enumerate(self.losses.tolist(), start=1)
            ),
        )


class BoostedTrees(PriceEstimator):
    """Fits one boosted model, with early stopping if held-out data is provided."""

    def __init__(
        self,
        booster: Booster = Booster(),
        held_out: DataFrame | None = None,
        seed: int = SEED,
    ) -> None:
        super().__init__()
        self.booster = booster
        self.held_out = held_out
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        return train_together([self.booster], dataset, self.held_out, self.seed)[
            0
        ].model


def train_together(
    boosters: Sequence[Booster],
    train: DataFrame,
    held_out: DataFrame | None = None,
    seed: int = SEED,
    measure_train: bool = False,
    start_from: BoostedModel | None = None,
) -> list[Training]:
    """Train several models in shared passes, with the same results as training them separately.

    Args:
        measure_train: Whether to compute the training loss, which is otherwise reported as 0. This
            needs a second copy of the rows, since those used for fitting are encoded out-of-fold.
        start_from: A warm-start model with the same depth and loss. Its category tables are reused.
    """
    listings_df = _with_role(train, FIT)
    if held_out is not None:
        listings_df = listings_df.union(_with_role(held_out, HELD_OUT_LOSS))
    profile = _profile_training_data(listings_df)
    if held_out is not None and profile.held_out_rows == 0:
        raise DataCheckError("Early stopping needs held-out rows, but there are none.")
    if measure_train:
        listings_df = listings_df.union(_with_role(train, TRAIN_LOSS))

    if start_from:
        encoder, first_score = start_from.encoder, start_from.first_score
    else:
        premiums_df = encoding.fit_premiums(train, profile.log_price_by_age, seed)
        encoder, first_score = (
            encoding.InputEncoder(materialize(premiums_df)),
            profile.log_price,
        )
    initial_models = [
        start_from
        or BoostedModel.without_trees(encoder, first_score, booster.depth, booster.loss)
        for booster in boosters
    ]
    fold_expr = f"if(role = {FIT}, {encoding.assign_fold(seed)}, {encoding.FOLDS})"
    row_counts = (profile.train_rows, profile.held_out_rows)
    encoded_df = encoder.encode(listings_df, fold_expr)
    shards = ShardTable(
        encoded_df,
        sum(row_counts),
        len(initial_models),
        first_score,
        initial_models[0].trees,
    )
    growers = [
        TreeGrower(
            booster, initial_model, shards.edges, seed, stops_early=held_out is not None
        )
        for booster, initial_model in zip(boosters, initial_models)
    ]
    _grow_in_shared_passes(shards, growers)
    return [
        Training(
            grower.model(),
            grower.losses / DOLLAR_UNITS / np.maximum(row_counts, 1),
            *row_counts,
        )
        for grower in growers
    ]


class _TrainingProfile(NamedTuple):
    train_rows: int
    held_out_rows: int
    log_price: float
    log_price_by_age: dict[int, float]


def _grow_in_shared_passes(shards: ShardTable, growers: Sequence[TreeGrower]) -> None:
    recomputed_trees = 0
    while active := {
        i: grower for i, grower in enumerate(growers) if not grower.has_ended
    }:
        unstored_counts = [grower.unstored for grower in active.values()]
        # Each pass recomputes the unstored trees; checkpoint once that has cost as much as a write.
        recomputed_trees += sum(unstored_counts)
        if (
            recomputed_trees >= shards.store_cost
            or max(unstored_counts) >= MAX_UNSTORED_TREES
        ):
            shards.store_scores({i: grower.hand_over() for i, grower in active.items()})
            recomputed_trees = 0
        plans = {i: grower.plan() for i, grower in active.items()}
        for i, totals in shards.add_up(plans).items():
            active[i].take(plans[i], totals)


def _with_role(listings_df: DataFrame, role: int) -> DataFrame:
    description = "the held-out data" if role == HELD_OUT_LOSS else "the training data"
    require_columns(listings_df, ("price", *MODEL_SOURCE_COLUMNS), description)
    return project(
        listings_df, *MODEL_SOURCE_COLUMNS, price="double(price)", role=str(role)
    )


def _profile_training_data(ads: DataFrame) -> _TrainingProfile:
    """Validate the targets, and compute the row counts and initial mean log prices."""
    is_valid = f"price > 0 AND {is_finite('price')}"
    groups = aggregate(
        derive(normalise_source_columns(ads), age=encoding.AGE_GROUP),
        ["role", "age"],
        ads="count(*)",
        usable=f"count_if({is_valid})",
        logs=f"sum(bigint(ln(price) * {encoding.LOG_UNITS})) FILTER (WHERE {is_valid})",
    ).collect()
    if any(group.usable < group.ads for group in groups):
        raise DataCheckError("Every target price must be present and positive.")
    train_groups = [group for group in groups if group.role == FIT]
    if not train_groups:
        raise DataCheckError("Boosted trees cannot be fitted on an empty table.")
    train_rows = sum(group.ads for group in train_groups)
    return _TrainingProfile(
        train_rows=train_rows,
        held_out_rows=sum(group.ads for group in groups) - train_rows,
        log_price=sum(group.logs for group in train_groups)
        / train_rows
        / encoding.LOG_UNITS,
        log_price_by_age={
            g.age: g.logs / g.ads / encoding.LOG_UNITS for g in train_groups
        },
    )
