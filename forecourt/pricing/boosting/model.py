"""Scoring, explanation and persistence for a fitted boosted model."""

import math
from collections.abc import Mapping
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from forecourt.functions.sql import quoted
from forecourt.listings.features import MODEL_INPUTS
from forecourt.operators.frames import derive, create_local_dataframe
from forecourt.pricing.base import PRICE_FLOOR, PriceModel
from forecourt.pricing.boosting.encoding import VECTOR_SOURCES, InputEncoder
from forecourt.pricing.boosting.trees import (
    ABSOLUTE,
    Trees,
    as_lists,
    to_matrix,
    compute_node_contributions,
    gather_steps,
    to_prices,
)
from forecourt.sources import files, store

# Maps each feature vector element to the index of its source input in MODEL_INPUTS.
_ELEMENT_TO_INPUT_INDEX = np.array(
    [list(MODEL_INPUTS).index(name) for name in VECTOR_SOURCES]
)


class BoostedModel(PriceModel):
    """A fitted model made of category lookup tables and trees that are serialised with each task.

    The size of the trees depends only on their number and depth, not on the data.
    """

    def __init__(
        self,
        encoder: InputEncoder,
        trees: Trees,
        leaf_rows: np.ndarray,
        first_score: float,
        loss: str = ABSOLUTE,
    ) -> None:
        super().__init__()
        self.encoder = encoder
        self.first_score = first_score
        self.loss = loss
        self.trees = trees
        self.leaf_rows = leaf_rows

    @classmethod
    def without_trees(
        cls, encoder: InputEncoder, first_score: float, depth: int, loss: str
    ) -> Self:
        """Create the initial model for boosting, which predicts a constant price."""
        empty_trees = Trees.none(depth)
        return cls(encoder, empty_trees, empty_trees.steps, first_score, loss)

    def with_more_trees(self, trees: Trees, leaf_rows: np.ndarray) -> Self:
        """Return a copy with ``trees`` and their per-leaf training row counts appended."""
        all_leaf_rows = np.concatenate([self.leaf_rows, leaf_rows])
        all_trees = self.trees.followed_by(trees)
        return type(self)(
            self.encoder, all_trees, all_leaf_rows, self.first_score, self.loss
        )

    def cut_to(self, num_trees: int) -> Self:
        """Return a copy truncated to the first ``num_trees`` trees."""
        trees = self.trees.part(0, num_trees)
        leaf_rows = self.leaf_rows[:num_trees]
        return type(self)(self.encoder, trees, leaf_rows, self.first_score, self.loss)

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the model's tables belong to."""
        return self.encoder.premiums.sparkSession

    @property
    def tree_count(self) -> int:
        """The number of trees in the model."""
        return len(self.trees.steps)

    def feature_importance(self) -> DataFrame:
        """Rank inputs by their percentage of squared split contributions over the training rows."""
        level_stats = compute_node_contributions(self.trees.steps, self.leaf_rows)
        split_importances = np.column_stack(
            [
                (contributions**2 * counts).sum(axis=1)
                for contributions, counts in level_stats
            ]
        )
        split_inputs = _ELEMENT_TO_INPUT_INDEX[self.trees.inputs]
        totals = np.bincount(
            split_inputs.ravel(), split_importances.ravel(), len(MODEL_INPUTS)
        )
        percentages = 100 * totals / (totals.sum() or 1)
        ranking = sorted(
            zip(MODEL_INPUTS, percentages.tolist()), key=lambda row: (-row[1], row[0])
        )
        return create_local_dataframe(
            self.spark,
            "feature string, importance double, position int",
            ((*row, position) for position, row in enumerate(ranking, start=1)),
        )

    def explain(self, listings: DataFrame) -> DataFrame:
        """Add ``effects``: each input's contribution to log price, in ``MODEL_INPUTS`` order.

        Along a listing's decision path, each change in the expected leaf value is attributed to
        the split's input. ``typical_price * exp(sum(effects))`` equals the prediction before the
        price floor is applied.
        """
        if self.loss != ABSOLUTE:
            raise ValueError(
                "Only models of the absolute loss have effects that are factors."
            )
        trees = self.trees
        split_inputs = _ELEMENT_TO_INPUT_INDEX[self.trees.inputs]
        level_contributions = [
            contributions
            for contributions, _ in compute_node_contributions(
                trees.steps, self.leaf_rows
            )
        ]
        root_values = trees.steps[:, 0] - sum(
            contributions[:, 0] for contributions in level_contributions
        )

        def compute_effects(vectors: np.ndarray) -> pa.Array:
            totals = np.zeros((len(MODEL_INPUTS), vectors.shape[1]))
            for tree_idx, leaf_indices in enumerate(trees.leaves(vectors)):
                for level, contributions in enumerate(level_contributions):
                    leaf_contributions = contributions[tree_idx].repeat(
                        2 ** (len(level_contributions) - level - 1)
                    )
                    totals[split_inputs[tree_idx, level]] += gather_steps(
                        leaf_contributions, leaf_indices
                    )
            return as_lists(totals)

        typical_price = lit(math.exp(self.first_score + root_values.sum()))
        baseline_df = listings.withColumn("typical_price", typical_price)
        return self.encoder.apply(
            baseline_df, compute_effects, "effects", "array<double>"
        )

    def save(self, path: str) -> None:
        arrays = self.trees._asdict() | {"leaf_rows": self.leaf_rows}
        tree_columns = {"tree": range(self.tree_count)} | {
            name: list(array) for name, array in arrays.items()
        }
        manifest = {"first_score": self.first_score, "loss": self.loss}
        with store.publishing(self.spark, path, manifest) as folder:
            trees_df = self.spark.createDataFrame(pa.table(tree_columns))
            trees_df.coalesce(1).write.parquet(files.join(folder, "trees"))
            self.encoder.premiums.write.parquet(files.join(folder, "premiums"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder, manifest = store.open_latest_version(spark, path)
        table = (
            spark.read.parquet(files.join(folder, "trees")).toArrow().sort_by("tree")
        )
        *tree_arrays, leaf_rows = (
            np.stack(table[name].to_numpy()) for name in (*Trees._fields, "leaf_rows")
        )
        encoder = InputEncoder(spark.read.parquet(files.join(folder, "premiums")))
        return cls(encoder, Trees(*tree_arrays), leaf_rows, **manifest)

    def prices_with(
        self,
        extended_models: Mapping[str, Self],
        vector_column: str,
        model_name_column: str,
    ) -> Column:
        """Return a struct of prices from this model (``own``) and a row's named model (``chosen``).

        Each extended model must be built from this one using :meth:`with_more_trees`. A row is
        scored once on the shared trees, then only on its named model's additional trees. ``chosen``
        is null if the row names none of the extended models.
        """
        trees = self.trees
        first_score = self.first_score
        loss = self.loss
        extra_trees_by_model = {
            name: model.trees.part(self.tree_count)
            for name, model in extended_models.items()
        }

        @arrow_udf("own double, chosen double")
        def predict_prices(encoded: pa.Array, model_names: pa.Array) -> pa.Array:
            vectors = to_matrix(encoded)
            model_names = model_names.to_numpy(zero_copy_only=False)
            scores = np.tile(trees.add_to(first_score, vectors), (2, 1))
            has_extended_model = np.zeros(len(model_names), bool)
            for name, extra_trees in extra_trees_by_model.items():
                mask = model_names == name
                scores[1, mask] = extra_trees.add_to(
                    scores[0, mask], vectors.compress(mask, axis=1)
                )
                has_extended_model |= mask
            base_prices, chosen_prices = np.maximum(
                to_prices(scores, first_score, loss), PRICE_FLOOR
            )
            columns = [
                pa.array(base_prices),
                pa.array(chosen_prices, mask=~has_extended_model),
            ]
            return pa.StructArray.from_arrays(columns, ["own", "chosen"])

        return predict_prices.asNondeterministic()(vector_column, model_name_column)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prices(dataset, {"prediction": self})


def with_prices(listings: DataFrame, models: Mapping[str, BoostedModel]) -> DataFrame:
    """Add one named prediction column per model. The models must have been trained together."""
    model_params = {
        name: (model.trees, model.first_score, model.loss)
        for name, model in models.items()
    }

    def predict_prices(vectors: np.ndarray) -> pa.Array:
        columns = [
            np.maximum(
                to_prices(trees.add_to(first_score, vectors), first_score, loss),
                PRICE_FLOOR,
            )
            for trees, first_score, loss in model_params.values()
        ]
        return pa.StructArray.from_arrays(columns, list(model_params))

    schema = ", ".join(f"{quoted(name)} double" for name in models)
    priced_df = next(iter(models.values())).encoder.apply(
        listings, predict_prices, "_prices", schema
    )
    return derive(
        priced_df, **{name: f"_prices.{quoted(name)}" for name in models}
    ).drop("_prices")
