"""Ridge regression of log price on standardised numeric and one-hot categorical features."""

from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from forecourt.errors import DataCheckError
from forecourt.functions.numbers import finite_or_null
from forecourt.functions.sql import first_matching_label, literal
from forecourt.functions.text import null_to_unknown
from forecourt.listings.cleaning import CATEGORIES
from forecourt.listings.features import (
    MILEAGE_PER_YEAR,
    MODEL_SOURCE_COLUMNS,
    TARGET,
    VEHICLE_AGE,
    normalise_source_columns,
)
from forecourt.listings.splits import Splits, count_categories
from forecourt.operators.frames import (
    aggregate,
    derive,
    create_local_dataframe,
    melt,
    project,
    require_columns,
)
from forecourt.operators.lookups import SectionedTable, lookup
from forecourt.operators.ranks import running_totals
from forecourt.operators.statistics import median, summarise
from forecourt.pricing.base import PRICE_FLOOR, PriceEstimator, PriceModel
from forecourt.pricing.least_squares import solve_ridge
from forecourt.session import run_concurrently
from forecourt.sources import files, store
from forecourt.sources.scratch import materialize

NUMERIC_INPUTS = {
    "year": "year",
    "vehicle_age": VEHICLE_AGE,
    "odometer": "odometer",
    "mileage_per_year": MILEAGE_PER_YEAR,
    "lat": finite_or_null("lat"),
    "long": finite_or_null("long"),
}
CATEGORICAL_INPUTS = {name: null_to_unknown(name) for name in CATEGORIES}
PENALTY = 10.0
MIN_CATEGORY_ROWS = 20


class NumericTerm(NamedTuple):
    """The imputation value, scaling parameters and weight of one numeric feature."""

    feature: str
    fill_value: float | None
    mean: float | None
    scale: float | None
    weight: float = 0.0

    def standardised(self) -> str:
        """Return SQL for the z-score from training statistics; 0 if training had only nulls."""
        imputed = (
            f"coalesce({NUMERIC_INPUTS[self.feature]}, {literal(self.fill_value)})"
        )
        return (
            f"coalesce(({imputed} - {literal(self.mean)}) / {literal(self.scale)}, 0D)"
        )


def numeric_scaling(train: DataFrame) -> DataFrame:
    """Return each numeric input's median, and its mean and scale after median imputation."""
    values = melt(train, NUMERIC_INPUTS)
    medians = summarise(values, ["feature"], fill_value=median("value"))
    moments = aggregate(
        values,
        ["feature"],
        missing_rows="count_if(value IS NULL)",
        missing="count_if(value IS NULL) / count(*)",
        given_mean="avg(value)",
        given_variance="var_pop(value)",
        is_constant="min(value) = max(value)",
    )
    # The imputed column mixes observed values with a constant, so variance needs no second pass.
    variance = (
        "(1 - missing) * (given_variance + missing * pow(fill_value - given_mean, 2))"
    )
    return project(
        moments.join(broadcast(medians), "feature", "left"),
        "feature",
        "missing_rows",
        "fill_value",
        mean="given_mean + missing * (fill_value - given_mean)",
        scale=f"if(is_constant, 1D, sqrt({variance}))",
    )


def category_levels(splits: Splits, min_rows: int = MIN_CATEGORY_ROWS) -> DataFrame:
    """Label each category value's encoding: own indicator, shared, or unseen in training."""
    encodings = {"own": f"train_rows >= {min_rows}", "infrequent": "train_rows > 0"}
    counts = count_categories(splits, CATEGORICAL_INPUTS)
    return derive(counts, encoding=first_matching_label(encodings, "unseen"))


class RidgeRegression(PriceEstimator):
    """Minimises the squared error on ln(1 + price) plus ``penalty`` times the squared weights."""

    def __init__(
        self, penalty: float = PENALTY, min_category_rows: int = MIN_CATEGORY_ROWS
    ) -> None:
        super().__init__()
        _validate_hyperparameters([min_category_rows], [penalty])
        self.penalty = penalty
        self.min_category_rows = min_category_rows

    def _fit(self, dataset: DataFrame) -> "RidgeModel":
        return fit_grid(dataset, [self.min_category_rows], [self.penalty])[0].model


class RidgeFit(NamedTuple):
    """A fitted model with its hyperparameters, indicator count and penalised squared error."""

    min_category_rows: int
    penalty: float
    indicator_count: int
    loss: float
    model: "RidgeModel"


def fit_grid(
    train: DataFrame, min_frequencies: Sequence[int], penalties: Sequence[float]
) -> list[RidgeFit]:
    """Fit a model for each combination of minimum category frequency and penalty.

    The ads are normalised and scaled once, and fits with the same frequency share all scans.
    """
    _validate_hyperparameters(min_frequencies, penalties)
    require_columns(train, ("price", *MODEL_SOURCE_COLUMNS), "the training data")
    spark, ads = train.sparkSession, project(train, "price", *MODEL_SOURCE_COLUMNS)
    ads = materialize(normalise_source_columns(ads))
    scaling, *levels = run_concurrently(
        spark,
        lambda: numeric_scaling(ads).drop("missing_rows").collect(),
        *(
            partial(_index_category_levels, ads, min_rows)
            for min_rows in min_frequencies
        ),
    )
    if not scaling:
        raise DataCheckError("Ridge regression cannot be fitted on an empty table.")
    terms = sorted(NumericTerm(*row) for row in scaling)
    fit_tasks = (
        partial(_fit_per_penalty, ads, terms, penalties, *pair)
        for pair in zip(min_frequencies, levels)
    )
    return list(chain.from_iterable(run_concurrently(spark, *fit_tasks)))


class RidgeModel(PriceModel):
    """A fitted ridge model. Scoring looks up and sums weights without building feature vectors."""

    def __init__(
        self,
        intercept: float,
        terms: list[NumericTerm],
        levels: DataFrame,
        train_rows: int,
    ) -> None:
        super().__init__()
        self.intercept = intercept
        self.terms = terms
        self.levels = levels
        self.train_rows = train_rows

    def coefficients(self) -> DataFrame:
        """Return one row per weight, on the ln(1 + price) scale, with its training row count."""
        numeric = create_local_dataframe(
            self.levels.sparkSession,
            "term_kind string, feature string, value string, train_rows bigint, weight double",
            [
                ("intercept", None, None, self.train_rows, self.intercept),
                *(
                    ("numeric", t.feature, None, self.train_rows, t.weight)
                    for t in self.terms
                ),
            ],
        )
        indicators = derive(
            self.levels,
            term_kind="if(is_own, 'category', 'infrequent')",
            value="if(is_own, value, NULL)",
        )
        return numeric.union(
            aggregate(
                indicators,
                ["term_kind", "feature", "value"],
                train_rows="sum(train_rows)",
                weight="max(weight)",
            )
        )

    def save(self, path: str) -> None:
        manifest = {
            "intercept": self.intercept,
            "terms": self.terms,
            "train_rows": self.train_rows,
        }
        with store.publishing(self.levels.sparkSession, path, manifest) as version_dir:
            self.levels.write.parquet(files.join(version_dir, "levels"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        version_dir, manifest = store.open_latest_version(spark, path)
        terms = [NumericTerm(*term) for term in manifest["terms"]]
        levels = spark.read.parquet(files.join(version_dir, "levels"))
        return cls(manifest["intercept"], terms, levels, manifest["train_rows"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, MODEL_SOURCE_COLUMNS, "the listings")
        ads = normalise_source_columns(dataset)
        with_weights = _build_level_lookup(self.levels, "weight").attach(
            ads, CATEGORICAL_INPUTS, "_weight_"
        )
        weight_columns = [f"_weight_{feature}" for feature in CATEGORICAL_INPUTS]
        addends = [
            literal(self.intercept),
            *(f"{literal(term.weight)} * {term.standardised()}" for term in self.terms),
            *(f"coalesce({column}, 0D)" for column in weight_columns),
        ]
        prediction = f"greatest(expm1({' + '.join(addends)}), {literal(PRICE_FLOOR)})"
        return derive(with_weights, prediction=prediction).drop(*weight_columns)


def _validate_hyperparameters(
    min_frequencies: Sequence[int], penalties: Sequence[float]
) -> None:
    if min(min_frequencies, default=0) <= 0 or min(penalties, default=0) <= 0:
        raise ValueError(
            "The penalty and the minimum category frequency must be positive."
        )


def _index_category_levels(ads: DataFrame, min_rows: int) -> DataFrame:
    """Index each feature's frequent values from 0; infrequent values share the next ``slot``."""
    counts = aggregate(
        melt(ads, CATEGORICAL_INPUTS),
        ["feature", "value"],
        train_rows="count(*)",
        own=f"int(count(*) >= {min_rows})",
    )
    bucket = "pmod(xxhash64(value), 1024)"
    cumulative = running_totals(
        counts, ["feature"], f"{bucket}, value", bucket, ["own"]
    )
    slot_exprs = {"is_own": "own = 1", "slot": "if(own = 1, own_before, own_total)"}
    return materialize(
        project(cumulative, "feature", "value", "train_rows", **slot_exprs)
    )


def _fit_per_penalty(
    ads: DataFrame,
    terms: Sequence[NumericTerm],
    penalties: Sequence[float],
    min_rows: int,
    levels: DataFrame,
) -> list[RidgeFit]:
    numeric_exprs = {term.feature: term.standardised() for term in terms}
    sizes_df = aggregate(
        levels, ["feature"], width="max(slot) + 1", ads="sum(train_rows)"
    )
    feature_sizes = sorted(sizes_df.collect())
    design_matrix = project(
        _build_level_lookup(levels, "slot").attach(ads, CATEGORICAL_INPUTS, "_slot_"),
        label=f"log1p({TARGET})",
        **numeric_exprs,
        **{name: f"_slot_{name}" for name in CATEGORICAL_INPUTS},
    )
    widths = {row.feature: row.width for row in feature_sizes}
    fits = []
    solutions = solve_ridge(design_matrix, list(numeric_exprs), widths, penalties)
    for penalty, weights in zip(penalties, solutions):
        # Only a feature's shared slot can be a skewed join key; the lookup handles it separately.
        level_weights = lookup(
            levels, weights.indicators, ["feature", "slot"], ["weight"]
        )
        model = RidgeModel(
            intercept=weights.intercept,
            terms=[
                term._replace(weight=weight)
                for term, weight in zip(terms, weights.numbers)
            ],
            levels=materialize(level_weights.drop("slot")),
            train_rows=feature_sizes[0].ads,
        )
        fits.append(
            RidgeFit(min_rows, penalty, sum(widths.values()), weights.loss, model)
        )
    return fits


def _build_level_lookup(levels: DataFrame, column: str) -> SectionedTable:
    return SectionedTable(project(levels, section="feature", key="value", value=column))
