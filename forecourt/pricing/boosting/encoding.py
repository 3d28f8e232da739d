"""Encode the 21 model inputs as numeric features for the trees.

Categories are target-encoded as a price premium: the log-price difference between their training
listings and listings of the same vehicle age. Training rows use out-of-fold premiums to prevent
target leakage.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from forecourt.functions.sql import array, literals, quoted
from forecourt.functions.text import empty_to_unknown, keep_alphanumeric, normalise
from forecourt.listings.cleaning import CATEGORIES
from forecourt.listings.features import (
    CATEGORICAL_INPUTS,
    MODEL_SOURCE_COLUMNS,
    NUMERIC_INPUTS,
    normalise_source_columns,
)
from forecourt.operators.frames import aggregate, derive, melt, project, require_columns
from forecourt.operators.lookups import SectionedTable
from forecourt.pricing.boosting.trees import as_lists

FOLDS = 10
# Smoothing: shrink each premium toward zero as if this many extra rows had a premium of zero.
PRIOR_ROWS = 4
# Clip each listing's premium, since some prices are really down payments or typos.
MAX_LOG_PREMIUM = 1.2
MAX_AGE_GROUP = 40
# Fixed-point scale for log prices. Integer sums do not depend on row order.
LOG_UNITS = 1_000_000

AGE_GROUP = f"int(least({NUMERIC_INPUTS['vehicle_age']}, {MAX_AGE_GROUP}))"

# Captures the nameplate (e.g. "3 series", "f-150"), whose spelling varies, and the trim after it.
_NAMEPLATE_AND_TRIM = r"(?sU)\A\W*(\d*\W*\p{L}*(?:\W*\d{2,})?)\W*(.*)"


def _manufacturer_scoped_key(text_expr: str) -> str:
    return f"concat({CATEGORICAL_INPUTS['manufacturer']}, '__', {keep_alphanumeric(text_expr)})"


def _extract_model_part(group: int) -> str:
    return f"regexp_extract({CATEGORICAL_INPUTS['model']}, r'{_NAMEPLATE_AND_TRIM}', {group})"


# Derived categories that pool the long tail of model names, as (source input, key expression).
_POOLED_CATEGORIES = {
    "spelling": (
        "manufacturer_model",
        _manufacturer_scoped_key(CATEGORICAL_INPUTS["model"]),
    ),
    "nameplate": (
        "manufacturer_model",
        _manufacturer_scoped_key(_extract_model_part(1)),
    ),
    "trim": ("model", _extract_model_part(2)),
}
_CATEGORIES = CATEGORICAL_INPUTS | {
    name: key for name, (_, key) in _POOLED_CATEGORIES.items()
}
# Categories that depend only on the manufacturer and model names.
_NAME_COLUMNS = ("manufacturer", "model")
_NAME_CATEGORIES = {
    name: _CATEGORIES[name]
    for name in (*_NAME_COLUMNS, "manufacturer_model", *_POOLED_CATEGORIES)
}
# Categories that are count-encoded as well as target-encoded.
_COUNT_ENCODED_CATEGORIES = ("manufacturer_model", "nameplate")

# The source model input for each element of the feature vector.
VECTOR_SOURCES = tuple(
    _POOLED_CATEGORIES[name][0] if name in _POOLED_CATEGORIES else name
    for name in (*NUMERIC_INPUTS, *_CATEGORIES, *_COUNT_ENCODED_CATEGORIES)
)


def assign_fold(seed: int) -> str:
    """Return SQL for a row's fold, hashing vehicle attributes so reposts tend to share a fold."""
    return f"int(pmod(xxhash64({seed}, year, odometer, paint_color), {FOLDS}))"


def fit_premiums(
    train_df: DataFrame, mean_log_price_by_age: Mapping[int, float], seed: int
) -> DataFrame:
    """Compute an array of premiums followed by listing counts for each category value.

    Both statistics have one out-of-fold entry per fold, then a final entry computed on all rows.

    Args:
        mean_log_price_by_age: The mean log price of each ``AGE_GROUP`` in the training data.
    """
    age_means = literals(
        mean_log_price_by_age.get(age, 0.0) for age in range(MAX_AGE_GROUP + 1)
    )
    premium = f"ln(price) - array({age_means})[{AGE_GROUP}]"
    clipped_premium = (
        f"greatest(least({premium}, {MAX_LOG_PREMIUM}D), -{MAX_LOG_PREMIUM}D)"
    )
    raw_categories = {f"_typed_{name}": f"string({name})" for name in CATEGORIES}
    row_premiums_df = project(
        normalise_source_columns(derive(train_df, **raw_categories)),
        fold=assign_fold(seed),
        premium=f"bigint({clipped_premium} * {LOG_UNITS})",
        posting_day_of_week=_CATEGORIES["posting_day_of_week"],
        **dict(zip(CATEGORIES, raw_categories)),
    )

    def sum_out_of_fold(column: str) -> str:
        return array(
            f"sum(if(fold = {fold}, 0, {column}))" for fold in range(FOLDS + 1)
        )

    category_stats_df = aggregate(
        _sum_by_fold(row_premiums_df),
        ["feature", "value"],
        ads=sum_out_of_fold("ads"),
        premium=sum_out_of_fold("premium"),
    )
    # Out-of-fold counts cover nine tenths of the rows, so rescale them to match full-data counts.
    scaled_count = f"if(fold < {FOLDS}, n * {FOLDS} div {FOLDS - 1}, n)"
    smoothed_premiums = (
        f"zip_with(premium, ads, (p, n) -> float(p / {LOG_UNITS} / (n + {PRIOR_ROWS})))"
    )
    encodings = f"concat({smoothed_premiums}, transform(ads, (n, fold) -> float({scaled_count})))"
    return project(category_stats_df, section="feature", key="value", value=encodings)


def _sum_by_fold(row_premiums_df: DataFrame) -> DataFrame:
    """Count ``ads`` and sum ``premium`` by category value and fold, with one row per raw spelling.

    Aggregating on raw values first means text is normalised and parsed only once per group.
    """
    agg_exprs = {"ads": "count(*)", "premium": "sum(premium)"}
    other_categories_df = melt(
        row_premiums_df,
        {n: n for n in _CATEGORIES if n not in _NAME_CATEGORIES},
        "fold",
        "premium",
    )
    by_value_df = aggregate(
        other_categories_df, ["feature", "value", "fold"], **agg_exprs
    )
    by_name_df = normalise_source_columns(
        aggregate(row_premiums_df, [*_NAME_COLUMNS, "fold"], **agg_exprs)
    )
    return derive(by_value_df, value=empty_to_unknown(normalise("value"))).unionByName(
        melt(by_name_df, _NAME_CATEGORIES, "fold", *agg_exprs)
    )


class InputEncoder:
    """Encodes listings using the lookup table from :func:`fit_premiums`.

    Categories small enough to broadcast are looked up in a single vectorised UDF, which is much
    cheaper than one join each. High-cardinality categories fall back to joins.
    """

    def __init__(self, premiums: DataFrame) -> None:
        self.premiums = premiums
        self._table = SectionedTable(premiums)
        large_sections = self._table.large_sections
        small_entries = self._table.small_entries.toArrow()
        self._joined = {
            name: key for name, key in _CATEGORIES.items() if name in large_sections
        }
        self._levels = premiums.sparkSession.sparkContext.broadcast(
            {
                name: _build_category_lookup(small_entries, name)
                for name in _CATEGORIES
                if name not in large_sections
            }
        )

    def encode(self, listings: DataFrame, fold_expr: str = str(FOLDS)) -> DataFrame:
        """Add the float array ``_vector``, excluding each row's fold (``fold_expr``) from premiums.

        Null numeric inputs become negative infinity. Unseen categories get a zero premium and count.
        """
        return self.apply(listings, as_lists, "_vector", "array<float>", fold_expr)

    def apply(
        self,
        listings: DataFrame,
        batch_fn: Callable[[np.ndarray], pa.Array],
        output_column: str,
        output_type: str,
        fold_expr: str = str(FOLDS),
    ) -> DataFrame:
        """Add a column by applying ``batch_fn`` to feature matrices of shape (features, listings).

        The function runs inside the encoding UDF, so the vectors are never materialised as rows.
        """
        require_columns(listings, MODEL_SOURCE_COLUMNS, "the listings")
        numeric_exprs = {
            f"_{name}": f"coalesce(float({expr}), float('-inf'))"
            for name, expr in NUMERIC_INPUTS.items()
        }
        inputs_df = derive(
            normalise_source_columns(listings), _fold=fold_expr, **numeric_exprs
        )
        joined_df = self._table.attach(inputs_df, self._joined, "_level_")
        feature_exprs = list(numeric_exprs)
        lookup_specs = {}
        for offset, names in ((0, _CATEGORIES), (FOLDS + 1, _COUNT_ENCODED_CATEGORIES)):
            for name in names:
                if name in self._joined:
                    feature_exprs.append(
                        f"coalesce(get(_level_{name}, {offset} + _fold), 0F)"
                    )
                else:
                    lookup_specs[len(feature_exprs)] = name, offset
                    feature_exprs.append(_CATEGORIES[name])
        vectorize = _make_vectorizer(lookup_specs, self._levels)

        @arrow_udf(output_type)
        def encode_and_apply(*columns: pa.Array) -> pa.Array:
            return batch_fn(vectorize(*columns))

        # Mark as nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
        result = encode_and_apply.asNondeterministic()(
            "_fold", *map(F.expr, feature_exprs)
        )
        selected_columns = dict.fromkeys([*listings.columns, output_column])
        return project(
            joined_df.withColumn(output_column, result), *map(quoted, selected_columns)
        )


def _build_category_lookup(
    entries: pa.Table, section: str
) -> tuple[pd.Index, np.ndarray]:
    """Return a category's values and their encoding rows, plus a final zero row for unseen values."""
    section_entries = entries.filter(pc.equal(entries["section"], section))
    encodings = (
        section_entries["value"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 * (FOLDS + 1))
    )
    # A pandas Index reuses its hash table across batches, whereas Arrow would rebuild it each time.
    return pd.Index(section_entries["key"].to_numpy(), object), np.pad(
        encodings, ((0, 1), (0, 0))
    )


def _make_vectorizer(
    lookup_specs: Mapping[int, tuple[str, int]], lookups: Broadcast
) -> Callable[..., np.ndarray]:
    """Return a function that builds an encoded feature matrix from fold ids and input columns.

    Args:
        lookup_specs: Maps each categorical feature's index to its category name and the offset of
            its fold 0 encoding.
    """

    def vectorize(folds: pa.Array, *columns: pa.Array) -> np.ndarray:
        matrix = np.empty((len(columns), len(folds)), np.float32)
        row_indices = {}
        for feature_idx, values in enumerate(columns):
            if feature_idx not in lookup_specs:
                matrix[feature_idx] = values.to_numpy()
                continue
            name, offset = lookup_specs[feature_idx]
            known_values, encodings = lookups.value[name]
            if name not in row_indices:
                dict_array = values.dictionary_encode()
                distinct_values = pd.Index(
                    dict_array.dictionary.to_numpy(zero_copy_only=False), object
                )
                row_indices[name] = known_values.get_indexer(distinct_values)[
                    dict_array.indices.to_numpy()
                ]
            matrix[feature_idx] = encodings[
                row_indices[name], offset + folds.to_numpy()
            ]
        return matrix

    return vectorize
