"""Tests for the median baselines and ridge regression."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from forecourt.errors import (
    DataCheckError,
    MissingColumnsError,
    MissingInputError,
    NotFittedError,
)
from forecourt.listings.cleaning import CATEGORIES, filter_valid_listings
from forecourt.plans.preparation import read_splits
from forecourt.pricing import queries
from forecourt.pricing.boosting import BoostedTrees, Booster
from forecourt.pricing.medians import GlobalMedian, SegmentMedians
from forecourt.pricing.priors import prior_prices
from forecourt.pricing.ridge import NUMERIC_INPUTS, RidgeRegression
from forecourt.sources.scratch import materialize
from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import ad, make_df, make_splits
from tests.scale import largest_partition_share

ESTIMATORS = [
    GlobalMedian(),
    SegmentMedians(),
    RidgeRegression(),
    BoostedTrees(Booster(3, 0.1, 5)),
]
parametrize_estimators = pytest.mark.parametrize(
    "estimator", ESTIMATORS, ids=lambda e: type(e).__name__
)


def fit_dense_ridge(
    data_dir: str, min_rows: int = 20, penalty: float = 10, eval_split: str = "test"
) -> tuple[dict[tuple, float], pd.DataFrame, float]:
    """Fit ridge regression by solving the normal equations on the dense design matrix.

    Return the weights, the ads in `eval_split` with predictions, and the penalized training loss.
    """
    ads_pdf = run_reference_sql("split_listings", data_dir).to_pandas()
    is_train = ads_pdf.split == "train"
    columns = {("intercept", None, None): np.ones(len(ads_pdf))}
    for name in NUMERIC_INPUTS:
        imputed = ads_pdf[name].fillna(ads_pdf[name][is_train].median())
        train_values = imputed[is_train]
        columns["numeric", name, None] = (
            imputed - train_values.mean()
        ) / train_values.std(ddof=0)
    for name in CATEGORIES:
        values = ads_pdf[name].fillna("unknown")
        counts = values[is_train].value_counts()
        columns |= {
            ("category", name, v): values == v for v in counts.index[counts >= min_rows]
        }
        if counts.min() < min_rows:
            columns["infrequent", name, None] = values.isin(
                counts.index[counts < min_rows]
            )

    design_matrix = np.column_stack(list(columns.values()))
    x_train = design_matrix[is_train]
    penalties = np.diag([0] + [penalty] * (len(columns) - 1))
    weights = np.linalg.solve(
        x_train.T @ x_train + penalties, x_train.T @ np.log1p(ads_pdf.price[is_train])
    )
    ads_pdf["prediction"] = np.maximum(np.expm1(design_matrix @ weights), 500)
    loss = ((np.log1p(ads_pdf.price) - design_matrix @ weights)[is_train] ** 2).sum()
    loss += weights @ penalties @ weights
    return dict(zip(columns, weights)), ads_pdf[ads_pdf.split == eval_split], loss


@parametrize_estimators
def test_estimators_reject_transform_before_fit_and_invalid_training_data(
    spark, estimator
):
    empty_df = filter_valid_listings(make_df(spark, []))
    with pytest.raises(NotFittedError):
        estimator.transform(empty_df)
    with pytest.raises(DataCheckError, match="empty"):
        estimator.fit(empty_df)
    with pytest.raises(MissingColumnsError, match="price"):
        estimator.fit(empty_df.drop("price"))


@parametrize_estimators
def test_save_and_load_preserve_predictions_for_seen_and_unseen_ads(
    spark, tmp_path, estimator
):
    train_ads = [
        ad(n, price=4_000.0 + 300 * n, odometer=90_000.0 - 900 * n) for n in range(60)
    ]
    unseen_ad = ad(
        99, manufacturer="nobody", model="", state=None, lat=1.0, odometer=500_000.0
    )
    model = estimator.fit(filter_valid_listings(make_df(spark, train_ads)))
    with pytest.raises(MissingInputError):
        type(model).load(spark, str(tmp_path / "model"))
    model.save(str(tmp_path / "model"))

    ads_df = filter_valid_listings(make_df(spark, [*train_ads, unseen_ad]))
    predictions = model.transform(ads_df).toArrow()
    assert_same_rows(
        type(model).load(spark, str(tmp_path / "model")).transform(ads_df), predictions
    )
    assert all(500 <= price < 30_000 for price in predictions["prediction"].to_pylist())

    raw_df = make_df(
        spark, [ad(1), ad(1, manufacturer=" ACME", model="Comet\t", price=None)]
    )
    assert len({row.prediction for row in model.transform(raw_df).collect()}) == 1


@pytest.mark.parametrize(
    "build",
    [
        lambda: SegmentMedians(min_detailed_rows=0),
        lambda: SegmentMedians(min_manufacturer_age_rows=0),
        lambda: RidgeRegression(penalty=0),
        lambda: RidgeRegression(min_category_rows=0),
    ],
)
def test_hyperparameters_must_be_positive(build):
    with pytest.raises(ValueError, match="must be"):
        build()


def test_segment_medians_fall_back_level_by_level(spark):
    train_ads = [
        *(ad(n, price=1_000.0 + n) for n in range(5)),
        *(ad(n, price=2_000.0, model=f"rare {n}") for n in range(15)),
        *(ad(n, price=3_000.0, year=2000.0 + n % 2 * 5) for n in range(30)),
        *(ad(n, price=4_000.0, manufacturer="bolt") for n in range(60)),
    ]
    test_ads = [
        ad(1),
        ad(2, model="rare 1"),
        ad(3, year=2020.0),
        ad(4, manufacturer="nobody"),
    ]
    model = SegmentMedians().fit(filter_valid_listings(make_df(spark, train_ads)))
    predictions_df = model.transform(filter_valid_listings(make_df(spark, test_ads)))
    assert sorted(
        predictions_df.select("id", "prediction", "segment_level").collect()
    ) == [
        (1, 1_002.0, "detailed"),
        (2, 2_000.0, "manufacturer_age"),
        (3, 3_000.0, "manufacturer"),
        (4, 4_000.0, "global"),
    ]


def test_ridge_weights_match_dense_solution(spark, data_dir):
    actual = {
        row[:3]: row.weight
        for row in queries.ridge_coefficients(spark, data_dir).collect()
    }
    assert actual == pytest.approx(fit_dense_ridge(data_dir)[0], abs=1e-8)


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_hot_category_unseen_in_training_does_not_skew_partitions(spark):
    unseen_ads = [ad(n, 9, manufacturer="new", region="new") for n in range(10, 4_010)]
    encoded_df = prior_prices(make_splits(spark, train=[ad(1), ad(2)], test=unseen_ads))
    assert largest_partition_share(encoded_df) < 2 / 8
