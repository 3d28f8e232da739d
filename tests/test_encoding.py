"""Feature encoding for tree models: target encoding, category lookups, and binning."""

import timeit
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from forecourt.listings.features import NUMERIC_INPUTS, normalise_source_columns
from forecourt.operators import lookups
from forecourt.operators.frames import project
from forecourt.pricing.boosting import encoding, shards
from forecourt.pricing.boosting.encoding import (
    FOLDS,
    InputEncoder,
    fit_premiums,
    assign_fold,
)
from forecourt.sources.scratch import materialize
from tests.made_up import ad, make_df

TYPICAL_BY_AGE_GROUP = dict.fromkeys(range(encoding.MAX_AGE_GROUP + 1), 9.0)
# These spelling variants are synthetic.
SPELLING_VARIANTS = {
    "manufacturer": ["Ford", " ford\u00a0", "", None, "Škoda"],
    "model": ["F-150 XLT", "f150", "\tf-150 xlt", "", None, "3 Series", "unknown"],
    "paint_color": ["Red", "red ", " "],
    "fuel": ["GAS", "gas", None, "Unknown"],
}


@pytest.fixture(scope="module")
def ads(spark):
    def get_spellings(index: int) -> dict:
        return {
            name: values[index % len(values)]
            for name, values in SPELLING_VARIANTS.items()
        }

    rows = [
        ad(n, price=5_000.0 + 40 * n, odometer=900.0 * n, **get_spellings(n))
        for n in range(200)
    ]
    return materialize(make_df(spark, rows))


def compute_keys_by_id(ads):
    keys_df = project(
        normalise_source_columns(ads),
        "id",
        "price",
        fold=assign_fold(1),
        **encoding._CATEGORIES,
    )
    return keys_df.toArrow().to_pandas().set_index("id")


def test_premiums_merge_spelling_variants_and_run_regexes_after_aggregation(ads):
    premiums_df = fit_premiums(ads, TYPICAL_BY_AGE_GROUP, 1)
    keys_pdf = compute_keys_by_id(ads)
    expected = {}
    for name in encoding._CATEGORIES:
        for key, group in keys_pdf.groupby(name):
            residuals = [
                np.log(group.price[group.fold != fold]) - 9 for fold in range(FOLDS + 1)
            ]
            counts = [len(r) * FOLDS // (FOLDS - 1) for r in residuals[:-1]] + [
                len(group)
            ]
            expected[name, key] = [
                r.sum() / (len(r) + encoding.PRIOR_ROWS) for r in residuals
            ] + counts

    actual = premiums_df.collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for section, key, stats in actual:
        assert stats == pytest.approx(expected[section, key], abs=1e-5)
    plan = premiums_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.rindex("regexp_") :]


@pytest.mark.parametrize(
    ("room", "is_joined"), [(lookups.BROADCAST_BYTES, False), (6_000, True)]
)
def test_only_categories_too_large_to_broadcast_are_joined(
    ads, monkeypatch, room, is_joined
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", room)
    premiums_df = materialize(
        fit_premiums(ads.where("id % 5 != 4"), TYPICAL_BY_AGE_GROUP, 1)
    )
    stats_by_key = {
        (section, key): value for section, key, value in premiums_df.collect()
    }
    encoded_df = InputEncoder(premiums_df).encode(ads, assign_fold(1))
    keys_pdf = compute_keys_by_id(ads)

    actual = encoded_df.select("id", "_vector").collect()
    assert sorted(row.id for row in actual) == sorted(keys_pdf.index)
    for ad_id, vector in actual:
        row, default_stats = keys_pdf.loc[ad_id], [0] * 2 * (FOLDS + 1)
        row_stats = {
            name: stats_by_key.get((name, row[name]), default_stats)
            for name in encoding._CATEGORIES
        }
        expected = [stats[row.fold] for stats in row_stats.values()]
        expected += [
            row_stats[name][FOLDS + 1 + row.fold]
            for name in encoding._COUNT_ENCODED_CATEGORIES
        ]
        assert vector[len(NUMERIC_INPUTS) :] == expected
    assert (
        "Join" in encoded_df._jdf.queryExecution().optimizedPlan().toString()
    ) == is_joined


def test_batch_lookup_time_is_independent_of_cardinality():
    def time_lookup(cardinality: int) -> float:
        stats = np.arange(cardinality, dtype=np.float32).repeat(2 * (FOLDS + 1))
        entries = {
            "section": ["model"] * cardinality,
            "key": list(map(str, range(cardinality))),
            "value": pa.FixedSizeListArray.from_arrays(stats, 2 * (FOLDS + 1)),
        }
        fake_broadcast = SimpleNamespace(
            value={"model": encoding._build_category_lookup(pa.table(entries), "model")}
        )
        vectorize = encoding._make_vectorizer({0: ("model", 0)}, fake_broadcast)
        batch = pa.array([0, 3, FOLDS, 1]), pa.array(["7", "unseen", "2", "7"])
        assert vectorize(*batch).tolist() == [[7, 0, 2, 7]]
        return min(timeit.repeat(lambda: vectorize(*batch), number=1, repeat=30))

    assert time_lookup(200_000) < 10 * time_lookup(10)


@pytest.mark.parametrize("spread", [0, 0.2, 1e4])
def test_bin_assignment_matches_searchsorted(spread):
    train = (
        np.random.default_rng(0).normal(0, spread, 5_000).round(1).astype(np.float32)
    )
    edges = shards._compute_bin_edges(
        np.bincount(
            shards._to_radix_buckets(train), minlength=shards._NUM_RADIX_BUCKETS
        )
    )
    near_edges = [
        np.nextafter(edges, np.float32(direction)) for direction in (-np.inf, np.inf)
    ]
    special_values = np.float32(
        [-np.inf, np.inf, 0.0, -0.0, 1e-45, -1e-45, 3e38, -3e38]
    )
    values = np.concatenate([train, edges, *near_edges, special_values])
    np.testing.assert_equal(
        shards._assign_bins(edges, values), edges.searchsorted(values)
    )
