"""Tests for mixing data sources to target weights."""

import random
from collections import Counter

import pytest

from forecourt.llm import queries
from forecourt.llm.mixing import MixConfig, apportion_blocks, mix_documents, plan_mix
from forecourt.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: Counter) -> dict[str | None, float]:
    """Compute targets by capping each source at twice its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped: dict[str | None, float] = {}
    while True:
        rate = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Zed", "a", "a", "￿", "😀", "", None]
    regular_rows = [
        (n, random_text(n, rng.randint(1, 80)), rng.choice(sources)) for n in range(400)
    ]
    edge_case_rows = [(1_000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *regular_rows,
        *edge_case_rows,
        (2_000, None, "silent"),
        (None, random_text(1, 2_000), "hot"),
    ]


def test_block_apportionment_matches_highest_quotient_method(spark):
    targets = {"a": 5_300.0, "b": 2_400.0, "c": 2_400.0, "d": 0.0, "e": 7.0, "f": 493.0}
    targets_df = create_local_dataframe(
        spark, "origin string, target double", targets.items()
    )
    actual = apportion_blocks(
        targets_df, MixConfig([1], block_words=10, shards=7)
    ).collect()

    allocated, expected = Counter(), {}
    for shard in range(7):
        while allocated.total() < 1_060 * (shard + 1) // 7:
            allocated[
                max(
                    targets,
                    key=lambda source: targets[source] / (2 * allocated[source] + 1),
                )
            ] += 1
        expected |= {(source, shard): allocated[source] for source in targets}
    assert {(row.origin, row.shard): row.blocks for row in actual} == expected


@pytest.mark.usefixtures("as_if_large")
def test_each_source_is_within_one_block_of_target(spark, rows):
    rows_with_duplicates = [*rows, *rows[:5]]
    plan_df = plan_mix(
        with_clashing_columns(
            create_local_dataframe(spark, SCHEMA, rows_with_duplicates)
        ),
        queries.MIX_CONFIG,
    )
    actual = plan_df.collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in rows_with_duplicates
    )

    sizes, sampled_words = Counter(), Counter()
    for row in actual:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target)
            <= queries.MIX_CONFIG.block_words
        )
        assert (
            row.size * (sampled_words[row.source] >= row.source_size)
            <= row.taken
            <= 2 * row.size
        )
    assert "Python" not in get_physical_plan(plan_df)


def test_mix_matches_plan_regardless_of_partitioning(spark, rows):
    docs_df = with_clashing_columns(create_local_dataframe(spark, SCHEMA, rows))
    expected = Counter(
        (row.doc_id, shard)
        for row in plan_mix(docs_df.repartition(5), queries.MIX_CONFIG).collect()
        for epoch, shard in enumerate(row.shards)
        if 2 * (row.taken - epoch * row.size) >= row.size
    )
    mixed_df = mix_documents(docs_df, queries.MIX_CONFIG)
    assert mixed_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.shard) for row in mixed_df.collect()) == expected
    assert {shard for _, shard in expected} == set(range(16))
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)


def test_named_weights_and_seed_determine_sampled_documents(spark, rows):
    docs_df = create_local_dataframe(spark, SCHEMA, rows)
    first_sample, second_sample = (
        plan_mix(docs_df, MixConfig({"a": 1, None: 1}, volume=0.05, seed=seed))
        .filter("taken > 0")
        .collect()
        for seed in (1, 2)
    )
    assert {row.source for row in first_sample} == {"a", None}
    assert {row.doc_id for row in first_sample} != {row.doc_id for row in second_sample}


@pytest.mark.parametrize(
    "wrong", [{"weights": []}, {"weights": [-1]}, {"weights": [1], "shards": 0}]
)
def test_rejects_invalid_mix_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)
