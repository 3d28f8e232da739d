"""Tests for BagMinHash, near-duplicate grouping and document deduplication."""

from collections import Counter

import numpy as np
import pytest

from forecourt.llm import similar_texts, union_find
from forecourt.llm.bag_minhash import WeightedBags, bag_minhash
from forecourt.llm.near_duplicates import (
    FIVE_WORD_SIMILARITY,
    drop_near_duplicates,
    group_near_duplicates,
    shingle_similarity,
)
from forecourt.operators.frames import project
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    first_connected,
    jaccard,
    random_text,
    make_documents_df,
    with_clashing_columns,
)


def shingles(text: str) -> Counter:
    words = text.lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def expected_groups(texts: list[str]) -> list[int]:
    return first_connected(
        list(map(shingles, texts)), lambda a, b: jaccard(a, b) >= 0.8
    )


def actual_groups(spark, texts: list[str]) -> list[int]:
    rows = sorted(
        group_near_duplicates(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.kept for row in rows] == [row.doc_id == row.group_id for row in rows]
    return [row.group_id for row in rows]


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5}, {1: 7}),
        ({1: 1_000_000, 2: 3}, {1: 700_001, 2: 90_000}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(100, 400), 1)),
        ({n: n % 7 + 1 for n in range(50)}, {n: n % 11 + 1 for n in range(10, 60)}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(a, b):
    trials, signature_size = 200, 128
    element_ids = np.random.default_rng(1).integers(0, 2**64, (trials, 400), np.uint64)
    entries = [
        (element_ids[trial, element], weight, 2 * trial + side)
        for trial in range(trials)
        for side, bag in enumerate((a, b))
        for element, weight in bag.items()
    ]
    signatures = bag_minhash(
        WeightedBags(*map(np.array, zip(*entries))), signature_size
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)

    exact_jaccard = jaccard(Counter(a), Counter(b))
    expected_std = (exact_jaccard * (1 - exact_jaccard) / signature_size) ** 0.5
    assert estimates.mean() == pytest.approx(
        exact_jaccard, abs=4 * expected_std / trials**0.5
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)


def test_signatures_are_independent_of_batching():
    texts = [random_text(1, 3), "ha " * 500, random_text(2, 2_000), ""]
    batch_signatures = FIVE_WORD_SIMILARITY.signatures(texts, 64)
    assert (
        batch_signatures
        == np.vstack([FIVE_WORD_SIMILARITY.signatures([t], 64) for t in texts])
    ).all()


def test_groups_match_brute_force(spark):
    base = random_text(1, 104)
    long_text = random_text(2, 60_000)
    chain = [
        " ".join(random_text(3, 400).split()[i : i + 200]) for i in range(0, 200, 15)
    ]
    texts = [
        *(base, base, base.upper(), base.replace(" ", " \n")),
        # Pairs at and just below the threshold: they share 80 and 79 of 100 shingles.
        *(
            random_text(4, 104),
            random_text(4, 84),
            random_text(5, 104),
            random_text(5, 83),
        ),
        # All three have the same shingle set; as multisets only the first two are similar.
        *("spam " * 104, "spam " * 94, "spam " * 30),
        *(
            long_text,
            replace_random_words(long_text, 1, 500),
            random_text(2, 30_000) + random_text(6, 30_000),
        ),
        *(f"{random_text(7, 70)} {random_text(seed, 40)}" for seed in range(10, 20)),
        *chain,
        *EDGE_CASE_TEXTS[1:],
    ]
    expected = expected_groups(texts)
    assert expected[:14] == [0, 0, 0, 0, 4, 4, 6, 7, 8, 8, 10, 11, 11, 13]
    assert actual_groups(spark, texts) == expected


@pytest.mark.usefixtures("as_if_large")
def test_preserves_links_in_groups_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(similar_texts, "UNCOUNTED_BLOCKS", 2)
    base = random_text(1, 150)
    variants = [replace_random_words(base, seed, 1 + seed % 6) for seed in range(120)]
    texts = [
        *variants,
        *(replace_random_words(text, 999, 2) for text in variants[::3]),
        *[base] * 600,
    ]
    expected = expected_groups(texts[:161])
    assert 20 < len(set(expected)) < 100
    assert actual_groups(spark, texts) == expected + expected[-1:] * 599


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    captured_dfs = []
    original_in_tiles = similar_texts.in_tiles
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(similar_texts, "UNCOUNTED_BLOCKS", 0)
    monkeypatch.setattr(
        similar_texts,
        "in_tiles",
        lambda df: captured_dfs.append(df) or original_in_tiles(df),
    )
    shared_prefix_texts = [
        f"{random_text(1, 160)} {random_text(seed, 40)}" for seed in range(10, 210)
    ]
    assert actual_groups(
        spark,
        [*shared_prefix_texts, replace_random_words(shared_prefix_texts[7], 1, 2)],
    ) == [*range(200), 7]
    assert captured_dfs[0].select("node").distinct().count() == 2


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = (random_text(seed, 100) for seed in range(3))
    rows = [
        (None, a),
        (7, a),
        (5, replace_random_words(a, 1, 1)),
        (2, b),
        (2, b),
        (3, b),
        (None, c),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (8, None), (9, None), (10, ""), (11, " ")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, 2, None, 8, 9, 10]
    )


def test_empty_input_returns_no_groups(spark):
    assert actual_groups(spark, []) == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        shingle_similarity(threshold=1.5)


def test_union_find_merges_chain_and_star_graphs_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_STEP", 150)
    chain_edges_df = project(
        spark.range(900).filter("id % 300 != 299"), a="id", b="id + 1"
    )
    star_edges_df = project(spark.range(1_000, 1_200), a="900L", b="id")
    labels = union_find.find_connected_components(
        chain_edges_df.union(star_edges_df).repartition(4)
    ).collect()
    assert len(labels) == len({row.node for row in labels}) == 1_101
    assert len({(row.node // 300, row.component) for row in labels}) == 4
    assert len({row.component for row in labels}) == 4


def test_null_texts_form_singleton_groups_and_blank_texts_share_one_group(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, None), (3, ""), (4, " \n")])
    actual = sorted(group_near_duplicates(docs_df).collect())
    assert actual == [(1, 1, True), (2, 2, True), (3, 3, True), (4, 3, False)]
