"""Tests for the source audit, compared with a brute-force Python sum over all terms and source pairs."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from forecourt.llm import level_products, source_divergence
from forecourt.llm.queries import load_documents, source_divergences
from forecourt.llm.source_divergence import AuditConfig, audit_sources
from forecourt.operators.frames import derive, create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)


def shares(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def rank_values(values: dict[str, int]) -> list[tuple[str, int, int]]:
    sorted_names = sorted(values, key=lambda name: (-values[name], name.encode()))
    return [
        (name, values[name], rank) for rank, name in enumerate(sorted_names, start=1)
    ]


def brute_force_divergence(rows: list[tuple], config: AuditConfig) -> tuple[list, list]:
    docs = [
        (lang or "", source or "", re.findall(r"[a-z\x80-\U0010ffff]+", lowercased))
        for lang, source, text in rows
        for lowercased in [(text or "").encode().lower().decode()]
    ]
    pairs, top_terms = [], []
    for lang in {doc[0] for doc in docs}:
        doc_freq, counts = Counter(), {}
        for _, source, terms in (doc for doc in docs if doc[0] == lang):
            doc_freq.update(set(terms))
            counts.setdefault(source, Counter()).update(terms)
        vocabulary = [
            term for term, count in doc_freq.items() if count >= config.min_documents
        ]
        baseline = shares(sum(counts.values(), Counter()), vocabulary)
        distributions = {
            source: shares(counts[source], vocabulary) for source in counts
        }
        for source, p in distributions.items():
            others = {name: q for name, q in distributions.items() if name != source}
            divergences = {
                n: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for n, q in others.items()
            }
            overrepresented = [
                term
                for term in vocabulary
                if counts[source][term] and p[term] > baseline[term]
            ]
            term_scores = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            pairs += [(lang, source, *entry) for entry in rank_values(divergences)]
            top_terms += [
                (lang, source, *entry)
                for entry in rank_values(term_scores)[: config.top_terms]
            ]
    return sorted(pairs), sorted(top_terms)


def make_synthetic_rows() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = [*random_text(1, 150).split(), "É", "é", "Ab", "aB", "\uffff", "😀"]
    weights = [1 / rank for rank in range(len(vocabulary), 0, -1)]
    sources = ["hot"] * 6 + [f"s{i}" for i in range(11)] + [None, ""]
    rows = [
        (
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            separator.join(words),
        )
        for separator in " 1_\n" * 60
        for words in [rng.choices(vocabulary, weights, k=rng.randint(0, 60))]
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS] * 3
    rows += [
        ("en", "silent", None),
        ("en", "mute", "123"),
        ("en", "long", "ab é " * 200_000),
    ]
    return rows + [
        ("bare", "a", "once"),
        ("bare", "b", "once"),
        *[("lone", "a", "x y")] * 3,
    ]


def assert_equal_to_brute_force(spark, rows: list[tuple], config: AuditConfig) -> None:
    docs = with_clashing_columns(
        create_local_dataframe(spark, "lang string, source string, text string", rows)
    )
    audit = audit_sources(derive(docs, term="0", value="0", occurrences="0"), config)
    assert tuple(sorted(df.collect()) for df in audit) == brute_force_divergence(
        rows, config
    )
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(audit.pairs))


def test_edge_case_rows_match_brute_force(spark):
    assert_equal_to_brute_force(spark, make_synthetic_rows(), AuditConfig())


def test_multiple_panels_and_shards_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(source_divergence, "PANEL_SOURCES", 2)
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", 40)
    assert_equal_to_brute_force(
        spark, make_synthetic_rows(), AuditConfig(min_documents=2, top_terms=5)
    )


def test_empty_input_returns_no_rows(spark):
    assert_equal_to_brute_force(spark, [], AuditConfig())


@pytest.mark.parametrize("block_columns", [1, 7, 512])
def test_products_stay_exact_for_counts_in_the_trillions(monkeypatch, block_columns):
    monkeypatch.setattr(level_products, "BLOCK_COLUMNS", block_columns)
    counts = {
        "a": Counter(x=7 * 10**12, y=1, z=1),
        "b": Counter(y=3 * 10**12, z=1),
        "c": Counter(),
    }
    vocabulary = ["x", "y", "z", "nowhere"]
    cells = [
        {"source": source, "term": term, "occurrences": count}
        for source, terms in counts.items()
        for term, count in terms.items()
    ]
    tile = {
        "lang": "en",
        "panel": 0,
        "low": 0,
        "high": 0,
        "blank_terms": len(vocabulary),
    }
    groups = [
        tile | {"source": s, "denominator": c.total() + len(vocabulary)}
        for s, c in counts.items()
    ]
    divergences = level_products.price_tile(
        *map(pa.Table.from_pylist, (cells, groups))
    ).to_pylist()

    assert len(divergences) == 6
    for pair in divergences:
        p, q = (shares(counts[pair[side]], vocabulary) for side in ("source", "other"))
        assert pair["value"] == sum(
            (p[term] - q[term]) ** 2 // q[term] for term in vocabulary
        )


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = run_reference_sql(
        "source_divergences", documents=load_documents(spark, tiny_dir)
    )
    assert_same_rows(source_divergences(spark, tiny_dir), expected)
