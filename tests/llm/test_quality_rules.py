"""Tests for the compiled quality rules."""

import re
from collections import Counter

import pytest

from forecourt.llm import queries
from forecourt.llm.quality_rules import (
    RULES,
    STOP_WORDS,
    QualityRule,
    with_quality_metrics,
)
from forecourt.sources.tables import load_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    get_physical_plan,
    random_text,
    make_documents_df,
    with_clashing_columns,
)


def make_fluent_text(seed: int, num_pairs: int = 30) -> str:
    return " ".join(f"the {word}" for word in random_text(seed, num_pairs).split())


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d\n\n- x$ <é😀>…\nThe a b c\n \nThe a b c"
    row = with_quality_metrics(make_documents_df(spark, [(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_repeat_words) == (
        15,
        24,
        3,
        11,
    )
    assert (row.n_lines, row.n_dup_lines, row.n_bullet_lines, row.n_ellipsis_lines) == (
        4,
        1,
        1,
        1,
    )
    assert row.n_stop_words == 5


def test_each_rule_enforces_its_threshold(spark):
    lines = [make_fluent_text(seed, 6) for seed in range(10)]
    cases = [
        (make_fluent_text(1, 25), []),
        (make_fluent_text(1, 25).removeprefix("the "), ["too_few_words"]),
        (None, ["too_few_words"]),
        (f"{make_fluent_text(1)} {'again ' * 60}", []),
        (f"{make_fluent_text(1)} {'again ' * 61}", ["repeated_phrases"]),
        (f"{make_fluent_text(1)} {'x' * 600}", ["word_length"]),
        (make_fluent_text(1) + "#" * 6, []),
        (make_fluent_text(1) + "#" * 7, ["symbols"]),
        (random_text(1, 60), ["stop_words"]),
        (make_fluent_text(1) + "\nMenu" * 4, ["repeated_lines"]),
        ("\n".join(f"- {line}" for line in lines), ["bullet_lines"]),
        ("...\n".join(lines), ["trailing_off_lines"]),
        (make_fluent_text(1, 50_000), []),
    ]
    quality_df = with_quality_metrics(
        with_clashing_columns(
            make_documents_df(spark, ((None, text) for text, _ in cases))
        )
    )
    actual = [(row.broken_rules, row.kept, row.words) for row in quality_df.collect()]
    assert actual == [(violations, not violations, "mine") for _, violations in cases]


def test_query_matches_reference_sql(spark, tiny_dir, tmp_path):
    edge_cases_df = make_documents_df(
        spark,
        enumerate([*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b a b a"], start=10**6),
    )
    docs = (
        queries.load_documents(spark, tiny_dir)
        .select("doc_id", "text")
        .union(edge_cases_df)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = run_reference_sql("document_quality", documents=docs)
    assert_same_rows(queries.document_quality(spark, str(tmp_path)), expected)


def test_kept_flag_agrees_with_quality_labels(spark, data_dir):
    quality_df = queries.document_quality(spark, data_dir).filter("n_words >= 50")
    rows = quality_df.join(load_table(spark, data_dir, "labels"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) > 0.93 * len(rows)


def test_filter_on_kept_does_not_shuffle_or_recompute_metrics(spark, tiny_dir):
    plan = get_physical_plan(
        with_quality_metrics(queries.load_documents(spark, tiny_dir)).filter(
            "kept AND n_lines > 1"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("n_ellipsis_lines, cast(") == 1


def test_custom_rules(spark):
    docs = make_documents_df(spark, [(1, "one\ntwo"), (2, "one")])
    assert [
        row.kept
        for row in with_quality_metrics(
            docs, [QualityRule("short", "n_lines", least=2)]
        ).collect()
    ] == [
        True,
        False,
    ]
    with pytest.raises(ValueError, match="n_pages"):
        with_quality_metrics(docs, [QualityRule("thin", "n_pages", least=2)])


def reference_quality(text: str) -> dict:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    stop_words = {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_stop_words": sum(word in stop_words for word in words),
        "n_lines": len(lines),
        "n_bullet_lines": sum(line.lstrip(" ")[0] in "-*•" for line in lines),
        "n_ellipsis_lines": sum(line.rstrip().endswith(("...", "…")) for line in lines),
    }

    def is_violated(rule: QualityRule) -> bool:
        value = metrics[rule.measure] / (metrics.get(rule.per, 1) or float("nan"))
        return value < (rule.least or 0) or value > (rule.most or float("inf"))

    violations = [rule.name for rule in RULES if is_violated(rule)]
    return metrics | {"broken_rules": violations, "kept": not violations}


def test_metrics_and_rule_results_match_python_reference(spark, tiny_dir):
    edge_cases_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select("text")
    texts_df = (
        load_table(spark, tiny_dir, "documents").select("text").union(edge_cases_df)
    )
    for row in with_quality_metrics(texts_df).toArrow().to_pylist():
        assert reference_quality(row.pop("text") or "") == row
