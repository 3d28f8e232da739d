"""Tests for periodic run detection, compared with a brute-force search of every period and offset."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.periodic_runs import RunThresholds, collapse_runs, with_periodic_runs
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    make_documents_df,
    with_clashing_columns,
)


def by_brute_force(
    text: str | None, rule: RunThresholds = RunThresholds(), keep_spacing: bool = False
) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                length = pos + period - start
                if length >= max(rule.min_words, rule.min_repeats * period):
                    period_by_span.setdefault((start, length), period)
                start = pos + 1
    runs = sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )
    dropped = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    spaced_tokens = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
    separator, tokens = ("", spaced_tokens) if keep_spacing else (" ", words)
    return {
        "runs": [{"start": s, "length": n, "period": p} for s, p, n in runs],
        "collapsed": separator.join(
            token for i, token in enumerate(tokens) if i not in dropped
        ),
    }


def fibonacci_text(steps: int) -> str:
    previous, current = "a " * 3, "a " * 3 + "b "
    for _ in range(steps):
        previous, current = current, current * 2 + previous
    return current


periodic_texts = st.recursive(
    st.sampled_from(["a ", "b\n", "c\t ", "é "]),
    lambda inner: st.builds(
        lambda parts, repeats: "".join(parts) * repeats,
        st.lists(inner, max_size=4),
        st.integers(1, 5),
    ),
    max_leaves=8,
).map(lambda text: text[:900])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(periodic_texts, min_size=1, max_size=4),
    st.integers(4, 5),
    st.integers(1, 8),
)
def test_nested_runs_match_brute_force(texts, min_repeats, min_words):
    rule = RunThresholds(min_repeats, min_words)
    actual = collapse_runs(pa.array(texts), rule).to_pylist()
    assert actual == [by_brute_force(text, rule) for text in texts]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.one_of(
            periodic_texts,
            periodic_texts.map(str.strip),
            periodic_texts.map("\n ".__add__),
        ),
        max_size=4,
    )
)
def test_keep_spacing_preserves_bytes_outside_runs(texts):
    actual = collapse_runs(
        pa.array(texts, pa.string()), RunThresholds(), keep_spacing=True
    ).to_pylist()
    assert actual == [by_brute_force(text, keep_spacing=True) for text in texts]


def test_keep_spacing_preserves_newlines_and_indentation(spark):
    texts = [" Title\n\n" + "buy now\n" * 9 + "\tThe end. ", *EDGE_CASE_TEXTS]
    result_df = with_periodic_runs(
        make_documents_df(spark, enumerate(texts)), keep_spacing=True
    )
    actual = result_df.select("runs", "collapsed").toArrow().to_pylist()
    assert actual[0]["collapsed"] == " Title\n\nbuy now\n\tThe end. "
    assert actual == [by_brute_force(text, keep_spacing=True) for text in texts]


@pytest.mark.parametrize("period", [1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 33, 64, 65])
def test_minimum_run_length_is_inclusive(period):
    run_words = [f"w{i % period}" for i in range(max(6, 4 * period))]
    texts = [
        " ".join(["before", *words, "after"]) for words in (run_words, run_words[:-1])
    ]
    at_minimum, below_minimum = collapse_runs(
        pa.array(texts), RunThresholds()
    ).to_pylist()
    assert at_minimum["runs"] == [
        {"start": 1, "length": len(run_words), "period": period}
    ]
    assert below_minimum == {"runs": [], "collapsed": texts[1]}


def test_edge_case_rows_are_processed_independently_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "A a A a A a A a",
        fibonacci_text(5),
        "x\xa0" * 9,
    ]
    rows = [(None if i % 5 == 0 else i % 3, text) for i, text in enumerate(texts)]
    docs = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS RUNS", "2 AS collapsed"
    )
    result_df = with_periodic_runs(docs)

    assert result_df.columns == ["doc_id", "text", *CLASHING_NAMES, "runs", "collapsed"]
    assert "Exchange" not in get_physical_plan(result_df)
    actual = result_df.select("runs", "collapsed").toArrow().to_pylist()
    assert actual == list(map(by_brute_force, texts))


def test_detects_runs_with_very_long_texts_and_periods(spark):
    prefix = random_text(1, 100_000)
    phrase = random_text(2, 30_001)
    texts = [" ".join([prefix, *[phrase] * 4, "end"]), "ha " * 300_000]
    first, second = with_periodic_runs(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert first.runs == [(100_000, 120_004, 30_001)]
    assert first.collapsed == f"{prefix} {phrase} end"
    assert (second.runs, second.collapsed) == ([(0, 300_000, 1)], "ha")


def test_empty_input_returns_no_rows(spark):
    assert with_periodic_runs(make_documents_df(spark, [])).collect() == []


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="four repeats"):
        RunThresholds(min_repeats=3)
