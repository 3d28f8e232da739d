"""Tests for fuzzy line-level deduplication."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.line_dedup import CHARACTER_SIMILARITY, drop_duplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    first_connected,
    jaccard,
    random_text,
    make_documents_df,
    with_clashing_columns,
)


def shingles(line: str) -> Counter:
    return Counter({line[i : i + 7] for i in range(max(len(line) - 6, 1))})


def expected_texts(texts: list[str | None]) -> list[str | None]:
    lines = [
        (doc_id, line_number, shingles(line))
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if line.encode().split()
    ]
    labels = first_connected(lines, lambda a, b: jaccard(a[2], b[2]) >= 0.8)
    duplicate_keys = {
        line[:2] for index, line in enumerate(lines) if labels[index] != index
    }
    return [
        text
        and "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if (doc_id, line_number) not in duplicate_keys
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("length", [26, 106, 1_006])
def test_lsh_bands_have_high_recall_at_threshold(length):
    lines = [random_text(seed, 300)[:length] for seed in range(2_000)]
    truncated_lines = [line[: 6 + (length - 6) * 4 // 5] for line in lines]
    a, b = (
        np.array(CHARACTER_SIMILARITY.buckets(pa.array(t)).to_pylist())
        for t in (lines, truncated_lines)
    )
    assert (a == b).any(axis=1).mean() > 0.98
    assert not (a[1:] == b[:-1]).any()


@pytest.mark.usefixtures("as_if_large")
def test_deduplicated_texts_match_brute_force(spark):
    boilerplate = random_text(1, 40)
    long_text = random_text(2, 20_000)
    chain = [random_text(3, 200)[i : i + 400] for i in range(0, 400, 20)]
    texts = [
        f"{boilerplate}\n\n{random_text(4, 9)}\n\n{boilerplate}\nok\nok\nOK\n",
        *(
            f"{replace_random_words(boilerplate, seed, 1)}\n{random_text(seed, 12)}"
            for seed in range(10, 40)
        ),
        boilerplate,
        "\n".join(chain[::2]),
        "\n".join(chain[1::2]),
        *(
            long_text,
            replace_random_words(long_text, 1, 100) + "\nleft",
            random_text(2, 10_000) + random_text(5, 10_000),
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = expected_texts(texts)
    assert expected[:2] == [
        f"{boilerplate}\n\n{random_text(4, 9)}\n\nok\nOK\n",
        random_text(10, 12),
    ]
    assert expected[31:34] == ["", chain[0], ""]

    rows = sorted(
        drop_duplicate_lines(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in rows] == expected
    assert [row.removed_lines for row in rows[:2]] == [2, 1]


def test_handles_null_and_duplicate_ids_and_preserves_other_columns(spark):
    rows = [
        (None, "same line\nown"),
        (4, "same line"),
        (4, "same line"),
        (5, "same line\nother"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    actual = Counter((row.doc_id, row.text, row.removed) for row in result_df.collect())
    assert actual == {
        (None, "own", "mine"): 1,
        (4, "same line", "mine"): 2,
        (5, "other", "mine"): 1,
    }
