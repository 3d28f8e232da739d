"""Tests for language identification."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.errors import DataCheckError
from forecourt.llm import language_id, queries
from forecourt.llm.language_id import (
    NGRAM_LEVELS,
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from forecourt.operators.frames import create_local_dataframe
from tests.llm.corpus import random_text, make_documents_df, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string"
# Synthetic training data.
TRAINING_TEXTS = {
    "de": "Der Hund und die Katze schlafen. Die Zeitung ist schön, also gut!",
    "en": "The dog and the cat are sleeping. The weather is also nothing new.",
}


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [(None, text, lang) for lang, text in TRAINING_TEXTS.items()]
    return create_local_dataframe(
        spark, SCHEMA, [*rows, (1, None, "fr"), (2, "sans langue", None)]
    )


@pytest.fixture(scope="module")
def model(lessons):
    return fit_language_model(with_clashing_columns(lessons))


def char_ngrams(word: str, level: int) -> list[str]:
    if level <= 1:
        return list(word) if level else [word]
    padded = f" {word} "
    return [padded[i : i + level] for i in range(max(len(padded) - level + 1, 1))]


def reference_prediction(text: str) -> tuple[str, float]:
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    counts = {
        (lang, level): Counter(
            ngram
            for word in tokenize(training_text)
            for ngram in char_ngrams(word, level)
        )
        for lang, training_text in TRAINING_TEXTS.items()
        for level in NGRAM_LEVELS
    }
    log_scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    for word in tokenize(text):
        for level in NGRAM_LEVELS:
            known_ngrams = [
                ngram
                for ngram in char_ngrams(word, level)
                if any(counts[label, level][ngram] for label in TRAINING_TEXTS)
            ]
            for lang in TRAINING_TEXTS if known_ngrams else ():
                probs = (
                    counts[lang, level][ngram] / counts[lang, level].total()
                    for ngram in known_ngrams
                )
                log_scores[lang] += sum(math.log(prob + 1e-7) for prob in probs) / len(
                    known_ngrams
                )
            if known_ngrams:
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp((score - log_scores[best_lang]) / len(tokenize(text)) ** 0.5)
        for score in log_scores.values()
    )


def test_scores_match_reference_ngram_backoff(model):
    texts = [
        "THE",
        "also",
        "Leitung",
        "thing",
        "ö",
        "the Hund, the Hund und",
        "汉字",
        "xq 12 a",
    ]
    actual = [tuple(row.values()) for row in model.predict(pa.array(texts)).to_pylist()]
    assert actual == [pytest.approx(reference_prediction(text)) for text in texts]
    assert [lang for lang, _ in actual[2:5]] == ["de", "en", "de"]


def test_handles_edge_case_rows(spark, model):
    english_then_german = "the cat " * 20_000 + "die Katze " * 30_000
    texts = [
        None,
        "",
        "12 + 3 = 😀 ́",
        "汉字",
        "the dog",
        "the dog",
        english_then_german,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, ((None, text) for text in texts))
    )
    actual = [
        (row.lang_pred, round(row.score, 2))
        for row in with_language(docs_df, model).collect()
    ]
    assert actual == [*[("und", 0)] * 3, ("de", 0.5), ("en", 1), ("en", 1), ("de", 1)]
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[4:]
    assert model.predict(pa.array(["", "?"])).field("lang_pred").to_pylist() == [
        "und",
        "und",
    ]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(
    spark, lessons
):
    empty_model = fit_language_model(lessons.filter("lang IS NULL"))
    assert {row.lang_pred for row in with_language(lessons, empty_model).collect()} == {
        "und"
    }
    assert filter_by_language_score(lessons, empty_model).count() == 3


def test_rejects_too_many_languages(lessons, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(DataCheckError, match="more than 1 languages"):
        fit_language_model(lessons)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = queries.load_documents(spark, data_dir)
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    masked_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 'leaked', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", masked_label_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_model_trained_on_small_sample_is_accurate(spark, data_dir):
    docs_df = queries.load_documents(spark, data_dir)
    predictions_df = with_language(docs_df, fit_language_model(docs_df, sample_size=10))
    assert predictions_df.filter("lang_pred = lang").count() >= 0.97 * docs_df.count()


def test_fit_includes_all_sampled_words_or_raises_at_feature_limit(spark, monkeypatch):
    text = random_text(1, 120_000)
    docs_df = create_local_dataframe(
        spark, SCHEMA, [(1, text, "en"), *((2, "x", lang) for lang in "abc")]
    )
    words = np.array(text.split(), object)
    word_level = fit_language_model(docs_df).levels[language_id.WHOLE_WORD]
    in_vocabulary, _ = word_level.mean_gains(
        language_id._features(words, language_id.WHOLE_WORD), 4
    )
    assert in_vocabulary.all()

    monkeypatch.setattr(language_id, "MAX_MODEL_FEATURES", 10)
    with pytest.raises(DataCheckError, match="Lower the sample size"):
        fit_language_model(docs_df.filter("doc_id = 2"))
