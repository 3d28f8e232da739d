"""Language identification by word frequencies, backing off to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams at the longest length with a match.
The predicted language is the one with the highest total score over the text's words (Jauhiainen,
Lindén and Jauhiainen, "HeLI", 2016).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.errors import DataCheckError
from forecourt.llm.shingles import Bags, character_shingles, hash_strings, run_starts
from forecourt.llm.tables import store, unpack_struct, with_struct_fields
from forecourt.llm.tasks import (
    VALID_UTF8_TEXT,
    Batches,
    apply_to_text,
    map_batches,
    sizes_to_offsets,
    split_batches,
)
from forecourt.operators.frames import (
    aggregate,
    create_local_dataframe,
    project,
    require_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# Size limit for the broadcast model, at about 30 bytes per (language, feature) pair.
MAX_MODEL_FEATURES = 16_000_000

# Feature levels in backoff order: whole words, then n-grams by decreasing length.
WHOLE_WORD = 0
NGRAM_LEVELS = (WHOLE_WORD, 5, 4, 3, 2, 1)

# Relative frequency assumed for a feature that was not seen in a language.
_UNSEEN_FREQUENCY = 1e-7

# Scoring allocates one value per word and language, so slices shrink as languages are added.
_SLICE_BYTES = 2**22
_LANGUAGES_PER_SLICE = 8


class _FeatureTable:
    """One level's sparse per-language feature log frequencies, relative to the unseen baseline."""

    def __init__(self, entries: pa.Table) -> None:
        entries = entries.sort_by([("feature", "ascending"), ("language", "ascending")])
        features = entries["feature"].to_numpy()
        starts = np.flatnonzero(run_starts(features))
        self._features = pd.Index(features[starts])
        self._bounds = np.append(starts, len(features))
        self._languages = entries["language"].to_numpy()
        self._gains = entries["gain"].to_numpy()

    def mean_gains(
        self, bags: Bags, num_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of bags with known features, and their mean gain per bag and language."""
        matches = self._features.get_indexer(bags.items.view(np.int64))
        bag_ids = bags.owners()[matches >= 0]
        matches = matches[matches >= 0]
        starts = self._bounds[matches]
        counts = self._bounds[matches + 1] - self._bounds[matches]
        entries = np.repeat(starts - sizes_to_offsets(counts)[:-1], counts) + np.arange(
            counts.sum()
        )
        flat_indices = (
            np.repeat(bag_ids, counts) * num_languages + self._languages[entries]
        )
        sums = np.bincount(
            flat_indices, self._gains[entries], len(bags.sizes) * num_languages
        )
        num_known = np.bincount(bag_ids, minlength=len(bags.sizes))
        return (
            num_known > 0,
            sums.reshape(-1, num_languages) / np.maximum(num_known, 1)[:, None],
        )


class LanguageModel(NamedTuple):
    """A fitted model: its sorted languages and a feature table for each of the ``NGRAM_LEVELS``."""

    languages: list[str]
    levels: dict[int, _FeatureTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words, word_ids, text_ids = _tokenise_words(texts)
            by_language = self._word_scores(words).T
            sums = np.stack(
                [
                    np.bincount(text_ids, row[word_ids], len(texts))
                    for row in by_language
                ]
            )
            counts = np.bincount(text_ids, minlength=len(texts))
            # Words in a text are not independent, so divide the log odds by sqrt(word count).
            odds = np.exp((sums - sums.max(axis=0)) / np.sqrt(np.maximum(counts, 1)))
            labels = np.where(
                counts > 0,
                np.array(self.languages, object)[sums.argmax(axis=0)],
                labels,
            )
            scores = np.where(counts > 0, 1 / odds.sum(axis=0), scores)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _word_scores(self, words: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for level, feature_table in self.levels.items():
            bags = _features(words[unscored], level)
            is_known, scores[unscored] = feature_table.mean_gains(
                bags, len(self.languages)
            )
            unscored = unscored[~is_known]
        return scores


def fit_language_model(docs: DataFrame, sample_size: int = 10_000) -> LanguageModel:
    """Fit a model on the rows that have a ``lang`` label and at least one word.

    If there are no such rows, the model has no languages. Every word and n-gram in the sample is
    retained. Fitting fails and asks for a smaller sample if the feature count exceeds
    ``MAX_MODEL_FEATURES``, since the model would be too large to broadcast.

    Args:
        sample_size: Approximate maximum number of documents per language, sampled by hash.
    """
    require_columns(docs, ["doc_id", "text", "lang"], "the labelled documents")
    labelled = docs.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    doc_counts = sorted(
        aggregate(labelled, ["lang"], n="count(*)").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataCheckError(f"The labels name more than {MAX_LANGUAGES} languages.")

    rate_rows = (
        (lang, lang_id, sample_size / n) for lang_id, (lang, n) in enumerate(doc_counts)
    )
    rates = create_local_dataframe(
        docs.sparkSession, "lang string, language int, rate double", rate_rows
    )
    is_sampled = f"pmod(xxhash64(doc_id, text), {2**32}) < rate * {2**32}"
    sample = labelled.join(broadcast(rates), "lang").where(is_sampled)
    partial_counts = map_batches(
        project(sample, "language", text=VALID_UTF8_TEXT),
        _count_features,
        "language int, level int, feature long, uses long",
    )
    counts = store(
        aggregate(partial_counts, ["language", "level", "feature"], uses="sum(uses)")
    )
    if (num_features := counts.count()) > MAX_MODEL_FEATURES:
        raise DataCheckError(
            f"The sample has {num_features} features, but a model can hold only {MAX_MODEL_FEATURES}."
            " Lower the sample size."
        )
    entries = _with_log_ratios(counts).toArrow()
    fitted_ids, dense_ids = np.unique(
        entries["language"].to_numpy(), return_inverse=True
    )
    entries = entries.drop_columns("language").append_column(
        "language", pa.array(dense_ids)
    )
    levels = {
        level: _FeatureTable(entries.filter(pc.equal(entries["level"], level)))
        for level in NGRAM_LEVELS
    }
    return LanguageModel([doc_counts[lang_id].lang for lang_id in fitted_ids], levels)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, from the whole ``text`` alone, and its ``score`` between 0 and 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    knows no language. Ties go to the language that sorts first. Rows are judged one by one, so
    repeated rows stay repeated and an empty table stays empty. Columns named like the two results
    are replaced; all others stay.
    """
    require_columns(docs, ["text"], "the documents")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_to_text(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
        _SLICE_BYTES // (len(model.languages) // _LANGUAGES_PER_SLICE + 1),
    )
    return with_struct_fields(docs, prediction)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those without any letters.
    """
    if not model.languages:
        return docs.where(r"text RLIKE r'\p{L}'")
    scored = with_language(project(docs, "text", doc="struct(*)"), model)
    return unpack_struct(
        scored.where(f"lang_pred != '{UNDETERMINED}' AND score >= {min_score}"), "doc"
    )


def _with_log_ratios(counts: DataFrame) -> DataFrame:
    """Compute feature log frequencies relative to the unseen baseline, per language and level."""
    keys = ["language", "level"]
    with_totals = counts.join(
        broadcast(aggregate(counts, keys, total="sum(uses)")), keys
    )
    return project(
        with_totals, *keys, "feature", gain=f"log1p(uses / total / {_UNSEEN_FREQUENCY})"
    )


def _count_features(batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for level, features, counts in _count_features_by_level(texts):
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(features)),
                        "level": np.full(len(features), level, np.int32),
                        "feature": features,
                        "uses": counts.astype(np.int64),
                    }
                )


def _count_features_by_level(
    texts: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    words, word_ids, _ = _tokenise_words(texts)
    word_counts = np.bincount(word_ids, minlength=len(words))
    for level in NGRAM_LEVELS:
        bags = _features(words, level)
        codes, features = pd.factorize(bags.items.view(np.int64))
        yield level, features, np.bincount(codes, np.repeat(word_counts, bags.sizes))


def _tokenise_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct lower-case words (letter runs) and each occurrence's word and text index."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    encoded = tokens.flatten().dictionary_encode()
    is_word = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    codes = encoded.indices.to_numpy()
    token_mask = is_word[codes]
    words = encoded.dictionary.filter(is_word).to_numpy(zero_copy_only=False)
    text_ids = pc.list_parent_indices(tokens).to_numpy()
    return words, (is_word.cumsum() - 1)[codes[token_mask]], text_ids[token_mask]


def _features(words: np.ndarray, level: int) -> Bags:
    """Hash each word or its n-grams. For n > 1, pad words with spaces to mark their boundaries."""
    if level == WHOLE_WORD:
        return Bags(
            hash_strings([word.encode() for word in words]),
            np.ones(len(words), np.int64),
        )
    return character_shingles(
        words if level == 1 else [f" {word} " for word in words], level
    )
