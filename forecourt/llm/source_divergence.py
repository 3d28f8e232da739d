"""Measure vocabulary divergence between each language's sources and find their distinctive terms.

Texts are scanned once, and only term counts are shuffled. The all-pairs source comparison is a
blocked matrix product (see :mod:`forecourt.llm.level_products`): sources are hash-partitioned into
panels and terms into shards, and each task processes one shard of two panels. This bounds the task
size regardless of the number of terms or sources, or any skew among them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from forecourt.functions.sql import struct
from forecourt.llm.level_products import PROBABILITY_SCALE, price_tile
from forecourt.llm.shingles import run_starts
from forecourt.llm.tables import attach, store
from forecourt.llm.tasks import (
    VALID_UTF8_TEXT,
    Batches,
    map_batches,
    map_cogroups,
    split_batches,
    split_words,
)
from forecourt.operators.frames import aggregate, derive, project, require_columns
from forecourt.operators.ranks import top_n_per_group

# Approximate number of sources per panel and terms per shard.
PANEL_SOURCES = 48
SHARD_TERMS = 16_384

_GROUP_KEYS = ["lang", "source"]
_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences long, documents long"
)
_PAIRS_SCHEMA = "lang string, source string, other string, value long"
_SLICE_BYTES = 2**21

# Keep non-ASCII bytes, lowercase ASCII letters, and replace all other bytes with a space.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source audit.

    Attributes:
        min_documents: Minimum document frequency within a language for a term to be kept.
        top_terms: Maximum number of distinctive terms reported per source.
    """

    min_documents: int = 3
    top_terms: int = 200

    def __post_init__(self) -> None:
        if min(self.min_documents, self.top_terms) < 1:
            raise ValueError(
                "The numbers of documents and of listed terms must be positive."
            )


class Divergences(NamedTuple):
    """Two rankings per ``lang`` and ``source``, each with a ``value`` and a one-based ``rank``.

    Attributes:
        pairs: Every ``other`` source in the language, ranked by this source's divergence from it.
        terms: Each overrepresented ``term``, ranked by its contribution to the source's divergence
            from the language as a whole.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(docs: DataFrame, scope: AuditConfig = AuditConfig()) -> Divergences:
    """Compare term frequencies across each language's sources using Pearson's chi-square.

    A term is a run of lowercased ASCII letters and non-ASCII characters. Given V retained terms
    with N occurrences in a source or language, a term with c occurrences has smoothed probability
    1 + floor(10**9 * (c + 1) / (N + V)). It adds floor((p - q)**2 / q) to the divergence of p from
    q. All arithmetic uses integers, and ties are broken by name in UTF-8 byte order.

    A null text, language or source is treated as ''. Sources with no terms are still compared, and
    a language with no retained terms has divergences of 0. Texts are not truncated, and rows are
    not deduplicated. Other columns are ignored, and empty input gives empty output.
    """
    require_columns(docs, ["text", *_GROUP_KEYS], "the documents")
    texts = project(
        docs,
        text=VALID_UTF8_TEXT,
        **{name: f"coalesce({name}, '')" for name in _GROUP_KEYS},
    )
    cells = _count_frequent_terms(texts, scope.min_documents)
    group_stats = _compute_group_stats(texts, cells)
    return Divergences(
        _compute_pairwise_divergence(cells, group_stats),
        _get_distinctive_terms(cells, group_stats, scope.top_terms),
    )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count each retained term per source (``occurrences``) and per language (``in_language``)."""
    counts = aggregate(
        map_batches(texts, _count_terms, _COUNTS_SCHEMA),
        [*_GROUP_KEYS, "term"],
        occurrences="sum(occurrences)",
        documents="sum(documents)",
    )
    # Window partitions stay small: even a very frequent term has only one row per source here.
    term_window = "OVER (PARTITION BY term, lang)"
    with_totals = derive(
        counts,
        in_language=f"sum(occurrences) {term_window}",
        documents=f"sum(documents) {term_window}",
        stands_for_term=f"source = min(source) {term_window}",
    )
    return store(with_totals.filter(f"documents >= {min_documents}").drop("documents"))


def _count_terms(batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        langs, sources = (
            batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        )
        group_ids = (run_starts(langs) | run_starts(sources)).cumsum()

        raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_TERM_TRANSLATION_TABLE) for text in raw_texts], pa.binary()
        )
        words, text_ids = split_words(normalized.view(pa.string()))
        terms = words.dictionary_encode()
        postings = np.sort(terms.indices.to_numpy().astype(np.int64) << 32 | text_ids)
        term_ids, text_ids = postings >> 32, postings & (2**32 - 1)

        starts = np.flatnonzero(run_starts(term_ids) | run_starts(group_ids[text_ids]))
        term_counts = {
            "term": terms.dictionary.take(term_ids[starts]),
            "occurrences": np.diff(starts, append=len(postings)),
            "documents": np.add.reduceat(run_starts(postings), starts, dtype=np.int64),
        }
        yield pa.record_batch(
            {name: batch[name].take(text_ids[starts]) for name in _GROUP_KEYS}
            | term_counts
        )


def _compute_group_stats(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each group's distinct term count (``cells``), ``denominator`` and language stats."""
    zero_counts = project(
        texts, *_GROUP_KEYS, occurrences="0L", stands_for_term="false"
    )
    group_stats = aggregate(
        cells.select(zero_counts.columns).union(zero_counts),
        _GROUP_KEYS,
        total="sum(occurrences)",
        cells="count_if(occurrences > 0)",
        terms="count_if(stands_for_term)",
    )
    group_stats = store(group_stats)
    language_stats = aggregate(
        group_stats,
        ["lang"],
        vocabulary="sum(terms)",
        language_denominator="sum(total) + sum(terms)",
        panels=f"ceil(count(*) / {PANEL_SOURCES})",
        shards=f"greatest(ceil(sum(terms) / {SHARD_TERMS}), 1)",
        sources="count(*)",
    )
    joined = attach(group_stats, store(language_stats), ["lang"], demand="sources")
    denominator = "greatest(total + vocabulary, 1)"
    return store(derive(joined, denominator=denominator).drop("total", "terms"))


def _compute_pairwise_divergence(cells: DataFrame, group_stats: DataFrame) -> DataFrame:
    panel = "pmod(xxhash64(source), panels)"
    tile = struct(low=f"least({panel}, partner)", high=f"greatest({panel}, partner)")
    tiles = f"inline(transform(sequence(0, panels - 1), partner -> {tile}))"

    joined = attach(
        cells,
        group_stats.select(*_GROUP_KEYS, "panels", "shards", "cells"),
        _GROUP_KEYS,
        "cells",
    )
    tiled_counts = project(
        joined,
        *_GROUP_KEYS,
        "term",
        "occurrences",
        tiles,
        shard="pmod(xxhash64(term), shards)",
    )
    tiled_sources = project(
        derive(group_stats, shard="explode(sequence(0, shards - 1))"),
        *(*_GROUP_KEYS, "denominator", "shard", tiles),
        panel=panel,
        blank_terms="if(shard = 0, vocabulary, 0)",
    )
    partial_sums = map_cogroups(
        tiled_counts,
        tiled_sources,
        ["lang", "low", "high", "shard"],
        price_tile,
        _PAIRS_SCHEMA,
    )
    return derive(
        aggregate(partial_sums, [*_GROUP_KEYS, "other"], value="sum(value)"),
        rank="row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, other)",
    )


def _get_distinctive_terms(
    cells: DataFrame, group_stats: DataFrame, count: int
) -> DataFrame:
    def build_probability_expr(occurrences: str, denominator: str) -> str:
        return f"1 + (CAST({occurrences} + 1 AS DECIMAL(19, 0)) * {PROBABILITY_SCALE}) div {denominator}"

    denominators = group_stats.select(
        *_GROUP_KEYS, "denominator", "language_denominator", "cells"
    )
    probabilities = derive(
        attach(cells, denominators, _GROUP_KEYS, demand="cells"),
        own=build_probability_expr("occurrences", "denominator"),
        usual=build_probability_expr("in_language", "language_denominator"),
    )
    contribution = "(own - usual) * (own - usual) div usual"
    overrepresented = project(
        probabilities.filter("own > usual"), *_GROUP_KEYS, "term", value=contribution
    )
    top_terms = top_n_per_group(
        overrepresented, _GROUP_KEYS, [desc("value"), "term"], count
    )
    return top_terms.withColumnRenamed("position", "rank")
