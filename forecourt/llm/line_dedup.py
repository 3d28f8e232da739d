"""Corpus-wide deduplication of exact and near-duplicate lines."""

import numpy as np
from pyspark.sql import DataFrame

from forecourt.functions.sql import struct
from forecourt.llm.shingles import Bags, character_shingles, mix64
from forecourt.llm.similar_texts import SimilarityConfig, group_similar_texts
from forecourt.llm.tables import (
    WORD_PATTERN,
    attach,
    build_document_key,
    store,
    unpack_struct,
)
from forecourt.operators.frames import aggregate, project, require_columns

_SPLIT_LINES_SQL = r"split({}, '\n')"
_EMPTY_SLOT = np.iinfo(np.uint64).max


def minhash(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a MinHash signature for each set using one-permutation hashing.

    Each item's hash selects a slot, and each slot keeps its minimum. An empty slot copies the first
    filled slot in its own fixed random probe order (Shrivastava, "Optimal densification", 2017).
    """
    slots = (bags.items.view(np.int64) & (2**32 - 1)) * num_slots >> 32
    min_hashes = np.full(len(bags.sizes) * num_slots, _EMPTY_SLOT, np.uint64)
    np.minimum.at(min_hashes, bags.owners() * num_slots + slots, bags.items)

    signatures = min_hashes.copy()
    empty = np.flatnonzero(min_hashes == _EMPTY_SLOT)
    for probe_slots in (
        mix64(np.arange(num_slots * num_slots))
        .reshape(num_slots, num_slots)
        .argsort(axis=0)
    ):
        if not len(empty):
            break
        slots = empty % num_slots
        signatures[empty] = min_hashes[empty - slots + probe_slots[slots]]
        empty = empty[signatures[empty] == _EMPTY_SLOT]
    return signatures.reshape(-1, num_slots)


def character_similarity(
    shingle_size: int = 7, threshold: float = 0.8, bands: int = 12, band_size: int = 5
) -> SimilarityConfig:
    """Build a config for Jaccard similarity over sets of character shingles.

    The default LSH bands give 99.1% recall for pairs exactly at the threshold and 99.9% at 0.85.
    Shingles much shorter than the default are shared by unrelated lines, causing bucket
    collisions.
    """
    return SimilarityConfig(
        elements=lambda lines: character_shingles(lines, shingle_size),
        signatures=lambda lines, size: minhash(
            character_shingles(lines, shingle_size), size
        ),
        threshold=threshold,
        bands=bands,
        band_size=band_size,
    )


CHARACTER_SIMILARITY = character_similarity()


def drop_duplicate_lines(
    docs: DataFrame,
    config: SimilarityConfig = CHARACTER_SIMILARITY,
    max_overlap: float = 1.0,
) -> DataFrame:
    """Deduplicate equal or similar lines, keeping the first by ``doc_id`` and then by position.

    Lines are split on line feeds and compared without truncation or normalisation. Lines shorter
    than a shingle match only exact duplicates, and blank lines are always kept. A null text stays
    null, and a text with every line removed becomes empty. Null ids sort last, and different texts
    with the same id are ordered by a hash. Rows with the same id and text are treated as one
    document and get the same result.

    Args:
        max_overlap: Drop a document if the lines it duplicates from a single earlier document
            exceed this fraction of the larger document's bytes. It is a near-duplicate, and later
            comparisons could not detect the remaining fragment as one.

    Returns:
        The remaining rows with updated ``text`` and a ``removed_lines`` count, which replaces any
        existing column of that name. All other columns are preserved.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    keyed_docs = project(docs, doc="struct(*)", owner=build_document_key())
    joined = attach(
        keyed_docs, _find_duplicate_lines(docs, config), ["owner"], sieve=True
    )

    lines_expr = _SPLIT_LINES_SQL.format("doc.text")
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
    retained_lines = f"transform(array({lines_expr}), lines -> transform({retained_indices}, line -> lines[line]))[0]"
    updates = {
        "text": rf"if(removed IS NULL, doc.text, array_join({retained_lines}, '\n'))",
        "removed_lines": "coalesce(array_size(removed), 0)",
    }
    return unpack_struct(
        joined.filter(f"overlap IS NULL OR overlap <= {max_overlap}"), "doc", **updates
    )


def _find_duplicate_lines(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find the lines that duplicate an earlier line.

    Returns one row per affected document, with the ``removed`` line numbers and its maximum
    ``overlap`` with another document.
    """
    keyed_docs = project(
        docs, "text", owner=build_document_key(), whole="octet_length(text)"
    )
    lines = project(
        keyed_docs,
        "owner",
        "whole",
        f"posexplode({_SPLIT_LINES_SQL.format('text')}) AS (line, text)",
    )
    line_key = struct("owner", "line", "whole", size="octet_length(text)")
    nonblank_lines = project(
        lines.filter(f"text RLIKE {WORD_PATTERN}"), "text", place=line_key
    )
    duplicates = project(
        group_similar_texts(nonblank_lines, config).filter("place != first_place"),
        "place.*",
        donor="first_place.owner",
        larger="greatest(place.whole, first_place.whole)",
    )
    duplicates_by_pair = aggregate(
        duplicates, ["owner", "donor", "larger"], lost="collect_set(struct(line, size))"
    )
    shared_bytes = "aggregate(lost.size, 0L, (total, size) -> total + size)"
    return store(
        aggregate(
            duplicates_by_pair,
            ["owner"],
            removed="flatten(collect_list(lost.line))",
            overlap=f"max(if(donor = owner, 0, {shared_bytes} / larger))",
        )
    )
