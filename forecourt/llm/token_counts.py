"""Exact token counts in a single map-only pass, using a two-tier lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses are encoded
on the worker, which has its own cache. Pre-tokens are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.pre_tokens import (
    SLICE_BYTES,
    CachedEncoder,
    broadcast_encoder,
    pre_tokenize,
)
from forecourt.llm.shingles import hash_strings
from forecourt.llm.tasks import VALID_UTF8_TEXT, apply_to_text
from forecourt.operators.frames import project, require_columns

ABSENT = -1

# Sample size and maximum bytes per sampled text. Frequent pre-tokens appear in any sample, so a
# small one is enough. The sample only affects which tier serves a lookup, never the result.
_SAMPLE_TEXTS = 4_000
_SAMPLE_BYTES = 8_192


class LengthTable:
    """An open-addressing hash table that maps 64-bit pre-token hashes to token counts."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        capacity = 2 ** (2 * len(keys) - 1).bit_length()
        self._keys = np.zeros(capacity, np.int64)
        self._lengths = np.full(capacity, ABSENT, np.int32)
        probe = 0
        while len(keys):
            slots = self._slots(keys, probe)
            is_empty = self._lengths[slots] == ABSENT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._lengths[slots[inserted]] = lengths[inserted]
            keys = keys[~inserted]
            lengths = lengths[~inserted]
            probe = probe + 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or ``ABSENT`` if the key is missing."""
        lengths = np.full(len(keys), ABSENT)
        pending, probe = np.arange(len(keys)), 0
        while len(pending):
            slots = self._slots(keys[pending], probe)
            hit = self._keys[slots] == keys[pending]
            lengths[pending[hit]] = self._lengths[slots[hit]]
            pending = pending[~hit & (self._lengths[slots] != ABSENT)]
            probe = probe + 1
        return lengths

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (keys + probe) & (len(self._keys) - 1)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, max_entries: int = 2**17
) -> DataFrame:
    """Add ``n_tokens``: the number of tokens in each ``text``, without truncation.

    No BOS or EOS tokens are added, and special tokens within a text get the tokenizer's default
    handling. Null and empty texts have zero tokens. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. An existing ``n_tokens`` column is replaced;
    all other columns are preserved.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file.
        max_entries: Maximum number of pre-tokens in the broadcast table, at 24 to 48 bytes each.
    """
    require_columns(docs, ["text"], "the documents")
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    length_table = spark.sparkContext.broadcast(
        _build_length_table(docs, encoder.value, max_entries)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens = pre_tokenize(texts)
        lengths = length_table.value.get(
            hash_strings(pre_tokens.distinct).view(np.int64)
        )
        misses = np.flatnonzero(lengths == ABSENT)
        to_encode = [pre_tokens.distinct[index] for index in misses.tolist()]
        lengths[misses] = encoder.value.lengths(to_encode)
        return pa.array(pre_tokens.totals(lengths))

    return docs.withColumn(
        "n_tokens", apply_to_text(spark, count_tokens, "long", SLICE_BYTES)
    )


def _build_length_table(
    docs: DataFrame, encoder: CachedEncoder, max_entries: int
) -> LengthTable:
    short_docs = project(
        docs.filter(f"octet_length(text) <= {_SAMPLE_BYTES}"), text=VALID_UTF8_TEXT
    )
    pre_tokens = pre_tokenize(
        pa.array([row.text for row in short_docs.take(_SAMPLE_TEXTS)], pa.string())
    )
    counts = np.bincount(pre_tokens.indices)
    top_indices = np.argsort(-counts, kind="stable")[
        : min(max_entries, np.count_nonzero(counts > 1))
    ]
    top_pre_tokens = [pre_tokens.distinct[index] for index in top_indices]
    return LengthTable(
        hash_strings(top_pre_tokens).view(np.int64), encoder.lengths(top_pre_tokens)
    )
