"""Tokenising a corpus by encoding each distinct pre-token only once.

A BPE tokenizer first splits a text into pre-tokens and never merges across them. This module splits
only at boundaries shared by all common pre-tokenizers: before whitespace that follows
non-whitespace, and before punctuation that follows a letter. The tokenizer handles everything
between boundaries, including normalisation and special tokens, so the ids match the library's
exactly.
"""

import os
import re
import struct
from collections.abc import Sequence
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.functions.text import WHITE_SPACE
from forecourt.llm.tasks import sizes_to_offsets

SLICE_BYTES = 2**22
ID_TYPE = np.dtype("<u4")

# Per-worker cache limits: the number of pre-tokens, and the size of each in bytes.
MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_LENGTH = 64

# Beyond ASCII, include only Latin letters, which every Unicode version classifies as letters.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x180))))
_PROBE_TEXT = "It's 12,5  km.\n\n Déjà vu?!\tNo: x;y \r\n (well-known) iPhone 5%.\nEnd "


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens; text i maps to ``indices[bounds[i]:bounds[i + 1]]``."""

    distinct: list[bytes]
    indices: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text, given one value per distinct pre-token."""
        return np.diff(sizes_to_offsets(values[self.indices])[self.bounds])


def pre_tokenize(texts: pa.Array) -> PreTokens:
    """Split texts into pre-tokens without copying them. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    byte_classes = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    candidates = np.flatnonzero(byte_classes[2:] != 0) + 2
    preceding_bytes = data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _CUTS[byte_classes[candidates], preceding_bytes]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return PreTokens(
        distinct, encoded.indices.to_numpy(), boundaries.searchsorted(offsets)
    )


class CachedEncoder:
    """A tokenizer wrapper with a bounded cache that is cleared when full.

    A worker retains a broadcast encoder, and therefore its cache, for as long as its tasks use it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}

        # Fast path: a plain word is one pre-token, so map its letters and call the model directly.
        letter_parts = {letter: self._pre_tokenize(letter) for letter in _LETTERS}
        letter_map = {
            letter: parts[0]
            for letter, parts in letter_parts.items()
            if len(parts) == 1
        }
        self._spelling = str.maketrans(
            letter_map | {" ": self._pre_tokenize(" a")[0][:-1]}
        )
        self.added_tokens = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        added_token_lookaheads = "".join(
            f"(?!.*{re.escape(token)})" for token in self.added_tokens
        )
        self._plain_word = re.compile(
            f"{added_token_lookaheads} ?[{''.join(letter_map)}]+"
        )
        self._model = self._tokenizer.model

    def __reduce__(self) -> tuple[type, tuple[str]]:
        return CachedEncoder, (self._definition,)

    def encode(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each pre-token, packed as ``ID_TYPE``."""
        cached = list(map(self._cache.get, pre_tokens))
        return [
            ids or self._learn(pre_token) for ids, pre_token in zip(cached, pre_tokens)
        ]

    def lengths(self, pre_tokens: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each pre-token."""
        return count_token_ids(self.encode(pre_tokens))

    def agrees_on(self, text: str) -> bool:
        """Return whether encoding by pre-token gives the same ids as encoding the full text."""
        pre_tokens = pre_tokenize(pa.array([text]))
        encoded = self.encode(pre_tokens.distinct)
        ids = np.frombuffer(
            b"".join(encoded[index] for index in pre_tokens.indices), ID_TYPE
        )
        return (
            ids.tolist() == self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _learn(self, pre_token: bytes) -> bytes:
        text = pre_token.decode()
        if self._plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._cache) >= MAX_CACHE_ENTRIES:
            self._cache.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self._cache[pre_token] = packed
        return packed

    def _pre_tokenize(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def count_token_ids(encoded: Sequence[bytes]) -> np.ndarray:
    """Return the number of token ids in each packed byte string."""
    return np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[CachedEncoder]:
    """Load a ``tokenizers`` file and broadcast its encoder, so executors do not need the file.

    Raises ``ValueError`` if the tokenizer fails a check against this module's pre-token boundaries,
    for example because it adds a leading space or merges across words.
    """
    encoder = CachedEncoder(Path(path).read_text(encoding="utf-8"))
    if not all(map(encoder.agrees_on, [_PROBE_TEXT, *encoder.added_tokens])):
        raise ValueError(
            f"The tokenizer {path} does not split texts at spaces and punctuation."
        )
    return spark.sparkContext.broadcast(encoder)


def _build_boundary_tables() -> tuple[bytes, np.ndarray]:
    """Build lookup tables for byte classes, and for boundaries by class and preceding byte pair."""
    space, punctuation = 1, 2
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(b" \t\r\n")] = space
    byte_classes[list(b'.,;:!?")#$%&*-/')] = punctuation

    is_boundary = np.zeros((3, 256, 256), bool)
    is_boundary[space] = True
    for character in WHITE_SPACE:
        is_boundary[(space, ..., *character.encode()[-2:])] = False
    for character in _LETTERS:
        is_boundary[(punctuation, ..., *character.encode())] = True
    return byte_classes.tobytes(), is_boundary.reshape(3, -1)


_KINDS, _CUTS = _build_boundary_tables()
