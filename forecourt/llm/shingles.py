"""Convert texts to bags of 64-bit shingle hashes."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from forecourt.llm.tasks import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Bags(NamedTuple):
    """A ragged array: the concatenated items of several texts and the item count per text."""

    items: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each item belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def mix64(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to each 64-bit value, using ``stream`` as the seed."""
    bits = values.view(np.uint64) + np.uint64((stream + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    bits ^= bits >> np.uint64(31)
    return bits


def odd_constants(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom odd multipliers."""
    return mix64(np.arange(count)) | np.uint64(1)


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def word_shingles(texts: Sequence[str], width: int) -> Bags:
    """Hash every n-gram of ``width`` lowercased words. Shorter texts are padded to one shingle."""
    tokenized = (text.lower().encode().split() for text in texts)
    padded = [words + [b""] * (width - len(words)) for words in tokenized]
    return _hash_windows(
        Bags(hash_strings(list(chain.from_iterable(padded))), _lengths(padded)), width
    )


def character_shingles(texts: Sequence[str], width: int) -> Bags:
    """Hash every n-gram of ``width`` code points in single-line texts.

    Shorter texts are padded to one shingle.
    """
    padded = [text.ljust(width, "\n") for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return _hash_windows(Bags(code_points.astype(np.uint64), _lengths(padded)), width)


def _lengths(sequences: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, sequences), np.int64, len(sequences))


def _hash_windows(symbols: Bags, width: int) -> Bags:
    """Hash all sliding windows by repeated doubling, then drop those that cross a text boundary."""
    hashes, current_width = symbols.items, 1
    for multiplier in odd_constants((width - 1).bit_length()):
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        current_width += step
    valid_mask = np.ones(len(symbols.items), bool)
    valid_mask[sizes_to_offsets(symbols.sizes)[1:, None] - np.arange(1, width)] = False
    return Bags(mix64(hashes[valid_mask[: len(hashes)]]), symbols.sizes - (width - 1))
