"""Detecting and collapsing periodic runs: consecutive repetitions of a word sequence.

Crawler loops and degenerate model output produce such runs, with periods from one word to
thousands. A dictionary of basic factors (Karp, Miller and Rosenberg, 1972) ranks every span of
1, 2, 4, ... words by the pair of ranks of its halves. Ranks are exact identifiers, not hashes.

A run is detected at the level where ``width / 2 < period <= width``. Its first factor occurs twice
more within twice the width, in an arithmetic progression whose step is the period. Factors that
occur only once in their text are pruned, so ordinary prose finishes after a few levels, and the
worst case takes one sort per level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.shingles import run_starts
from forecourt.llm.tables import with_struct_fields
from forecourt.llm.tasks import apply_to_text, sizes_to_offsets, split_words
from forecourt.operators.frames import require_columns

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class RunThresholds:
    """A run must span at least ``min_repeats`` periods and at least ``min_words`` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError(
                "Only four repeats or more are sure to show as a progression."
            )


class _FactorLevel(NamedTuple):
    """Repeated factors of one width: their sorted positions and gaps to the next occurrence."""

    width: int
    places: np.ndarray
    gaps: np.ndarray


def with_periodic_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds(), keep_spacing: bool = False
) -> DataFrame:
    """Add each text's periodic ``runs``, and a ``collapsed`` text with one period of each run.

    A run is a maximal periodic span of words, described by its zero-based ``start``, ``length`` and
    smallest ``period``. Runs may overlap or nest, and are sorted by start and then period.
    ``collapsed`` drops the words after the first period of each run and joins the rest with single
    spaces. Words are split on ASCII whitespace and compared exactly.

    A null or blank text has no runs and collapses to ''. There is no limit on text or period
    length. Rows are processed independently without a shuffle, so ids may be null or duplicated,
    and empty input returns no rows. Existing ``runs`` and ``collapsed`` columns are replaced; all
    others are preserved.

    Args:
        keep_spacing: Remove only the dropped words and the whitespace before each. Other bytes,
            including line breaks and indentation, are preserved; a text without runs is unchanged.
    """
    require_columns(docs, ["text"], "the documents")
    kernel = partial(collapse_runs, rule=rule, keep_spacing=keep_spacing)
    return with_struct_fields(
        docs, apply_to_text(docs.sparkSession, kernel, _RESULT_SCHEMA, _SLICE_BYTES)
    )


def collapse_runs(
    texts: pa.Array, rule: RunThresholds, keep_spacing: bool = False
) -> pa.StructArray:
    """Compute the columns added by :func:`with_periodic_runs` for one batch of texts."""
    words, text_indices = split_words(texts)
    encoded_words = words.dictionary_encode()
    # Symbols are unique to each text, so a factor that spans two texts can never repeat.
    symbols = (
        text_indices * len(encoded_words.dictionary) + encoded_words.indices.to_numpy()
    )
    starts, lengths, periods = _find_runs(symbols, rule)

    coverage_deltas = np.bincount(starts + periods, minlength=len(words) + 1)
    coverage_deltas -= np.bincount(starts + lengths, minlength=len(words) + 1)
    keep_mask = coverage_deltas.cumsum()[:-1] == 0

    def group_by_text(values: pa.Array, parent_indices: np.ndarray) -> pa.ListArray:
        sizes = np.bincount(parent_indices, minlength=len(texts))
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)

    relative_starts = starts - text_indices.searchsorted(text_indices[starts])
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)
    if keep_spacing:
        collapsed = _remove_words(texts, keep_mask)
    else:
        retained_words = group_by_text(words.filter(keep_mask), text_indices[keep_mask])
        collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays(
        [group_by_text(runs, text_indices[starts]), collapsed], ["runs", "collapsed"]
    )


def _remove_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove the words where ``keep_mask`` is false. The first word of each text must be kept."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    offsets = sizes_to_offsets(list(map(len, text_bytes)))
    in_word = ~np.isin(data, list(b" \t\n\v\f\r"))
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    byte_mask = np.append(keep_mask, True).repeat(
        np.diff(word_ends, prepend=0, append=len(data))
    )
    buffers = map(pa.py_buffer, (sizes_to_offsets(byte_mask)[offsets], data[byte_mask]))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)


def _find_runs(symbols: np.ndarray, rule: RunThresholds) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, sorted by start and then period."""
    runs = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *map(_extend_candidates, _iter_basic_factors(symbols)),
        ]
    )
    _, lengths, periods = runs
    runs = runs[:, lengths >= np.maximum(rule.min_words, rule.min_repeats * periods)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_basic_factors(symbols: np.ndarray) -> Iterator[_FactorLevel]:
    """Yield each level of the dictionary of basic factors until no factor repeats."""
    positions = np.arange(len(symbols))
    keys = symbols
    width = 1
    while len(positions):
        order = keys.argsort(kind="stable")
        is_first = run_starts(keys[order])
        earlier = order[:-1][~is_first[1:]]
        later = order[1:][~is_first[1:]]

        ranks = np.empty_like(positions)
        gaps = np.zeros_like(positions)
        ranks[order] = is_first.cumsum()
        gaps[earlier] = positions[later] - positions[earlier]
        is_repeated = gaps > 0
        is_repeated[later] = True
        positions = positions[is_repeated]
        ranks = ranks[is_repeated]
        yield _FactorLevel(width, positions, gaps[is_repeated])

        rank_by_position = np.zeros(len(symbols) + 1, np.int64)
        rank_by_position[positions] = ranks
        right_ranks = rank_by_position[positions + width]
        keys = (ranks * len(rank_by_position) + right_ranks)[right_ranks > 0]
        positions = positions[right_ranks > 0]
        width = 2 * width


def _find_candidate_runs(level: _FactorLevel) -> np.ndarray:
    """Find factors that start three evenly spaced occurrences, with a period new to this level."""
    width, positions, gaps = level
    candidates = np.flatnonzero((2 * gaps > width) & (gaps <= width))
    successors = positions.searchsorted(positions[candidates] + gaps[candidates])
    return candidates[gaps[successors] == gaps[candidates]]


def _extend_candidates(level: _FactorLevel) -> np.ndarray:
    """Extend each candidate in both directions and deduplicate the resulting runs.

    A factor is at least one period long, so within a run its next occurrence is exactly one period
    later. The run therefore extends as far as adjacent factors have the same gap.
    """
    width, positions, gaps = level
    is_boundary = run_starts(gaps) | run_starts(positions - np.arange(len(positions)))
    bounds = np.append(np.flatnonzero(is_boundary), len(positions))
    segments = np.unique(bounds.searchsorted(_find_candidate_runs(level), side="right"))
    first = bounds[segments - 1]
    last = bounds[segments] - 1
    return np.array([positions[first], last - first + gaps[first] + width, gaps[first]])
