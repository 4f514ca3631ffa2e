"""Approximate matching of word sequences within a bounded edit distance.

If a pattern occurs with at most k word insertions, deletions or substitutions, at least one of its
k + 1 disjoint pieces must match exactly. Exact piece hits therefore locate every candidate. Only
these are verified, using Myers' bit-parallel edit distance ("A fast bit-vector algorithm for
approximate string matching based on dynamic programming", 1999).

Templated patterns share pieces, so a common phrase can hit thousands of them. A vectorized filter
prunes these hits: a match requires all but k of the pattern's words to appear around the hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from tillflow.llm.arrays import (
    RaggedArray,
    find_sorted,
    slice_by_size,
    ragged_arange,
    find_run_bounds,
)
from tillflow.llm.words import extend_hashes

_PREFILTER_BITS = 22
_WINDOWS_PER_BATCH = _WORDS_AT_ONCE = 1 << 16


def closest_occurrence(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of `text`, and its earliest end offset.

    `pattern` must be non-empty.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    # Bit i of vp/vn marks a +1/-1 vertical delta from row i to i + 1 in the current DP column.
    # Likewise, hp/hn mark horizontal deltas and d0 marks zero diagonal deltas.
    vp, vn, distance = mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | mask & ~(d0 | vp), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        vp = mask & (hn << 1 | ~(d0 | hp << 1))
        vn = mask & hp << 1 & d0
        best = min(best, (distance, end))
    return best


class Match(NamedTuple):
    """The best match of a pattern in a text. `end` is an exclusive word offset."""

    text: int
    pattern: int
    distance: int
    end: int


class _PatternBloomFilters:
    """Bloom filters over each pattern's words, with one byte per word and no false negatives."""

    def __init__(self, patterns: RaggedArray):
        self._starts = patterns.bounds
        self._lengths = patterns.lengths
        self._marks = np.zeros(len(patterns.values), np.uint8)
        np.bitwise_or.at(
            self._marks, *self._byte_and_bit(patterns.owners, patterns.values)
        )

    def _byte_and_bit(
        self, pattern: np.ndarray, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        offset = (word_hashes >> 33).view(np.int64) * self._lengths[pattern] >> 31
        return self._starts[pattern] + offset, np.uint8(1) << (
            word_hashes.astype(np.uint8) & 7
        )

    def least_edits(self, pattern: np.ndarray, passages: RaggedArray) -> np.ndarray:
        """Return a lower bound on the edits needed to match each pattern in its paired passage."""
        byte_idx, bit_mask = self._byte_and_bit(
            np.repeat(pattern, passages.lengths), passages.values
        )
        return (
            self._lengths[pattern]
            - RaggedArray(self._marks[byte_idx] & bit_mask > 0, passages.bounds).sums()
        )


def _merge_windows(windows: Iterable[list[int]]) -> dict[int, list[tuple[int, int]]]:
    """Merge one text's overlapping windows per pattern. Input must be sorted by hit position."""
    spans_by_pattern: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for _, pattern, start, stop in windows:
        merged = spans_by_pattern[pattern]
        while merged and merged[-1][1] >= start:
            overlapping = merged.pop()
            start = min(start, overlapping[0])
            stop = max(stop, overlapping[1])
        merged.append((start, stop))
    return spans_by_pattern


class PieceIndex:
    """Index of word-hash patterns. Each pattern's `max_edits` must be less than its length."""

    def __init__(self, patterns: RaggedArray, max_edits: np.ndarray):
        self._patterns = patterns
        self._budgets = max_edits
        piece_indices = ragged_arange(np.zeros_like(max_edits), max_edits + 1)
        pattern_idx = piece_indices.owners
        pattern_len = patterns.lengths[pattern_idx]
        num_pieces = max_edits[pattern_idx] + 1
        offset = piece_indices.values * pattern_len // num_pieces
        piece_len = (piece_indices.values + 1) * pattern_len // num_pieces - offset
        self._longest = int(piece_len.max(initial=0))
        self._lengths = set(np.unique(piece_len).tolist())

        starts = patterns.bounds[pattern_idx] + offset
        hashes = patterns.values[starts]
        for step in range(1, self._longest):
            active = np.flatnonzero(piece_len > step)
            hashes[active] = extend_hashes(
                hashes[active], patterns.values[starts[active] + step]
            )
        order = np.argsort(hashes)
        bounds = find_run_bounds(hashes[order])
        self._hashes = hashes[order[bounds[:-1]]]
        # Each posting holds a piece's pattern and how far a match can extend before and after a hit.
        postings = np.column_stack(
            [
                pattern_idx,
                offset + max_edits[pattern_idx],
                pattern_len - offset + max_edits[pattern_idx],
            ]
        )
        self._pieces = RaggedArray(postings[order], bounds)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._hashes >> (64 - _PREFILTER_BITS)] = True
        self._vocabularies = _PatternBloomFilters(patterns)

    def _hits(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return `(position, distinct piece index)` rows for exact hits, sorted by position."""
        hits = [np.empty((0, 2), np.int64)]
        ngram_hashes = word_hashes
        for length in range(1, self._longest + 1):
            if length > 1:
                ngram_hashes = extend_hashes(
                    ngram_hashes[:-1], word_hashes[length - 1 :]
                )
            if length in self._lengths:
                positions = np.flatnonzero(
                    self._sieve[(ngram_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
                )
                piece_idx = find_sorted(self._hashes, ngram_hashes[positions])
                hits.append(np.column_stack([positions, piece_idx])[piece_idx >= 0])
        all_hits = np.concatenate(hits)
        return all_hits[np.argsort(all_hits[:, 0])]

    def _windows(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield batches of `(text, pattern, start, stop)` candidate windows around piece hits."""
        positions, pieces = self._hits(texts.values).T
        text_indices = np.searchsorted(texts.bounds, positions, side="right") - 1
        posting_starts = self._pieces.bounds[pieces]
        posting_counts = self._pieces.bounds[pieces + 1] - posting_starts
        for batch in slice_by_size(posting_counts, _WINDOWS_PER_BATCH):
            posting_idx = ragged_arange(posting_starts[batch], posting_counts[batch])
            pattern, before, after = self._pieces.values[posting_idx.values].T
            text = text_indices[batch][posting_idx.owners]
            position = positions[batch][posting_idx.owners]
            start = np.maximum(position - before, texts.bounds[text])
            stop = np.minimum(position + after, texts.bounds[text + 1])
            yield np.column_stack([text, pattern, start, stop])

    def _promising_windows(self, texts: RaggedArray) -> Iterator[list[int]]:
        for windows in self._windows(texts):
            for batch in slice_by_size(windows[:, 3] - windows[:, 2], _WORDS_AT_ONCE):
                _, pattern, start, stop = windows[batch].T
                positions = ragged_arange(start, stop - start)
                passages = RaggedArray(texts.values[positions.values], positions.bounds)
                min_edits = self._vocabularies.least_edits(pattern, passages)
                yield from windows[batch][min_edits <= self._budgets[pattern]].tolist()

    def matches(self, texts: RaggedArray) -> Iterator[Match]:
        """Yield the best match for each text and pattern, if within the pattern's edit limit."""
        for text, windows in groupby(self._promising_windows(texts), itemgetter(0)):
            text_start = int(texts.bounds[text])
            for pattern, spans in _merge_windows(windows).items():
                pattern_hashes = self._patterns.row(pattern).tolist()
                candidates = []
                for start, stop in spans:
                    distance, end = closest_occurrence(
                        pattern_hashes, texts.values[start:stop].tolist()
                    )
                    candidates.append((distance, start - text_start + end))
                if min(candidates)[0] <= self._budgets[pattern]:
                    yield Match(text, pattern, *min(candidates))
