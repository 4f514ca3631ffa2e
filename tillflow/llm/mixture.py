"""Deficit round-robin scheduling of token queues, with random access to any window.

Each window visits the queues in order. A queue's deficit grows by its share of the remaining
capacity; it emits the integer part as tokens and carries the fraction over to the next window.
Capacity unused by an empty queue goes to later queues, so every window but the last is full.

Summing this recurrence shows that a queue's state depends only on the cumulative capacity offered
to it. Each task can therefore compute its starting deficits without waiting for earlier tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillflow.llm.arrays import ragged_arange, find_run_bounds

# Shares are fixed-point numbers, so that the arithmetic is exact for any number of tokens.
SHARE_BITS = 31


class QueueAllocation(NamedTuple):
    """A queue's `share` of remaining capacity, its `tokens`, and later queues' total (`behind`)."""

    queue: int
    share: int
    tokens: int
    behind: int

    def sent(self, capacity: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted, given the cumulative capacity offered."""
        high = capacity >> SHARE_BITS
        low = capacity & ((1 << SHARE_BITS) - 1)
        quota = high * self.share + ((low * self.share) >> SHARE_BITS)
        return np.minimum(np.maximum(quota, capacity - self.behind), self.tokens)


class Pieces(NamedTuple):
    """Segments of token spans: span index, start in the span, length, target window and offset."""

    stretch: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray
    offset: np.ndarray


class MixtureSchedule:
    """Maps tokens to window positions for queues of the given `sizes`, mixed by `weights`."""

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        if window < 1 or any(weight <= 0 for weight in weights):
            raise ValueError("the window and all weights must be positive")
        self.window = window
        self.total = sum(sizes)
        self.turns: list[QueueAllocation] = []
        exact_weights = [Fraction(weight) for weight in weights]
        remaining_tokens = self.total
        remaining_weight = sum(exact_weights)
        # Order queues by when they run out, so the others can share their unused capacity.
        for queue in sorted(
            range(len(sizes)), key=lambda queue: sizes[queue] / exact_weights[queue]
        ):
            remaining_tokens -= sizes[queue]
            share = round(exact_weights[queue] / remaining_weight * (1 << SHARE_BITS))
            self.turns.append(
                QueueAllocation(queue, share, sizes[queue], remaining_tokens)
            )
            remaining_weight -= exact_weights[queue]

    def _turns_to(self, queue: int) -> Iterator[QueueAllocation]:
        for allocation in self.turns:
            yield allocation
            if allocation.queue == queue:
                return

    def _sent_before(
        self, queue: int, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted before each window by this queue and by all earlier queues."""
        capacity = np.minimum(windows * self.window, self.total)
        preceding_tokens = queue_tokens = np.zeros_like(capacity)
        for allocation in self._turns_to(queue):
            preceding_tokens = preceding_tokens + queue_tokens
            queue_tokens = allocation.sent(capacity - preceding_tokens)
        return queue_tokens, preceding_tokens

    def _window_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Find the window containing each queue position by bitwise binary search."""
        windows = np.zeros_like(positions)
        for bit in reversed(range((self.total // self.window).bit_length())):
            candidates = windows + (1 << bit)
            windows = np.where(
                self._sent_before(queue, candidates)[0] <= positions,
                candidates,
                windows,
            )
        return windows

    def cut(self, queue: int, starts: np.ndarray, lengths: np.ndarray) -> Pieces:
        """Split non-empty spans of a queue at window boundaries, preserving input order."""
        first_windows = self._window_of(queue, starts)
        window_counts = self._window_of(queue, starts + lengths - 1) - first_windows + 1
        # For spans with less than one token per window, enumerate tokens instead of windows.
        is_sparse = window_counts > lengths
        steps = ragged_arange(
            np.where(is_sparse, starts, first_windows),
            np.minimum(window_counts, lengths),
        )
        span_idx, windows = steps.owners, steps.values
        windows[is_sparse[span_idx]] = self._window_of(
            queue, windows[is_sparse[span_idx]]
        )
        run_starts = find_run_bounds(span_idx, windows)[:-1]
        span_idx = span_idx[run_starts]
        windows = windows[run_starts]

        turn_start, preceding_before = self._sent_before(queue, windows)
        turn_end, preceding_after = self._sent_before(queue, windows + 1)
        piece_start = np.maximum(turn_start, starts[span_idx])
        length = np.minimum(turn_end, (starts + lengths)[span_idx]) - piece_start
        offset = preceding_after - preceding_before + piece_start - turn_start
        pieces = Pieces(
            span_idx, piece_start - starts[span_idx], length, windows, offset
        )
        return Pieces(*(column[length > 0] for column in pieces))
