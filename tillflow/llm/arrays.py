"""Vectorized conversion of batches of variable-length values between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Bytes of text a task processes at a time. Temporary arrays use about 20x as much memory.
SLICE_BYTES = 4 << 20

_VARINT_LIMITS = 1 << np.arange(7, 63, 7)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View a string or binary column without nulls as rows of `dtype` values."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at `index`."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), np.result_type(self.values, np.int64))
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def ended_with(self, value: int) -> RaggedArray:
        """Return a copy with `value` appended to each row."""
        values = np.insert(self.values, self.bounds[1:], value)
        return RaggedArray(values, self.bounds + np.arange(len(self.bounds)))


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Build rows of consecutive integers with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return RaggedArray(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
    )


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds `limit` by at most one item."""
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_bounds(lengths_to_bounds(sizes)[:-1] // limit))
    )


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_varints(rows: RaggedArray) -> pa.Array:
    """Encode each row of non-negative integers as LEB128 varints (seven bits per byte)."""
    values = rows.values.astype(np.int64)
    offsets = lengths_to_bounds(
        np.searchsorted(_VARINT_LIMITS, values, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values
        remaining = np.flatnonzero(values > 127)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
        data[positions - 1] |= 128
    return RaggedArray(data, offsets[rows.bounds]).to_binary()


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `to_varints` into a flat array of integers."""
    data = RaggedArray.from_binary(column).values
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    indices = np.arange(len(positions))
    while len(remaining := np.flatnonzero(data[positions - 1] > 127)):
        indices = indices[remaining]
        positions = positions[remaining] - 1
        values[indices] = values[indices] << 7 | data[positions] & 127
    return values


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each exceeds `limit` bytes by at most one row.

    `column` holds either the string or binary data to measure, or each row's size in bytes.
    """
    for batch in batches:
        sizes = batch[column]
        sizes = sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes)
        yield from (
            batch[chunk]
            for chunk in slice_by_size(sizes.fill_null(0).to_numpy(), limit)
        )
