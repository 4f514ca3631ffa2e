"""Exact k-nearest-neighbour search between two bounded sets of vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import find_run_bounds

# Maximum number of elements in a temporary array.
MAX_CELLS_PER_CHUNK = 2_000_000

_NEIGHBOUR_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


class Vectors(NamedTuple):
    """Vector ids and a float64 matrix with one row per id."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch) -> Vectors:
        """Read the `vec_id` and `embedding` columns. Embeddings must have the same dimension."""
        values = np.asarray(pc.list_flatten(batch["embedding"]), np.float64)
        shape = (len(batch), len(values) // max(len(batch), 1))
        return cls(np.asarray(batch["vec_id"]), values.reshape(shape))

    def take(self, indices: np.ndarray | slice) -> Vectors:
        """Return the vectors selected by `indices`."""
        return Vectors(self.ids[indices], self.points[indices])


def chunk_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Split `num_rows` rows into slices sized for a temporary array with `num_cols` columns."""
    chunk_size = max(MAX_CELLS_PER_CHUNK // max(num_cols, 1), 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matmul: fast, but prone to cancellation error."""
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (other_points**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ other_points.T, 0)


def find_knn_candidates(
    queries: Vectors, candidates: Vectors, k: int
) -> Iterator[np.ndarray]:
    """Yield exact distances for all candidates that may be among a query's `k` nearest."""
    max_squared_norm = (candidates.points**2).sum(axis=1).max()
    for query_chunk in chunk_slices(len(queries.ids), len(candidates.ids)):
        ids, points = queries.take(query_chunk)
        is_self_match = ids[:, None] == candidates.ids
        approx_sq_dists = np.where(
            is_self_match, np.inf, squared_distances(points, candidates.points)
        )
        kth = min(k, len(candidates.ids)) - 1
        tolerance = 1e-12 * (max_squared_norm + (points**2).sum(axis=1))
        is_pruned = (
            approx_sq_dists
            > (np.partition(approx_sq_dists, kth)[:, kth] + tolerance)[:, None]
        )
        query_indices, candidate_indices = np.nonzero(~(is_pruned | is_self_match))
        for chunk in chunk_slices(len(query_indices), points.shape[1]):
            diffs = (
                points[query_indices[chunk]]
                - candidates.points[candidate_indices[chunk]]
            )
            columns = [
                ids[query_indices[chunk]],
                candidates.ids[candidate_indices[chunk]],
                np.sqrt((diffs**2).sum(1)),
            ]
            yield np.rec.fromarrays(columns, _NEIGHBOUR_DTYPE)


def _take_top_k_per_query(pairs: np.ndarray, k: int) -> np.ndarray:
    pairs = pairs[np.lexsort((pairs["vec_id"], pairs["score"], pairs["query_id"]))]
    pairs = pairs[find_run_bounds(pairs["query_id"], pairs["vec_id"])[:-1]]
    bounds = find_run_bounds(pairs["query_id"])
    return pairs[np.arange(len(pairs)) - np.repeat(bounds[:-1], np.diff(bounds)) < k]


def merge_nearest_neighbors(chunks: Iterable[np.ndarray], k: int) -> pa.RecordBatch:
    """Return each query's `k` nearest distinct candidates as `query_id`, `vec_id` and `score`."""
    buffer = [np.empty(0, _NEIGHBOUR_DTYPE)]
    pending_rows = 0
    for chunk in chunks:
        buffer.append(chunk)
        pending_rows += len(chunk)
        if pending_rows > MAX_CELLS_PER_CHUNK // 8:
            buffer = [_take_top_k_per_query(np.concatenate(buffer), k)]
            pending_rows = 0
    top_k = _take_top_k_per_query(np.concatenate(buffer), k)
    return pa.record_batch({name: top_k[name] for name in _NEIGHBOUR_DTYPE.names})
