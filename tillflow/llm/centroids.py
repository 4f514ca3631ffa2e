"""In-memory part of the nearest-neighbour index: balanced centroids and their search graph."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import RaggedArray, lengths_to_bounds
from tillflow.llm.vectors import chunk_slices, squared_distances

_SPLIT_PASSES, _POLISH_PASSES = 6, 3
_GRAPH_DEGREE, _ENTRY_POINTS = 16, 32


def _split_balanced(points: np.ndarray, num_clusters: int) -> Iterator[np.ndarray]:
    """Cluster points with bisecting k-means, splitting by rank to keep cluster sizes equal."""
    if num_clusters == 1:
        yield points
        return
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _split_balanced(left, num_clusters // 2)
    yield from _split_balanced(right, num_clusters - num_clusters // 2)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and squared distances of each point's `k` nearest centroids."""
    k = min(k, len(centroids))
    indices = np.empty((len(points), k), np.int64)
    sq_distances = np.empty((len(points), k))
    for chunk in chunk_slices(len(points), len(centroids)):
        distances = squared_distances(points[chunk], centroids)
        for rank in range(k):
            nearest = np.arange(len(distances)), distances.argmin(axis=1)
            indices[chunk, rank], sq_distances[chunk, rank] = (
                nearest[1],
                distances[nearest],
            )
            distances[nearest] = np.inf
    return indices, sq_distances


class CentroidGraph:
    """Nearest-neighbour graph over about `num_lists` centroids of a sample's balanced clusters.

    Dense regions get proportionally more centroids. `sizes` holds the number of sample points
    assigned to each centroid, which is never zero.
    """

    def __init__(self, sample: np.ndarray, num_lists: int):
        centroids = np.array(
            [cluster.mean(axis=0) for cluster in _split_balanced(sample, num_lists)]
        )
        for _ in range(_POLISH_PASSES + 1):
            used_ids, labels, self.sizes = np.unique(
                _find_nearest_centroids(sample, centroids, 1)[0][:, 0],
                return_inverse=True,
                return_counts=True,
            )
            self.points = centroids[used_ids]
            centroids = np.column_stack(
                [np.bincount(labels, coords) / self.sizes for coords in sample.T]
            )
        # Link all centroids in a ring to keep the graph connected when clusters are far apart.
        adjacency = [{(node + 1) % len(used_ids)} for node in range(len(used_ids))]
        for node, nearest in enumerate(
            _find_nearest_centroids(self.points, self.points, _GRAPH_DEGREE + 1)[0]
        ):
            for neighbour in nearest.tolist():
                adjacency[node].add(neighbour)
                adjacency[neighbour].add(node)
        self._links = [np.array(sorted(neighbours)) for neighbours in adjacency]

    def search(
        self, query: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search best-first for the `beam_width` nearest centroids; return IDs and distances."""
        visited = np.zeros(len(self.points), bool)
        candidates = np.arange(
            0, len(self.points), len(self.points) // _ENTRY_POINTS + 1
        )
        frontier: list[tuple[float, int]] = []
        best: list[tuple[float, int]] = []
        while True:
            visited[candidates] = True
            sq_distances = ((self.points[candidates] - query) ** 2).sum(axis=1)
            for sq_distance, node in zip(sq_distances.tolist(), candidates.tolist()):
                if len(best) < beam_width or sq_distance < -best[0][0]:
                    heapq.heappush(frontier, (sq_distance, node))
                    heap_insert = (
                        heapq.heappush if len(best) < beam_width else heapq.heapreplace
                    )
                    heap_insert(best, (-sq_distance, node))
            if not frontier or frontier[0][0] > -best[0][0]:
                neg_sq_distances, nodes = zip(*sorted(best, reverse=True))
                return np.array(nodes), np.sqrt(-np.array(neg_sq_distances))
            neighbours = self._links[heapq.heappop(frontier)[1]]
            candidates = neighbours[~visited[neighbours]]


@dataclass(frozen=True)
class PostingListRouter:
    """Assign vectors to posting lists and select the lists to probe for a query.

    A vector is assigned to its nearest centroid and to others within `boundary_ratio` times that
    distance, up to `replicas` in total. Of the `probes` lists found by graph search, a query reads
    those within `probe_ratio` times the distance to the nearest one.
    """

    graph: CentroidGraph
    replicas: int
    boundary_ratio: float
    probes: int = 1
    probe_ratio: float = np.inf

    def homes(self, points: np.ndarray) -> RaggedArray:
        """Return the posting list IDs assigned to each vector."""
        list_ids, sq_distances = _find_nearest_centroids(
            points, self.graph.points, self.replicas
        )
        within_ratio = ~(sq_distances > sq_distances[:, :1] * self.boundary_ratio**2)
        return RaggedArray(
            list_ids[within_ratio], lengths_to_bounds(within_ratio.sum(axis=1))
        )

    def route(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the posting list IDs to probe, always enough to cover `k` other vectors."""
        list_ids, distances = self.graph.search(query, max(self.probes, k + 1))
        is_required = lengths_to_bounds(self.graph.sizes[list_ids])[:-1] <= k
        return list_ids[is_required | (distances / self.probe_ratio <= distances[0])]
