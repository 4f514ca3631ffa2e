"""Test nearest-neighbour search against a brute-force NumPy implementation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, make_df, rows
from tillflow.llm.centroids import CentroidGraph
from tillflow.llm.neighbours import IndexSettings, build_index, search
from tillflow.llm.plans import nearest_embeddings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    records: list[tuple], query_ids: list[int], k: int = 10
) -> list[tuple]:
    ids = np.array([r[0] for r in records])
    points = np.array([r[1] for r in records], np.float64)
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[ids == query_id]) ** 2).sum(axis=1))
        nearest = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id][
            :k
        ]
        for rank, row in enumerate(nearest, 1):
            neighbours.append((query_id, rank, int(ids[row]), float(distances[row])))
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    exact_distances = {row[::2]: row[3] for row in expected}
    hits = [
        (row[3], exact_distances[row[::2]])
        for row in actual
        if row[::2] in exact_distances
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(math.isclose(*distances, rel_tol=1e-12) for distances in hits)
    return len(hits) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 4 * rng.normal(size=(40, 12))
    return (
        centres[rng.integers(40, size=count)] + rng.normal(size=(count, 12))
    ).astype("f4")


def test_recall_on_sample_embeddings(spark, large_shop):
    records = large_shop.rows("SELECT vec_id, embedding FROM embeddings")
    expected = brute_force_neighbours(
        records, [vec_id for vec_id, _ in records if vec_id % 100 == 0]
    )
    assert recall(rows(nearest_embeddings(spark, large_shop.folder)), expected) >= 0.9


def test_heavily_duplicated_vector_is_searched_across_all_its_pages(spark):
    points = make_clustered_vectors(3000)
    points[::3] = points[0]
    records = list(enumerate(points.tolist()))
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, records)
    index = build_index(
        vectors_df, settings=IndexSettings(1000, sample_per_list=10, page_size=64)
    )
    actual = rows(search(index, vectors_df.filter("vec_id % 10 = 0")))
    expected = brute_force_neighbours(records, list(range(0, 3000, 10)))

    assert recall(actual, expected) >= 0.9 and index.recall >= 0.9
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]
    assert index.vectors.count() == 3000 < index.bounds[-1] <= 4 * 3000
    mean_lists_probed = np.mean(
        [len(index.router.route(point, 10)) for point in points[1:300:3]]
    )
    assert mean_lists_probed < 0.2 * len(index.router.graph.points)


def test_inverted_lists_are_balanced_and_graph_finds_nearest_centroids():
    points = make_clustered_vectors(4000).astype(np.float64)
    points[:2000] = points[0] + 0.01 * np.random.default_rng(1).normal(size=(2000, 12))
    graph = CentroidGraph(points, 100)
    assert graph.sizes.sum() == 4000 and graph.sizes.max() <= 4 * 40

    queries = points[::40]
    nearest = ((queries[:, None] - graph.points) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        np.mean([graph.search(query, 16)[0][0] for query in queries] == nearest) >= 0.95
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (-4, [2.0**100, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    records = [
        *valid_rows,
        valid_rows[0],
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    conflicting_columns = {
        name: lit(name) for name in ("lists", "page", "score", "query_id", "task")
    }
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, records).withColumns(
        conflicting_columns
    )
    neighbours_df = search(build_index(vectors_df), vectors_df)
    assert_same_rows(
        rows(neighbours_df), brute_force_neighbours(valid_rows, [-4, 1, 2, 3])
    )


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    for records in ([], [(0, [1.0])]):
        vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, records)
        assert rows(search(build_index(vectors_df), vectors_df)) == []
