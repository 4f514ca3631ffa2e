"""Approximate nearest neighbour search over balanced posting lists (Chen et al., "SPANN", 2021).

Centroids are fitted to a bounded sample. Each vector is assigned to its nearest centroid's list
and replicated to a few more if it is near a boundary. The lists are concatenated and partitioned
into equal-sized pages, so a list of any length is scanned in full by as many tasks as needed.
Queries are shuffled to the pages of the lists they probe. The probe count is tuned against
brute-force search at build time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillflow.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    ragged_arange,
    find_run_bounds,
)
from tillflow.llm.centroids import CentroidGraph, PostingListRouter
from tillflow.llm.cluster import ship_library, store
from tillflow.llm.vectors import (
    Vectors,
    find_knn_candidates,
    merge_nearest_neighbors,
    squared_distances,
)
from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import top_per_key

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    Centroids are fitted to at most `sample_size` vectors, with one centroid per `sample_per_list`.
    Brute-force results for `tuning_queries` vectors are used to tune for `target_recall`. A task
    holds one page of about `page_size` postings and at most about as many queries.
    """

    sample_size: int = 65_536
    sample_per_list: int = 32
    replicas: int = 4
    boundary_ratio: float = 1.1
    tuning_queries: int = 256
    target_recall: float = 0.98
    page_size: int = 8192


@dataclass(frozen=True)
class NeighbourIndex:
    """Stored `vectors` with their posting `lists`, list offsets (`bounds`) and tuning `recall`."""

    vectors: DataFrame
    router: PostingListRouter | None
    bounds: np.ndarray
    page_size: int
    recall: float


def filter_valid_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return `vec_id` and `embedding` for the rows that are valid for search.

    Drops rows with a null id and vectors that are null, are all zero, contain a null or non-finite
    value, or do not match `dimension` (by default the most common one). Rows are deduplicated by
    id, keeping the vector that sorts first.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid = df.select(col("vec_id").cast("bigint"), vector).filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    if dimension is None:
        dimension = valid.agg(mode(F.size(vector), deterministic=True)).first()[0]
    matching_dimension = valid.filter(F.size(vector) == lit(dimension))
    return matching_dimension.groupBy("vec_id").agg(F.min(vector).alias("embedding"))


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> Vectors:
    sort_key = xxhash64(lit(seed), "vec_id")
    return Vectors.read(vectors.orderBy(sort_key, "vec_id").limit(size).toArrow())


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_per_key(candidates.distinct(), ["query_id"], k, "score", "vec_id")
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def find_exact_neighbours(vectors: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Search all valid vectors by brute force for a batch of queries. Output matches `search`."""
    ship_library(vectors.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (
            find_knn_candidates(queries, Vectors.read(batch), k) for batch in batches
        )
        yield merge_nearest_neighbors(chain.from_iterable(candidates), k)

    return _rank_top_k(vectors.mapInArrow(search_partition, _NEIGHBOUR_SCHEMA), k)


def _tune_router(
    router: PostingListRouter,
    queries: Vectors,
    ground_truth: pa.Table,
    k: int,
    target_recall: float,
) -> tuple[PostingListRouter, float]:
    """Tune the probe count and ratio against the ground truth. Return the router and its recall."""
    query_idx = pc.index_in(ground_truth["query_id"], pa.array(queries.ids)).to_numpy()
    assignments = router.homes(Vectors.read(ground_truth).points)
    distances = np.sqrt(squared_distances(queries.points, router.graph.points))
    required_distances = np.minimum.reduceat(
        distances[query_idx[assignments.owners], assignments.values],
        assignments.bounds[:-1],
    )
    ratios = (required_distances + 1e-9) / (distances.min(axis=1)[query_idx] + 1e-9)
    ranks = [
        (distances[query] <= distance).sum()
        for query, distance in zip(query_idx, required_distances)
    ]
    # Split the allowed recall loss evenly between the ratio, the probe count and the graph search.
    ratio, probes = np.quantile(
        [ratios, ranks], (2 + target_recall) / 3, axis=1, method="higher"
    )
    router = replace(router, probes=int(probes), probe_ratio=ratio * (1 + 1e-6))
    while True:
        is_probed = np.zeros(distances.shape, bool)
        for i, point in enumerate(queries.points):
            is_probed[i, router.route(point, k)] = True
        hits = (
            RaggedArray(
                is_probed[query_idx[assignments.owners], assignments.values],
                assignments.bounds,
            ).sums()
            > 0
        )
        if hits.mean() >= target_recall or router.probes >= distances.shape[1]:
            return router, float(hits.mean())
        router = replace(router, probes=2 * router.probes + 1)


def build_index(
    df: DataFrame, k: int = 10, settings: IndexSettings = IndexSettings()
) -> NeighbourIndex:
    """Index the rows that pass `filter_valid_vectors`, if any, and tune for `k` neighbours."""
    vectors = store(filter_valid_vectors(df))
    sample = _sample_vectors(vectors, settings.sample_size, seed=0)
    if not len(sample.ids):
        return NeighbourIndex(
            vectors, None, lengths_to_bounds([]), settings.page_size, 1.0
        )
    graph = CentroidGraph(
        sample.points, -(-len(sample.ids) // settings.sample_per_list)
    )
    router = PostingListRouter(graph, settings.replicas, settings.boundary_ratio)
    recall = 1.0

    queries = _sample_vectors(vectors, settings.tuning_queries, seed=1)
    ground_truth = vectors.join(
        broadcast(find_exact_neighbours(vectors, queries, k)), "vec_id"
    ).toArrow()
    if len(ground_truth):
        router, recall = _tune_router(
            router, queries, ground_truth, k, settings.target_recall
        )
    broadcast_router = df.sparkSession.sparkContext.broadcast(router)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = broadcast_router.value.homes(Vectors.read(batch).points)
            yield batch.append_column(
                "lists",
                pa.ListArray.from_arrays(assignments.bounds, assignments.values),
            )

    assigned = store(
        vectors.mapInArrow(
            assign_lists, f"{vectors.schema.toDDL()}, lists array<bigint>"
        )
    )
    list_counts = (
        assigned.select(explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .toArrow()
    )
    sizes = np.zeros(len(graph.points), np.int64)
    sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    return NeighbourIndex(
        assigned, router, lengths_to_bounds(sizes), settings.page_size, recall
    )


def _build_postings(index: NeighbourIndex) -> DataFrame:
    """Return one row per vector and posting list, hash-partitioned across that list's pages."""
    bounds, page_size = index.bounds, index.page_size

    def assign_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = batch["list"].to_numpy()
            positions = (
                bounds[list_ids] + batch["draw"].to_numpy() % np.diff(bounds)[list_ids]
            )
            yield batch.append_column("page", pa.array(positions // page_size))

    partition_columns = [
        xxhash64("vec_id").alias("draw"),
        explode("lists").alias("list"),
    ]
    postings = index.vectors.select("vec_id", "embedding", *partition_columns)
    return postings.mapInArrow(
        assign_pages, f"{postings.schema.toDDL()}, page bigint"
    ).drop("draw")


def _route_queries(index: NeighbourIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return one row per query and probed `page`, with the `lists` to search on that page."""
    bounds, page_size = index.bounds, index.page_size
    broadcast_router = queries.sparkSession.sparkContext.broadcast(index.router)

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        routes = [
            np.sort(broadcast_router.value.route(point, k))
            for point in Vectors.read(batch).points
        ]
        list_ids = RaggedArray(
            np.concatenate(routes), lengths_to_bounds([len(route) for route in routes])
        )
        first_pages = bounds[list_ids.values] // page_size
        pages = ragged_arange(
            first_pages,
            (bounds[list_ids.values + 1] - 1) // page_size - first_pages + 1,
        )
        query_idx = list_ids.owners[pages.owners]
        run_bounds = find_run_bounds(query_idx, pages.values)
        routed_queries = batch.take(query_idx[run_bounds[:-1]])
        routed_queries = routed_queries.append_column(
            "page", pa.array(pages.values[run_bounds[:-1]])
        )
        probed_lists = pa.ListArray.from_arrays(
            run_bounds, list_ids.values[pages.owners]
        )
        return routed_queries.append_column("lists", probed_lists)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                yield route_batch(batch.slice(start, _QUERIES_PER_BATCH))

    return queries.mapInArrow(
        route_partition, f"{queries.schema.toDDL()}, page bigint, lists array<bigint>"
    )


def _find_page_candidates(
    routed_queries: pa.Table, postings: pa.Table, k: int
) -> Iterator[np.ndarray]:
    queries = Vectors.read(routed_queries)
    vectors = Vectors.read(postings)
    list_ids = postings["list"].to_numpy()
    probed_lists = pc.list_flatten(routed_queries["lists"]).to_numpy()
    order = np.argsort(probed_lists)
    query_idx = pc.list_parent_indices(
        routed_queries["lists"].combine_chunks()
    ).to_numpy()[order]
    for start, stop in pairwise(find_run_bounds(probed_lists[order])):
        if len(members := np.flatnonzero(list_ids == probed_lists[order[start]])):
            yield from find_knn_candidates(
                queries.take(query_idx[start:stop]), vectors.take(members), k
            )


def search(index: NeighbourIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each valid query.

    Queries have `vec_id` and `embedding`, and never match the vector with their own id. The output
    has `query_id`, `rank` (from 1), `vec_id` and `score`, the exact Euclidean distance. Ties go to
    the lower id. If the index holds at most `k` other vectors, all of them are returned.
    """
    if index.router is None:
        return _rank_top_k(
            queries.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
        )

    def search_page(page_queries: pa.Table, postings: pa.Table) -> pa.Table:
        return pa.table(
            merge_nearest_neighbors(_find_page_candidates(page_queries, postings, k), k)
        )

    queries = filter_valid_vectors(queries, index.router.graph.points.shape[1])
    routed_queries = store(_route_queries(index, queries, k))
    # Replicate hot pages and salt their queries to bound the number of queries per replica.
    replica_counts = routed_queries.groupBy("page").agg(
        ceil(count("*") / index.page_size).alias("copies")
    )
    salted_key = struct("page", pmod(xxhash64("vec_id"), "copies").alias("copy")).alias(
        "task"
    )
    salted_queries = skew_join(routed_queries, replica_counts, "page").select(
        salted_key, *queries.columns, "lists"
    )
    replicated_postings = (
        skew_join(_build_postings(index), replica_counts, "page")
        .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        .select(struct("page", "copy").alias("task"), "vec_id", "embedding", "list")
    )
    pages = salted_queries.groupBy("task").cogroup(replicated_postings.groupBy("task"))
    return _rank_top_k(pages.applyInArrow(search_page, _NEIGHBOUR_SCHEMA), k)
