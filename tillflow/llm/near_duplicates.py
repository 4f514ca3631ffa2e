"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Documents with identical shingle sets collapse into one node. A multi-index Hamming join on the
nodes' MinHash signatures generates candidate pairs, which are verified on the full sets, so there
are no false positives. A match is missed only if its signature distance exceeds the index's radius.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    min_by,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from tillflow.llm import documents
from tillflow.llm.arrays import RaggedArray, find_sorted, ragged_arange, find_run_bounds
from tillflow.llm.cluster import broadcast_if_small, map_slices, store
from tillflow.llm.hamming_join import (
    estimate_block_count,
    get_bucket_members,
    find_leader_candidates,
    chunk_unresolved_buckets,
    find_remaining_candidates,
)
from tillflow.llm.signatures import HammingIndex, compute_shingle_sets
from tillflow.operators.graphs import connected_components
from tillflow.relational.joins import skew_join
from tillflow.sources.folders import Folder, temporary_folder


@dataclass(frozen=True)
class SimilaritySettings:
    """The minimum Jaccard similarity (`percent`) and the words per shingle (`shingle_words`).

    Text is split on ASCII whitespace, and only A to Z are lowercased.
    """

    percent: int = 80
    shingle_words: int = 5

    def linked(
        self, shingle_sets: RaggedArray, source: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return whether the source set meets the similarity threshold with each target set."""
        source_shingles = shingle_sets.row(source)
        target_sizes = shingle_sets.bounds[targets + 1] - shingle_sets.bounds[targets]
        positions = ragged_arange(shingle_sets.bounds[targets], target_sizes)
        overlap = RaggedArray(
            find_sorted(source_shingles, shingle_sets.values[positions.values]) >= 0,
            positions.bounds,
        ).sums()
        return 100 * overlap >= self.percent * (
            len(source_shingles) + target_sizes - overlap
        )


def _compute_fingerprints(
    texts: DataFrame, similarity: SimilaritySettings, index: HammingIndex
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "row_key": batch["row_key"],
            "n_shingles": shingle_sets.lengths,
            "digest": [xxh3_128_digest(shingle_sets.row(i)) for i in range(len(batch))],
            "signature": index.pack(index.signatures(shingle_sets)),
        }

    schema = (
        f"{documents.ROW_KEY_FIELD}, n_shingles bigint, digest binary, signature binary"
    )
    return map_slices(texts, fingerprint_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _find_spanning_edges(
    pairs: np.ndarray, members: pa.Table, similarity: SimilaritySettings
) -> pa.Table:
    """Verify a cell's candidate pairs and return a minimal edge set with the same connectivity."""
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    shingle_sets = RaggedArray.from_binary(members["shingles"], np.uint64)
    left, right = np.searchsorted(nodes, pairs[np.argsort(pairs[:, 0])]).T
    roots = np.arange(len(nodes))
    for start, stop in pairwise(find_run_bounds(left)):
        source, targets = left[start], right[start:stop]
        targets = targets[roots[targets] != roots[source]]
        should_merge = np.zeros(len(nodes), bool)
        should_merge[
            roots[targets[similarity.linked(shingle_sets, source, targets)]]
        ] = True
        roots[should_merge[roots]] = roots[source]
    is_merged = nodes[roots] != nodes
    return pa.table({"a": nodes[is_merged], "b": nodes[roots[is_merged]]})


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    scratch: Folder,
) -> DataFrame:
    """Return the verified edges (`a`, `b`), recomputing shingles only for candidate texts."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        return {"node": batch["node"], "shingles": shingle_sets.to_binary()}

    def verify_cell(cell: pa.Table, members: pa.Table) -> pa.Table:
        pairs = RaggedArray.from_binary(cell["pairs"], np.int64).values.reshape(-1, 2)
        return _find_spanning_edges(pairs, members, similarity)

    candidates = store(candidates, scratch)
    distinct_nodes = array_distinct(flatten(collect_list("nodes")))
    cell_nodes = candidates.groupBy("cell").agg(explode(distinct_nodes).alias("node"))
    candidate_keys = store(
        nodes.join(cell_nodes, "node", "left_semi").select("row_key", "node"), scratch
    )
    candidate_texts = skew_join(
        texts, broadcast_if_small(candidate_keys), "row_key"
    ).dropDuplicates(["node"])
    node_shingles = map_slices(
        candidate_texts, shingle_batch, "node bigint, shingles binary"
    )
    shingles_by_cell = (
        skew_join(cell_nodes, node_shingles, "node")
        .withColumnRenamed("cell", "place")
        .groupBy("place")
    )
    cells = candidates.select("cell", "pairs").groupBy("cell").cogroup(shingles_by_cell)
    return store(cells.applyInArrow(verify_cell, "a bigint, b bigint"), scratch)


def _relabel_nodes(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components, "node", "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")


def _assign_groups(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and `first` (the lowest row key in its group)."""
    index = HammingIndex(similarity.percent / 100)
    texts = docs.select(documents.row_key(), documents.text())
    with temporary_folder(docs.sparkSession) as scratch:
        fingerprints = store(_compute_fingerprints(texts, similarity, index), scratch)
        non_empty = fingerprints.filter("n_shingles > 0")
        node_struct = struct(
            col("row").alias("node"), "row_key", "n_shingles", "signature"
        )
        representatives = non_empty.groupBy("digest").agg(
            F.min(node_struct).alias("example")
        )
        nodes = store(representatives.select("digest", "example.*"), scratch)

        members = store(get_bucket_members(nodes, index), scratch)
        num_blocks = estimate_block_count(nodes, members)
        leader_candidates = find_leader_candidates(members, nodes, index, num_blocks)
        initial_components = connected_components(
            _verify_candidates(leader_candidates, nodes, texts, similarity, scratch)
        )
        chunks = store(
            chunk_unresolved_buckets(members, nodes, initial_components), scratch
        )
        remaining_candidates = find_remaining_candidates(chunks, index, num_blocks)
        remaining_edges = _verify_candidates(
            remaining_candidates, nodes, texts, similarity, scratch
        )
        components = connected_components(remaining_edges.union(initial_components))

        rows = skew_join(non_empty, nodes.select("digest", "node"), "digest")
        rows = store(
            _relabel_nodes(rows.select("row_key", "n_shingles", "node"), components),
            scratch,
        )
        min_row_key = F.min(struct(col("row_key.doc_id").isNull(), "row_key"))[
            "row_key"
        ]
        grouped = skew_join(
            rows, rows.groupBy("node").agg(min_row_key.alias("first")), "node"
        )
        empty = fingerprints.filter("n_shingles = 0").withColumn(
            "first", col("row_key")
        )
        columns = ["row_key", "n_shingles", "first"]
        return store(grouped.select(columns).union(empty.select(columns)))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the lowest id in the document's connected component, and `kept` is true when
    it equals `doc_id`. A text with too few words forms a single shingle, and null or blank texts
    never match. Duplicate rows get the same result. Null ids sort last, so `component_id` is null
    only if no member has an id.
    """
    return _assign_groups(docs, similarity).select(
        "row_key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("row_key.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the lowest id in each group, plus all rows without words.

    Ties on id are broken by text hash, then by the other columns if the texts are identical.
    """
    key_counts = (
        _assign_groups(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy("row_key", (col("row_key") == col("first")).alias("stays"))
        .count()
    )
    duplicate_keys = store(key_counts.filter("count > 1 OR NOT stays"))
    keyed_docs = documents.nest_with_row_key(docs)
    unaffected = skew_join(
        keyed_docs, broadcast_if_small(duplicate_keys), "row_key", "left_anti"
    )
    tied = skew_join(
        keyed_docs,
        broadcast_if_small(duplicate_keys.filter("stays")),
        "row_key",
        "left_semi",
    )
    canonical_doc = min_by("document", col("document").cast("string")).alias("document")
    return unaffected.union(tied.groupBy("row_key").agg(canonical_doc)).select(
        "document.*"
    )
