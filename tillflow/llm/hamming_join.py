"""Generate candidate pairs from the Hamming multi-index, skipping already connected nodes.

Signatures that share a key form a bucket. The first pass compares each member only with its bucket
leader, which takes linear time and connects near-duplicate clusters of any size. Once those edges
are verified, only pairs in different connected components remain to be checked. These are compared
in size-bounded tiles, so large buckets are neither truncated nor processed by a single task.

Candidates are emitted as packed `pairs` per `cell`. Nodes are hash-partitioned into blocks whose
full shingle sets fit in memory. A cell is a pair of blocks, so each set is sent to a cell only
once, regardless of how many pairs there reference it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.arrays import (
    RaggedArray,
    mix64,
    slice_by_size,
    ragged_arange,
    find_run_bounds,
    slice_batches,
)
from tillflow.llm.cluster import map_slices, estimate_task_count
from tillflow.llm.signatures import HammingIndex
from tillflow.relational.joins import skew_join

# Target number of members per bucket chunk (`slab`). Each tile compares two chunks.
SLAB_MEMBERS = 1000

# Target number of shingles per block. A fixed per-node overhead also bounds the pairs per cell.
BLOCK_SHINGLES, _NODE_WEIGHT = 1_000_000, 1000

_KEYS_PER_TASK = 1_000_000
_PAIRS_AT_ONCE, _PAIRS_PER_BATCH = 20_000, 250_000
_CANDIDATES_SCHEMA = "cell bigint, pairs binary, nodes array<bigint>"


def estimate_block_count(nodes: DataFrame, members: DataFrame) -> int:
    """Estimate how many blocks are needed for the shingle sets of nodes that share a bucket."""
    member_nodes = nodes.join(members.select("node").distinct(), "node")
    total_weight = member_nodes.agg(F.sum(col("n_shingles") + _NODE_WEIGHT)).first()[0]
    return (total_weight or 0) // BLOCK_SHINGLES + 1


def _group_pairs_by_cell(pairs: np.ndarray, num_blocks: int) -> dict:
    block_ids = np.sort(mix64(pairs.astype(np.uint64)) % num_blocks, axis=1).astype(
        np.int64
    )
    cells = block_ids[:, 0] * num_blocks + block_ids[:, 1]
    order = np.argsort(cells)
    bounds = find_run_bounds(cells[order])
    packed = RaggedArray(pairs[order].ravel(), 2 * bounds)
    nodes = [np.unique(packed.row(i)) for i in range(len(bounds) - 1)]
    return {
        "cell": cells[order[bounds[:-1]]],
        "pairs": packed.to_binary(),
        "nodes": pa.array(nodes, pa.list_(pa.int64())),
    }


def get_bucket_members(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return `key`, `node`, `leader` and `size` for each bucket member except the leader.

    `nodes` must be materialized and contain a unique `node`, its `signature` and `n_shingles`.
    """

    def explode_keys(batch: pa.RecordBatch) -> dict:
        keys = index.keys(index.unpack(batch["signature"]))
        return {
            "key": keys.ravel(),
            "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
        }

    num_partitions = estimate_task_count(
        nodes.sparkSession, nodes.count() * len(index.tables), _KEYS_PER_TASK
    )
    signatures = nodes.select("node", "signature").repartition(num_partitions, "node")
    entries = map_slices(
        signatures, explode_keys, "key bigint, node bigint", sized_by="signature"
    )
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return skew_join(entries, buckets.filter("size > 1"), "key").filter(
        "node <> leader"
    )


def find_leader_candidates(
    members: DataFrame, nodes: DataFrame, index: HammingIndex, num_blocks: int
) -> DataFrame:
    """Return the leader-member pairs that are within the Hamming radius."""

    def filter_close_pairs(batch: pa.RecordBatch) -> dict:
        is_close = index.close(
            index.unpack(batch["leading"]), index.unpack(batch["signature"])
        )
        return _group_pairs_by_cell(
            np.column_stack([batch["leader"], batch["node"]])[is_close], num_blocks
        )

    signatures = nodes.select("node", "signature")
    pairs = skew_join(members.select("leader", "node").distinct(), signatures, "node")
    pairs = skew_join(pairs, signatures.toDF("leader", "leading"), "leader")
    return map_slices(
        pairs, filter_close_pairs, _CANDIDATES_SCHEMA, sized_by="signature"
    )


def chunk_unresolved_buckets(
    members: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Split each bucket that spans multiple components into `slabs` numbered chunks of `members`.

    Chunks with `slab >= outer` hold the largest component and need no comparison with each other.
    """
    labelled_nodes = nodes.join(components, "node", "left").select(
        "node", coalesce("component", "node").alias("component"), "signature"
    )
    labelled_members = skew_join(members.filter("size > 2"), labelled_nodes, "node")
    unresolved_buckets = (
        labelled_members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / SLAB_MEMBERS).alias("outer"),
        )
        .filter("outer > 0")
    )
    salted_groups = (
        labelled_members.withColumn("parts", ceil(col("size") / SLAB_MEMBERS))
        .groupBy(
            "key", "component", "parts", pmod(xxhash64("node"), "parts").alias("part")
        )
        .agg(collect_list(struct(labelled_nodes.columns)).alias("members"))
    )
    num_outer_chunks = col("outer")
    hashed_chunk_id = pmod(xxhash64("component", "part"), "outer")
    chunk_id = when(col("component") == col("largest"), num_outer_chunks + col("part"))
    return (
        skew_join(salted_groups, unresolved_buckets, "key")
        .withColumns(
            {
                "slab": chunk_id.otherwise(hashed_chunk_id),
                "slabs": num_outer_chunks + col("parts"),
            }
        )
        .groupBy("key", "slab", "slabs", "outer")
        .agg(flatten(collect_list("members")).alias("members"))
    )


def _find_close_pairs_in_tiles(
    tiles: pa.RecordBatch, index: HammingIndex
) -> Iterator[np.ndarray]:
    """Yield close cross-component pairs, each only from the first hash table where it collides."""
    slabs = pa.concat_arrays([tiles["members"], tiles["partners"]])
    node, component, signature = slabs.flatten().flatten()
    node = node.to_numpy()
    component = component.to_numpy()
    signatures = index.unpack(signature)
    bounds = slabs.offsets.to_numpy().astype(np.int64)
    positions = ragged_arange(
        np.zeros(len(tiles), np.int64), np.diff(bounds)[: len(tiles)]
    )
    tile_idx = positions.owners
    key = tiles["key"].to_numpy()[tile_idx]
    is_self_join = np.asarray(tiles["with_itself"])[tile_idx]
    partner_starts = bounds[len(tiles) + tile_idx] + is_self_join * (
        positions.values + 1
    )
    partner_counts = bounds[len(tiles) + tile_idx + 1] - partner_starts
    for batch in slice_by_size(partner_counts, _PAIRS_AT_ONCE):
        partner_idx = ragged_arange(partner_starts[batch], partner_counts[batch])
        pairs = np.column_stack([batch.start + partner_idx.owners, partner_idx.values])
        pairs = pairs[component[pairs[:, 0]] != component[pairs[:, 1]]]
        pairs = pairs[index.close(*signatures.take(pairs.T, axis=0))]
        yield node[
            pairs[
                index.first_meeting(*signatures.take(pairs.T, axis=0), key[pairs[:, 0]])
            ]
        ]


def find_remaining_candidates(
    slabs: DataFrame, index: HammingIndex, num_blocks: int
) -> DataFrame:
    """Return all pairs that are within the Hamming radius and not yet connected.

    `slabs` is the materialized output of `chunk_unresolved_buckets`.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for tiles in slice_batches(batches, "bytes"):
            for pairs in _find_close_pairs_in_tiles(tiles, index):
                buffer.append(pairs)
                buffer_size += len(pairs) + 1
                if buffer_size > _PAIRS_PER_BATCH:
                    yield pa.record_batch(
                        _group_pairs_by_cell(np.concatenate(buffer), num_blocks)
                    )
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(
                _group_pairs_by_cell(np.concatenate(buffer), num_blocks)
            )

    right_chunk_id = explode(sequence("slab", col("slabs") - 1)).alias("other")
    left_chunks = slabs.filter("slab < outer").select(
        "key", "slab", right_chunk_id, "members"
    )
    right_chunks = slabs.select("key", "slab", "members").toDF(
        "key", "other", "partners"
    )
    tiles = left_chunks.join(right_chunks, ["key", "other"]).withColumns(
        {
            "with_itself": col("slab") == col("other"),
            "bytes": (size("members") + size("partners")) * 2 * index.length,
        }
    )
    return tiles.mapInArrow(compare_tiles, _CANDIDATES_SCHEMA)
