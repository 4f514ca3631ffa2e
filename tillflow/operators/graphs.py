"""Graph algorithms implemented as iterative joins.

Neighbours are only aggregated or joined, never collected, so nodes can have any degree.
Each iteration is materialized to shared temporary storage to truncate lineage and tolerate
executor loss. Only the final result is retained after the call.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillflow.relational.joins import skew_join
from tillflow.sources.folders import Folder, materialize, temporary_folder


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined_df = skew_join(df, mapping, column, "left")
    return joined_df.withColumn(column, coalesce("_leader", column)).select(df.columns)


def _contract_edges(edges: DataFrame, temp_dir: Folder) -> Iterator[DataFrame]:
    """Contract edges until none remain, yielding each iteration's `node` to `leader` mapping."""
    for seed in count():
        edges = materialize(edges.distinct(), temp_dir)
        if seed and edges.isEmpty():
            return
        col_pairs = [("a", "b"), ("b", "a")] + (
            [("a", "a"), ("b", "b")] if seed % 2 else []
        )
        candidates = [
            struct(col(src).alias("node"), col(dst).alias("leader"))
            for src, dst in col_pairs
        ]
        min_hash_leader = min_by("leader", xxhash64("leader", lit(seed))).alias(
            "leader"
        )
        assignments = (
            edges.select(inline(array(candidates))).groupBy("node").agg(min_hash_leader)
        )
        leaders = materialize(assignments, temp_dir)
        yield leaders
        contracted_edges = _relabel(_relabel(edges, "a", leaders), "b", leaders).filter(
            "a <> b"
        )
        edges = contracted_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (`a`, `b`) with its component's representative node.

    Returns `node` and `component`. Each iteration reseeds the hash, assigns every node its
    lowest-hash neighbour as leader, and merges nodes with the same leader. This shrinks any graph
    by a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). A node can be its own leader only in alternate iterations; in the others, all leaves of
    a hub merge at once.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        mappings = list(_contract_edges(edges.select("a", "b"), temp_dir))
        # Compose in reverse so each mapping is relabelled once, starting with the smallest.
        labels = reduce(
            lambda acc, mapping: _relabel(mapping, "leader", acc), reversed(mappings)
        )
        return materialize(labels.withColumnRenamed("leader", "component"))


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, where nodes that share a `via` are neighbours.

    `links` has `node` and `via`, and `sources` has `node`. Returns `node`, `hops` and the nearest
    `source` (the lowest on ties). Traversing through `via` avoids generating all node pairs.
    """
    initial_frontier = sources.select(
        "node", col("node").alias("source"), lit(0).alias("hops")
    )
    min_source = F.min("source").alias("source")
    with temporary_folder(links.sparkSession) as temp_dir:
        links = materialize(links.select("node", "via").distinct(), temp_dir)
        levels = [materialize(initial_frontier.distinct(), temp_dir)]
        while not levels[-1].isEmpty():
            via_sources = (
                skew_join(links, levels[-1], "node").groupBy("via").agg(min_source)
            )
            neighbours = (
                skew_join(links, via_sources, "via").groupBy("node").agg(min_source)
            )
            # Any visited neighbour of the frontier must be in one of the last two levels.
            visited = reduce(DataFrame.unionByName, levels[-2:])
            frontier = neighbours.join(visited, "node", "left_anti")
            levels.append(
                materialize(frontier.withColumn("hops", lit(len(levels))), temp_dir)
            )
        return materialize(
            reduce(DataFrame.unionByName, levels).select("node", "hops", "source")
        )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each `node` by following `parent`, which is another node or null.

    Returns `node`, `root` and `depth`; the last two are null for nodes in or below a cycle.
    Pointer jumping keeps the number of iterations logarithmic in the chain length.
    """
    is_root = col("parent").isNull()
    pointers = nodes.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("rooted"),
    )
    root = when(col("rooted"), col("ancestor")).alias("root")
    depth = when(col("rooted"), col("depth")).cast("int").alias("depth")
    with temporary_folder(nodes.sparkSession) as temp_dir:
        return materialize(
            _run_pointer_jumping(pointers, temp_dir).select("node", root, depth)
        )


def _run_pointer_jumping(pointers: DataFrame, temp_dir: Folder) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor until no more nodes can become `rooted`."""
    pointers = materialize(pointers, temp_dir)
    resolved = pointers.filter("rooted")
    pending = pointers.filter("NOT rooted")
    depth = (col("depth") + col("next.depth")).alias("depth")
    # If any pending node has a root, the one closest to that root resolves in the next iteration.
    while not (pending.isEmpty() or pointers.filter("rooted").isEmpty()):
        ancestor_lookup = resolved.union(pending).select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "rooted").alias("next"),
        )
        joined_df = skew_join(pending, ancestor_lookup, "ancestor")
        pointers = materialize(
            joined_df.select("node", "next.ancestor", depth, "next.rooted"), temp_dir
        )
        resolved = resolved.union(pointers.filter("rooted"))
        pending = pointers.filter("NOT rooted")
    return resolved.union(pending)
