"""PageRank over weighted edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillflow.relational.joins import skew_join
from tillflow.sources.folders import Folder, materialize, temporary_folder

DAMPING = 0.85
TOLERANCE = 1e-10
_STEPS_PER_PASS = 6


def page_rank(edges: DataFrame) -> DataFrame:
    """Compute PageRank over distinct edges (`source`, `target`, `weight`).

    The random walk follows an edge with probability `DAMPING`. Otherwise, or at a dangling node,
    it teleports to a random node. Returns `node` (a string) and its `score`.
    """
    transition_prob = (DAMPING * col("weight") / col("outflow")).alias("chance")
    with temporary_folder(edges.sparkSession) as temp_dir:
        edges = materialize(edges.withColumnRenamed("source", "node"), temp_dir)
        endpoints = edges.select("node", "weight").union(edges.select("target", lit(0)))
        nodes = materialize(
            endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")), temp_dir
        )
        transitions = skew_join(edges, nodes, "node").select(
            "node", "target", transition_prob
        )
        return materialize(
            _run_power_iteration(materialize(transitions, temp_dir), nodes, temp_dir)
        )


def _run_power_iteration(
    transitions: DataFrame, nodes: DataFrame, temp_dir: Folder
) -> DataFrame:
    """Run join-based power iteration until the L1 score change per pass is below `TOLERANCE`."""
    scores = nodes.withColumns({"score": lit(1.0), "before": lit(0.0)})
    if not (num_nodes := nodes.count()):
        return scores.select("node", "score")
    teleport_prob = when(col("outflow") > 0, 1 - DAMPING).otherwise(1.0)
    while True:
        total_mass, teleport_mass = scores.agg(
            F.sum("score"), F.sum(col("score") * teleport_prob)
        ).first()
        normalized_scores = scores.withColumn("score", col("score") / total_mass)
        if (
            normalized_scores.agg(F.sum(F.abs(col("score") - col("before")))).first()[0]
            < TOLERANCE
        ):
            return normalized_scores.select("node", "score")
        teleport_scores = nodes.select(
            "node", lit(teleport_mass / total_mass / num_nodes).alias("score")
        )
        next_scores = normalized_scores.select("node", "score")
        for _ in range(_STEPS_PER_PASS):
            contribution = col("score") * col("chance")
            contributions = skew_join(transitions, next_scores, "node").select(
                "target", contribution
            )
            next_scores = (
                teleport_scores.union(contributions)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        previous_scores = normalized_scores.select(
            "node", "outflow", col("score").alias("before")
        )
        scores = materialize(next_scores.join(previous_scores, "node"), temp_dir)
