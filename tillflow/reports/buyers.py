"""Reports on buyers and order hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, nullif

from tillflow.functions.values import money_sum_or_zero
from tillflow.operators.graphs import find_roots
from tillflow.relational.joins import skew_join
from tillflow.relational.percentiles import exact_percentiles
from tillflow.sources.folders import materialize

_QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}


def buyer_summary(orders: DataFrame) -> DataFrame:
    """Return each buyer's `orders`, `amount` and `recency_days` as of the latest order overall."""
    buyers = materialize(
        orders.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.max("create_date").alias("last_date"),
            count("*").alias("orders"),
            money_sum_or_zero("total_amount").alias("amount"),
        )
    )
    recency = datediff(buyers.agg(F.max("last_date")).scalar(), "last_date")
    return buyers.select("user_id", recency.alias("recency_days"), "orders", "amount")


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 by quintile of recency, frequency and monetary value.

    A value exceeds the k-th quintile if and only if at least k fifths of buyers rank strictly
    lower. Four exact thresholds per metric therefore avoid a global ranking of buyers.
    """
    buyers = buyer_summary(orders)
    metrics = {
        "r_score": -col("recency_days").cast("bigint"),
        "f_score": col("orders"),
        "m_score": (col("amount") * 100).cast("bigint"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    quintiles = exact_percentiles(metric_values, ["measure"], "merit", _QUINTILES)
    cutoffs = {
        row.measure: [row[name] for name in _QUINTILES]
        for row in quintiles.take(len(metrics))
    }

    def score_metric(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            lit(1),
        )

    return buyers.withColumns({name: score_metric(name) for name in metrics})


def order_families(orders: DataFrame) -> DataFrame:
    """Return each order's root order, its depth, and the totals of all orders sharing that root.

    An order whose parent is itself or unknown is a root. Orders in or below a cycle have no root.
    """
    nodes = materialize(
        orders.select(
            col("id").alias("node"),
            nullif("parent_order_id", "id").alias("claimed"),
            "total_amount",
        )
    )
    parent_lookup = nodes.select(
        col("node").alias("claimed"), col("node").alias("parent")
    )
    members = find_roots(skew_join(nodes, parent_lookup, "claimed", "left")).join(
        nodes, "node"
    )
    family_totals = members.groupBy("root").agg(
        count("*").alias("family_orders"),
        money_sum_or_zero("total_amount").alias("family_amount"),
    )
    return skew_join(members, family_totals, "root", "left").select(
        col("node").alias("order_id"),
        col("root").alias("root_id"),
        "depth",
        "family_orders",
        "family_amount",
    )
