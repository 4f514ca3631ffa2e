"""Approximate reports built on bounded-size sketches, where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from tillflow.functions.sketches import distinct_sketch
from tillflow.operators.devices import filter_valid_startups
from tillflow.relational.joins import skew_join
from tillflow.sources.folders import materialize

REACH_WINDOWS_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch of this size has a count error of at most 0.03% of the total row count.
MAX_TRACKED_VALUES = 10_000
_MERGE_GROUPS = 256


def build_daily_device_sketches(startups: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of distinct devices per date and area."""
    grouped_startups = filter_valid_startups(startups).groupBy("log_date", "area")
    return grouped_startups.agg(distinct_sketch("mid").alias("sketch"))


def estimate_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = REACH_WINDOWS_DAYS
) -> DataFrame:
    """Estimate distinct devices per area and date over trailing windows of daily sketches."""
    age = col("age")

    def estimate_reach(days: int) -> Column:
        merged = hll_union_agg(
            when(age < days, col("sketch")), allowDifferentLgConfigK=True
        )
        return hll_sketch_estimate(merged).alias(f"devices_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("log_date", age).alias("log_date"), "area")
        .agg(F.min(age).alias("age"), *[estimate_reach(days) for days in window_days])
        .filter(age == 0)
        .drop("age")
    )


def estimate_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily order amount `QUANTILES` with a relative rank error within 1 / `accuracy`."""
    estimates = percentile_approx("total_amount", list(QUANTILES.values()), accuracy)
    return (
        orders.filter(isnotnull("total_amount"))
        .groupBy("create_date")
        .agg(
            count("*").alias("orders"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_heavy_hitters(
    df: DataFrame, dimensions: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values estimated to occur in at least `min_share` of a column's non-null rows.

    Each task emits one sketch per column. A two-stage aggregation merges them, so no single
    task has to receive every sketch.
    """
    max_tracked = lit(MAX_TRACKED_VALUES)
    top_k = lit(int(1 / min_share) + 1)
    merge_aggs = [
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("total").alias("total"),
    ]
    estimates = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    return (
        df.unpivot([], list(dimensions), "dimension", "value")
        .filter(isnotnull("value"))
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("dimension", "group")
        .agg(
            call_function("approx_top_k_accumulate", "value", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy("dimension")
        .agg(*merge_aggs)
        .select(
            "dimension", estimates.alias("dimension_value", "estimated_rows"), "total"
        )
        .filter(col("estimated_rows") >= min_share * col("total"))
    )


def estimate_audience_overlap(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Estimate each category pair's distinct users: per category, in the union and in both.

    Events are first aggregated to one sketch per category. Only the sketches are self-joined, so
    the join output is the size of the report and does not grow with event volume.
    """
    categories = (
        skus.select("sku_id", "sku_category2_id").dropna().toDF("itemid", "category")
    )
    audiences = materialize(
        skew_join(events.filter(isnotnull("uid")), categories, "itemid")
        .groupBy("category")
        .agg(distinct_sketch("uid").alias("sketch"))
    )
    left, right = (
        audiences.toDF(f"category_{side}", f"sketch_{side}") for side in "ab"
    )
    pairs = left.join(right, col("category_a") < col("category_b"))
    users_a = col("users_a")
    users_b = col("users_b")
    intersection_size = least(users_a + users_b - col("users_either"), users_a, users_b)
    return pairs.select(
        "category_a",
        "category_b",
        hll_sketch_estimate("sketch_a").alias("users_a"),
        hll_sketch_estimate("sketch_b").alias("users_b"),
        hll_sketch_estimate(hll_union("sketch_a", "sketch_b")).alias("users_either"),
    ).withColumn("users_both", greatest(intersection_size, lit(0)))
