"""Exact percentiles of groups that are too large to sort or hold in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, greatest, lit, struct, when

from tillflow.functions.times import floor_div
from tillflow.relational.ordered import NUMBER_CHUNK


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    weight: str | None = None,
    chunk: int = NUMBER_CHUNK,
) -> DataFrame:
    """Return the row count `n` and one column per entry in `percentiles` for each key.

    Uses the nearest-rank method: percentile p is the value at rank ceil(p * n / 100) in ascending
    order, and 0 gives the minimum. `value_col` must hold non-null integers. If given, `weight`
    names a frequency column. Counts per bucket of width `chunk` locate each target rank, so only
    the distinct values in those buckets are sorted.
    """

    def nearest_rank(percentile: int) -> Column:
        return greatest(lit(1), floor_div(col("n") * percentile + 99, 100))

    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight or lit(1)).alias("_count"))
        .withColumn(
            "_range", struct(struct(*keys).alias("key"), floor_div(value_col, chunk))
        )
    )
    key_window = Window.partitionBy("_range.key")
    buckets = (
        value_counts.groupBy("_range")
        .agg(F.sum("_count").alias("_size"))
        .select(
            "*",
            F.sum("_size").over(key_window).alias("n"),
            (F.sum("_size").over(key_window.orderBy("_range")) - col("_size")).alias(
                "_below"
            ),
        )
    )
    ranks_in_bucket = array(
        *[nearest_rank(p) - col("_below") for p in percentiles.values()]
    )
    target_buckets = buckets.filter(
        exists(ranks_in_bucket, lambda rank: rank.between(1, col("_size")))
    )
    running_count = col("_below") + F.sum("_count").over(
        Window.partitionBy("_range").orderBy(value_col)
    )
    ranked = value_counts.join(target_buckets, "_range").withColumn(
        "_reached", running_count
    )
    return ranked.groupBy(*keys, "n").agg(
        *[
            F.min(when(col("_reached") >= nearest_rank(p), col(value_col))).alias(name)
            for name, p in percentiles.items()
        ]
    )
