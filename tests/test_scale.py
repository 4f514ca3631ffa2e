"""Physical plan tests for skew handling, column pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    size,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.support import get_physical_plan, rows
from tillflow.operators.baskets import pair_basket_chunks
from tillflow.operators.sales import MAX_WAIT_SECONDS, join_on_arrival
from tillflow.plans import abuse, audience, sales
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import with_running_aggregate
from tillflow.relational.ranking import first_per_key
from tillflow.session import changed_settings
from tillflow.streaming.sales import SaleDetailJob

ROW_COUNT = 120_000

# Simulate large tables on a cluster: disable broadcast joins and lower the AQE skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def largest_task_share(df: DataFrame, column: str) -> float:
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.sum(column)
    )
    return max(row[1] for row in rows(partition_stats_df)) / ROW_COUNT


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, skewed):
    latest_df = skewed.groupBy("key").agg(F.max("id").alias("latest"))
    with changed_settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(skewed.join(latest_df, "key"), "id") > 0.33
        assert largest_task_share(skew_join(skewed, latest_df, "key"), "id") < 0.1


def test_running_total_distributes_hot_key_across_tasks(spark, skewed):
    totals_df = with_running_aggregate(
        skewed, F.sum, lit(1), "total", keys=["key"], order=["id"], chunk=500
    )
    with changed_settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(totals_df, "total") < 0.1


def test_salted_join_distributes_hot_order_across_more_than_two_tasks(spark):
    arrival = timestamp_seconds(lit(0))
    orders_df = spark.range(1).select(
        lit("hot").alias("id"), arrival.alias("order_arrived_at")
    )
    lines_df = spark.range(ROW_COUNT).select("id", when(col("id") >= 0, "hot"), arrival)
    lines_df = lines_df.toDF("order_detail_id", "order_id", "line_arrived_at")
    joined_df = join_on_arrival(
        orders_df, lines_df, MAX_WAIT_SECONDS, SaleDetailJob.salts
    )
    with changed_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        assert len(rows(joined_df.groupBy(spark_partition_id()).count())) > 2


def test_pair_generation_distributes_large_basket_across_tasks(spark):
    basket_df = spark.range(1000).select(
        lit("hot").alias("basket"), col("id").alias("item")
    )
    pair_count = F.sum(size("items") * size("partners"))
    with changed_settings(spark, LARGE_SCALE_CONF):
        pairs_per_task = dict(
            rows(
                pair_basket_chunks(basket_df)
                .groupBy(spark_partition_id())
                .agg(pair_count)
            )
        )
    assert sum(pairs_per_task.values()) == 1000**2 > 5 * max(pairs_per_task.values())


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(first_per_key(skewed, ["key"], "id"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def get_scanned_columns(df: DataFrame) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {column.split("#")[0] for scan in scans for column in scan.split(",")}


def test_reports_prune_unused_columns(spark, rough_shop):
    order_columns = {"id", "msg_id", "create_time", "user_id", "total_amount"}
    daily_kpis_df = audience.daily_kpis(spark, rough_shop.folder)
    assert get_scanned_columns(daily_kpis_df) == {"mid", "ts"} | order_columns
    assert (
        get_scanned_columns(sales.buyer_cohort_revenue(spark, rough_shop.folder))
        == order_columns
    )


def test_event_filters_are_pushed_down_to_scan(spark, rough_shop):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(abuse.coupon_alert_windows(spark, rough_shop.folder))
    assert "In(evid, [clickItem,coupon])" in plan
