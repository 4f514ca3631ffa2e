"""Plans that compute approximate results using probabilistic sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull

from tillflow.functions.times import parse_instant
from tillflow.operators.bloom import build_bloom_filter, probe_bloom_filter
from tillflow.operators.orders import parse_orders
from tillflow.plans.shop import REPORT_DAY, Shop
from tillflow.reports import estimates
from tillflow.sources.folders import create_scratch_folder
from tillflow.sources.tables import save_table


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct devices per area from stored daily sketches."""
    sketches = estimates.build_daily_device_sketches(Shop(spark, data_dir).startups())
    sketch_table = save_table(
        sketches, create_scratch_folder(spark, "sketches"), "log_date"
    )
    return estimates.estimate_rolling_reach(sketch_table.read())


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts per day."""
    return estimates.estimate_amount_quantiles(Shop(spark, data_dir).orders())


def approx_heavy_event_sources(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find the heavy-hitter devices, accounts and items in the event topic.

    The default `min_share` allows for sketch error: values in at least 0.5% of rows are always
    included, and those in less than 0.4% are excluded.
    """
    events = Shop(spark, data_dir).events()
    return estimates.estimate_heavy_hitters(events, ["mid", "uid", "itemid"], min_share)


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts shared by each pair of product categories."""
    shop = Shop(spark, data_dir)
    return estimates.estimate_audience_overlap(shop.events(), shop.skus())


def approx_known_buyer_filter(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY
) -> DataFrame:
    """Check buyers seen at or after `cutoff` against a stored Bloom filter of earlier buyers."""
    orders = parse_orders(Shop(spark, data_dir).order_messages()).filter(
        isnotnull("user_id")
    )
    is_before_cutoff = col("arrived_at") < parse_instant(cutoff)
    filter_path = f"{create_scratch_folder(spark, 'buyers')}/filter"
    build_bloom_filter(orders.filter(is_before_cutoff), "user_id").write.parquet(
        filter_path
    )
    incoming_buyers = (
        orders.filter(~is_before_cutoff)
        .groupBy("user_id")
        .agg(count_distinct("id").alias("orders"))
    )
    return probe_bloom_filter(
        incoming_buyers, "user_id", spark.read.parquet(filter_path), "maybe_known"
    )
