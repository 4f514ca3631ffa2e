"""Reports on in-app user behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    unix_millis,
)

from tillflow.functions.times import HOUR_MS, date_of_ms
from tillflow.operators.logs import CART, CLICK, deduplicate_logs
from tillflow.operators.page_rank import page_rank
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import as_of_join

_USER_AND_ITEM = ["uid", "itemid"]


def with_launch_context(events: DataFrame, startups: DataFrame) -> DataFrame:
    """Deduplicate events and add the device's latest launch channel and version as of each one."""
    enriched = as_of_join(
        deduplicate_logs(events, "mid", "evid", "ts"),
        deduplicate_logs(startups, "mid", "ts", "ch", "vs"),
        "launch",
        keys=["mid"],
        at=col("ts"),
        since=col("ts"),
        tie_break=["log_id"],
        columns=["ch", "vs"],
    )
    return enriched.select(
        "log_id",
        "mid",
        "evid",
        "ts",
        col("launch.log_id").alias("launch_log_id"),
        "launch.ch",
        "launch.vs",
        (col("ts") - col("launch.since")).alias("ms_since_launch"),
    )


def next_page_shares(events: DataFrame) -> DataFrame:
    """Return each page transition's count, distinct devices and share of source page traffic."""
    return (
        deduplicate_logs(events.filter(isnotnull("pgid")), "pgid", "npgid", "mid")
        .groupBy("pgid", "npgid")
        .agg(count("*").alias("moves"), count_distinct("mid").alias("devices"))
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("pgid"))
        )
    )


def page_scores(events: DataFrame) -> DataFrame:
    """Compute each page's PageRank, using page transition counts as edge weights."""
    transitions = (
        deduplicate_logs(events, "pgid", "npgid")
        .dropna()
        .groupBy("pgid", "npgid")
        .count()
    )
    return page_rank(transitions.toDF("source", "target", "weight")).toDF(
        "page_id", "score"
    )


def _filter_item_events(events: DataFrame, event_type: str) -> DataFrame:
    is_item_event = (col("evid") == event_type) & isnotnull("uid") & isnotnull("itemid")
    return events.filter(is_item_event).withColumn("dt", date_of_ms("ts"))


def _get_last_purchase_times(sales: DataFrame, *keys: str) -> DataFrame:
    renamed = sales.withColumnsRenamed({"user_id": "uid", "sku_id": "itemid"})
    return renamed.groupBy(*keys).agg(
        F.max(unix_millis("create_time")).alias("bought_ts")
    )


def item_funnel(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Count the same-day user journeys reaching the click, cart and order steps for each item.

    Each step must occur at or after the first occurrence of the previous step.
    """
    journey_keys = [*_USER_AND_ITEM, "dt"]
    clicks = (
        _filter_item_events(events, CLICK)
        .groupBy(journey_keys)
        .agg(F.min("ts").alias("click_ts"))
    )
    carts = (
        skew_join(_filter_item_events(events, CART), clicks, journey_keys)
        .filter(col("ts") >= col("click_ts"))
        .groupBy(journey_keys)
        .agg(F.min("ts").alias("cart_ts"))
    )
    outcomes = carts.join(
        _get_last_purchase_times(sales, *journey_keys), journey_keys, "left"
    )
    return (
        clicks.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("itemid")
        .agg(
            count("click_ts").alias("clicked"),
            count("cart_ts").alias("carted"),
            count_if(col("bought_ts") >= col("cart_ts")).alias("ordered"),
        )
        .withColumn("conversion", col("ordered") / col("clicked"))
    )


def find_abandoned_cart_items(
    events: DataFrame, sales: DataFrame, idle_hours: int = 24
) -> DataFrame:
    """Find items last carted at least `idle_hours` before the latest event and not bought since."""
    last_add_ts = col("last_add_ts")
    purchase_ts = col("bought_ts")
    carts = (
        deduplicate_logs(_filter_item_events(events, CART), *_USER_AND_ITEM, "ts")
        .groupBy(_USER_AND_ITEM)
        .agg(count("*").alias("adds"), F.max("ts").alias("last_add_ts"))
        .filter(last_add_ts <= events.agg(F.max("ts")).scalar() - idle_hours * HOUR_MS)
    )
    return (
        carts.join(
            _get_last_purchase_times(sales, *_USER_AND_ITEM), _USER_AND_ITEM, "left"
        )
        .filter(purchase_ts.isNull() | (purchase_ts < last_add_ts))
        .select(*carts.columns, purchase_ts.isNotNull().alias("bought_before"))
    )
