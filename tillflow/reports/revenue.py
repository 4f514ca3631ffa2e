"""Revenue reports on current orders by hour, province, cohort, channel and membership level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    first,
    isnotnull,
    min_by,
    struct,
    unix_millis,
    when,
)

from tillflow.functions.times import DAY_MS
from tillflow.functions.values import MONEY_TYPE, money_sum, money_sum_or_zero
from tillflow.operators.logs import deduplicate_logs
from tillflow.operators.users import with_profile_as_of
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import as_of_join


def _order_aggregates() -> list[Column]:
    return [
        count("id").alias("orders"),
        count_distinct("user_id").alias("buyers"),
        money_sum_or_zero("total_amount").alias("revenue"),
    ]


def hourly_revenue(flagged_orders: DataFrame) -> DataFrame:
    """Aggregate orders, first orders and revenue for each hour that has an order."""
    return flagged_orders.groupBy("create_date", "create_hour").agg(
        count("*").alias("orders"),
        F.sum("order_flag").alias("first_orders"),
        money_sum("total_amount").alias("revenue"),
    )


def province_totals(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue for every province; unmatched orders form a null row."""
    province_dim = provinces.select(
        "province_id", struct(*provinces.columns).alias("province")
    )
    enriched = skew_join(orders, province_dim, "province_id", "left")
    return (
        enriched.unionByName(province_dim, allowMissingColumns=True)
        .groupBy("province.province_id", "province.province_name")
        .agg(*_order_aggregates())
    )


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Return daily first-order and repeat revenue for buyer cohorts defined by first order date.

    Orders are pre-aggregated per buyer and day, so even high-volume resellers have few rows.
    """
    buyer_days = (
        orders.filter(isnotnull("user_id"))
        .groupBy("user_id", "create_date")
        .agg(
            count("*").alias("orders"),
            money_sum_or_zero("total_amount").alias("amount"),
            min_by("total_amount", struct("create_time", "id")).alias(
                "earliest_amount"
            ),
        )
        .withColumn(
            "cohort_date", F.min("create_date").over(Window.partitionBy("user_id"))
        )
        .withColumn("day_offset", datediff("create_date", "cohort_date"))
    )
    first_order_amount = when(col("day_offset") == 0, col("earliest_amount"))
    cohort_days = buyer_days.groupBy("cohort_date", "day_offset").agg(
        count("*").alias("buyers"),
        F.sum("orders").alias("orders"),
        money_sum_or_zero(first_order_amount).alias("first_revenue"),
        money_sum_or_zero("amount").alias("revenue"),
    )
    cumulative_window = Window.partitionBy("cohort_date").orderBy("day_offset")
    return cohort_days.select(
        "cohort_date",
        "day_offset",
        first("buyers").over(cumulative_window).alias("cohort_size"),
        "buyers",
        "orders",
        "first_revenue",
        (col("revenue") - col("first_revenue"))
        .cast(MONEY_TYPE)
        .alias("repeat_revenue"),
        F.sum("revenue")
        .over(cumulative_window)
        .cast(MONEY_TYPE)
        .alias("cumulative_revenue"),
    )


def revenue_by_channel(
    orders: DataFrame, startups: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Attribute each order to the channel of its buyer's last app launch within `lookback_days`."""
    ordered_at = unix_millis("create_time")
    orders_with_launch = as_of_join(
        orders.select("user_id", "create_time", "create_date", "total_amount"),
        deduplicate_logs(startups, col("uid").alias("user_id"), "ts", "ch"),
        "launch",
        keys=["user_id"],
        at=ordered_at,
        since=col("ts"),
        tie_break=["log_id"],
        columns=["ch"],
    )
    launch = when(
        ordered_at - col("launch.since") <= lookback_days * DAY_MS, col("launch")
    )
    return orders_with_launch.groupBy(
        "create_date", launch.isNotNull().alias("attributed"), launch["ch"].alias("ch")
    ).agg(
        count("*").alias("orders"), money_sum_or_zero("total_amount").alias("revenue")
    )


def revenue_by_level(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate daily orders, buyers and revenue by membership level as of the order time."""
    facts = orders.select("id", "user_id", "create_time", "create_date", "total_amount")
    return (
        with_profile_as_of(facts, profiles, "create_time")
        .groupBy(
            "create_date",
            isnotnull("profile").alias("profile_known"),
            "profile.user_level",
        )
        .agg(*_order_aggregates())
    )
