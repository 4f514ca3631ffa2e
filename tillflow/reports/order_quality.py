"""Data quality checks for the order, order line and user feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tillflow.functions.times import date_of
from tillflow.functions.values import (
    MONEY_TYPE,
    is_blank,
    money_sum,
    read_date,
    read_money,
    read_quantity,
    read_time,
)
from tillflow.operators.orders import parse_orders
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import TIME_CHUNK_MS, as_of_join
from tillflow.sources.folders import materialize

WAITS_SECONDS = (5, 30, 60, 300, 3600, 86400)

# The required fields of each feed, mapped to the parser that validates the value.
REQUIRED_FIELDS: Mapping[str, Mapping[str, Callable[[str], Column]]] = {
    "order_info": {
        "create_time": read_time,
        "total_amount": read_money,
        "user_id": col,
        "consignee_tel": col,
    },
    "order_detail": {
        "order_id": col,
        "order_price": read_money,
        "sku_num": read_quantity,
    },
    "user_info": {"birthday": read_date},
}


def find_invalid_fields(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each missing or malformed required field in each message."""

    def validate_field(name: str, parse: Callable[[str], Column]) -> Column:
        reason = when(is_blank(col(name)), "missing").when(
            parse(name).isNull(), "malformed"
        )
        return struct(
            lit(name).alias("field_name"),
            reason.alias("reason"),
            col(name).alias("raw_value"),
        )

    def validate_feed(feed: str, messages: DataFrame) -> DataFrame:
        checks = [
            validate_field(name, parse) for name, parse in REQUIRED_FIELDS[feed].items()
        ]
        return messages.select(
            lit(feed).alias("feed"), "msg_id", "id", inline(array(checks))
        )

    results = reduce(
        DataFrame.union, [validate_feed(feed, df) for feed, df in feeds.items()]
    )
    failures = results.filter(isnotnull("reason"))
    return failures.select("feed", "msg_id", "field_name", "id", "reason", "raw_value")


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order's total with its line total, which is null if any line amount is null."""
    has_all_amounts = count("line_amount") == count("*")
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        when(has_all_amounts, money_sum("line_amount")).alias("line_total"),
    )
    difference = (col("total_amount") - col("line_total")).cast(MONEY_TYPE)
    reconciliation_status = (
        when(col("line_count") == 0, "no_lines")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "equal")
        .when(difference < 0, "total_lower")
        .otherwise("total_higher")
    )
    return (
        orders.select(col("id").alias("order_id"), "total_amount")
        .join(line_totals, "order_id", "left")
        .fillna({"line_count": 0})
        .withColumns({"difference": difference, "verdict": reconciliation_status})
    )


def find_out_of_sequence_first_orders(order_messages: DataFrame) -> DataFrame:
    """Find buyers whose first order by arrival time differs from their first by creation time."""
    latest = max_by(struct("user_id", "create_time"), struct("msg_id", "row_no"))
    orders = (
        parse_orders(order_messages)
        .groupBy("id")
        .agg(latest.alias("latest"), F.min("arrived_at").alias("arrival"))
        .select("id", "arrival", "latest.*")
    )
    first_orders = (
        orders.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.min(struct("create_time", "id")).alias("placed"),
            F.min(struct("arrival", "id", "create_time")).alias("arrived"),
        )
    )
    return first_orders.filter(col("placed.id") != col("arrived.id")).select(
        "user_id",
        col("placed.id").alias("true_order_id"),
        col("arrived.id").alias("arrived_order_id"),
        col("placed.create_time").alias("true_create_time"),
        col("arrived.create_time").alias("arrived_create_time"),
        (date_of("placed.create_time") != date_of("arrived.create_time")).alias(
            "date_changes"
        ),
    )


def wait_coverage(
    order_messages: DataFrame,
    line_messages: DataFrame,
    waits_seconds: Sequence[int] = WAITS_SECONDS,
) -> DataFrame:
    """Return the daily share of order lines that a stream join would match for each wait time.

    A line's nearest order message is the last one before it or the first one after it. Two as-of
    joins, the second on negated timestamps, find both without a many-to-many join of redeliveries.
    They run on distinct arrivals, so a large order whose lines arrive together is a single row.
    """
    arrival_keys = ["order_id", "arrived_at"]
    arrival_us = unix_micros("arrived_at")
    orders = materialize(
        parse_orders(order_messages).select(col("id").alias("order_id"), "arrived_at")
    )

    def compute_gaps(timestamp_us: Column) -> DataFrame:
        matched = as_of_join(
            line_messages.select(arrival_keys).distinct(),
            orders,
            "nearest",
            keys=["order_id"],
            at=timestamp_us,
            since=timestamp_us,
            tie_break=[],
            chunk=TIME_CHUNK_MS * 1000,
        )
        return matched.withColumn("gap", timestamp_us - col("nearest.since"))

    coverage_aggs = [
        struct(
            lit(wait).alias("wait_seconds"),
            count("*").alias("line_count"),
            count_if(col("gap") <= wait * 1_000_000).alias("matched_lines"),
        )
        for wait in waits_seconds
    ]
    min_gaps = (
        compute_gaps(arrival_us)
        .union(compute_gaps(-arrival_us))
        .groupBy(arrival_keys)
        .agg(F.min("gap").alias("gap"))
    )
    return (
        skew_join(line_messages, min_gaps, arrival_keys, "left")
        .groupBy("id")
        .agg(
            date_of(F.min("arrived_at")).alias("arrival_date"),
            F.min("gap").alias("gap"),
        )
        .groupBy("arrival_date")
        .agg(array(coverage_aggs).alias("outcomes"))
        .select("arrival_date", inline("outcomes"))
        .withColumn("share", col("matched_lines") / col("line_count"))
    )
