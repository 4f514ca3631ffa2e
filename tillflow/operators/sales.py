"""Build sales records by joining order lines with orders and buyers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tillflow.functions.people import age_on
from tillflow.functions.times import SECOND_MICROS, SECOND_MS, floor_div
from tillflow.functions.values import MONEY_TYPE, read_money, read_quantity
from tillflow.operators.orders import parse_orders
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import with_running_aggregate
from tillflow.relational.ranking import first_per_key, get_latest_messages

# Maximum arrival time difference between an order and its lines in the stream-stream join.
MAX_WAIT_SECONDS = 300
SLOTS_PER_ORDER = 2

SALE_VALUE_COLUMNS = (
    "order_id order_status create_time user_id sku_id sku_price sku_name".split()
)


def parse_lines(messages: DataFrame) -> DataFrame:
    """Drop line messages with a null id, parse price and quantity, and compute `line_amount`."""
    parsed = messages.filter(col("id").isNotNull()).select(
        col("id").alias("order_detail_id"),
        "order_id",
        "sku_id",
        "sku_name",
        "img_url",
        read_money("order_price").alias("sku_price"),
        read_quantity("sku_num").alias("sku_num"),
        "msg_id",
        "row_no",
        "arrived_at",
    )
    return parsed.withColumn(
        "line_amount", (col("sku_price") * col("sku_num")).cast(MONEY_TYPE)
    )


def get_latest_lines(messages: DataFrame) -> DataFrame:
    """Return the latest parsed message for each order line."""
    return get_latest_messages(parse_lines(messages), "order_detail_id")


def _select_order_facts(orders: DataFrame) -> DataFrame:
    renamed = orders.withColumnsRenamed({"id": "order_id", "create_date": "dt"})
    return renamed.select(
        "order_id",
        "order_status",
        "create_time",
        "dt",
        "user_id",
        "province_id",
        "total_amount",
    )


def join_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to their orders, adding the order attributes and the order date as `dt`."""
    return skew_join(lines, _select_order_facts(orders), "order_id")


def outer_join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join orders and lines, with `match_status` indicating which sides are present.

    Implemented as a left join plus an anti join because Spark cannot split a skewed partition
    of a full outer join, and all lines with a null order id share one join key.
    """
    order_facts = _select_order_facts(orders)
    status = when(col("create_time").isNull(), "line_only").otherwise("matched")
    joined_lines = skew_join(lines, order_facts, "order_id", "left").withColumn(
        "match_status", status
    )
    unmatched_orders = order_facts.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    combined = joined_lines.unionByName(
        unmatched_orders.withColumn("match_status", lit("order_only")),
        allowMissingColumns=True,
    )
    return combined.select(
        "order_id",
        "order_detail_id",
        "match_status",
        "user_id",
        "create_time",
        "total_amount",
        "sku_id",
        "sku_price",
    )


def with_buyer_attributes(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Add the buyer's gender, level and age on `dt`; they are null for an unknown buyer."""
    profile = struct("user_level", "birthday", "gender").alias("profile")
    return flatten_buyer_profile(
        skew_join(sales, users.select("user_id", profile), "user_id", "left")
    )


def flatten_buyer_profile(sales: DataFrame) -> DataFrame:
    """Flatten the `profile` struct into `user_gender`, `user_age` and `user_level`."""
    attributes = {
        "user_gender": col("profile.gender"),
        "user_age": age_on("dt", "profile.birthday"),
        "user_level": col("profile.user_level"),
    }
    return sales.withColumns(attributes).drop("profile")


def build_sale_details(
    orders: DataFrame, lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Join lines to their orders and enrich them with buyer attributes."""
    return with_buyer_attributes(join_sales(orders, lines), users)


def join_on_arrival(
    orders: DataFrame, lines: DataFrame, max_wait_seconds: int, num_salts: int = 1
) -> DataFrame:
    """Join order and line messages that arrive within `max_wait_seconds` of each other.

    `orders` requires `id` and `order_arrived_at`; `lines` requires `order_detail_id`, `order_id`
    and `line_arrived_at`. On watermarked streams, the time bounds let Spark evict a message from
    state once it can no longer match.

    The join key includes a time bucket. Buckets are twice the maximum wait, so an order's join
    interval overlaps exactly `SLOTS_PER_ORDER` of them. This spreads a hot order id across state
    partitions and limits comparisons to messages with nearby arrival times. Within a bucket,
    an order's lines are salted across `num_salts` keys, and the order is replicated to each.
    """
    if max_wait_seconds <= 0 or num_salts <= 0:
        raise ValueError("the longest wait and the number of salts must be positive")
    max_wait = lit(timedelta(seconds=max_wait_seconds))
    max_wait_ms = max_wait_seconds * SECOND_MS
    order_time = col("order_arrived_at")
    line_time = col("line_arrived_at")

    def get_base_key(epoch_ms: Column) -> Column:
        return floor_div(epoch_ms, SLOTS_PER_ORDER * max_wait_ms) * num_salts

    min_order_key = get_base_key(unix_millis(order_time) - max_wait_ms)
    order_keys = sequence(
        min_order_key, min_order_key + (SLOTS_PER_ORDER * num_salts - 1)
    )
    line_key = get_base_key(unix_millis(line_time)) + pmod(
        F.hash("order_detail_id"), lit(num_salts)
    )
    join_condition = (
        (col("id") == col("order_id"))
        & (col("order_cell") == col("line_cell"))
        & line_time.between(order_time - max_wait, order_time + max_wait)
    )
    return (
        orders.withColumn("order_cell", explode(order_keys))
        .join(lines.withColumn("line_cell", line_key), join_condition)
        .drop("order_cell", "line_cell")
    )


def prepare_orders_for_join(order_messages: DataFrame) -> DataFrame:
    """Parse valid order messages into the schema expected by `join_on_arrival`."""
    return parse_orders(order_messages).select(
        "id",
        "order_status",
        "create_time",
        "user_id",
        col("create_date").alias("dt"),
        array("msg_id", "row_no").alias("order_position"),
        col("arrived_at").alias("order_arrived_at"),
    )


def prepare_lines_for_join(line_messages: DataFrame) -> DataFrame:
    """Parse valid line messages into the schema expected by `join_on_arrival`."""
    return parse_lines(line_messages).select(
        "order_detail_id",
        "order_id",
        "sku_id",
        "sku_price",
        "sku_name",
        array("msg_id", "row_no").alias("line_position"),
        col("arrived_at").alias("line_arrived_at"),
    )


def convert_pairs_to_sales(pairs: DataFrame) -> DataFrame:
    """Convert joined order-line pairs to sales, adding the match time and a deduplication rank.

    Expects the columns from `prepare_orders_for_join` and `prepare_lines_for_join`.
    """
    return pairs.select(
        "order_detail_id",
        *SALE_VALUE_COLUMNS,
        "dt",
        greatest("order_arrived_at", "line_arrived_at").alias("matched_at"),
        concat("line_position", "order_position").alias("pair_rank"),
    )


def get_latest_pairs(sales: DataFrame) -> DataFrame:
    """Keep the latest pair per line, ranked by line message position, then order message position."""
    return first_per_key(sales, ["order_detail_id"], desc("pair_rank"))


def simulate_stream_join(
    orders: DataFrame, lines: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Compute the stream join's final result in batch, avoiding a many-to-many join on resends.

    Time buckets are twice the maximum wait, so a line's join interval covers the end of one bucket
    and the start of the next. Backward and forward running maxima find the latest order message
    in each part.
    """
    max_wait_micros = max_wait_seconds * SECOND_MICROS
    direction = col("direction")
    time_micros = col("moment")
    candidate = struct("order_position", struct(orders.columns).alias("order")).alias(
        "offer"
    )
    candidate_orders = orders.select(
        col("id").alias("order_id"), "order_arrived_at", candidate
    )
    interval_bound = unix_micros("line_arrived_at") + direction * max_wait_micros
    timeline = (
        lines.unionByName(candidate_orders, allowMissingColumns=True)
        .withColumn("direction", explode(lit([-1, 1]).cast("array<bigint>")))
        .withColumn("moment", coalesce(interval_bound, unix_micros("order_arrived_at")))
        .withColumns(
            {
                "slot": floor_div(time_micros, 2 * max_wait_micros),
                "step": direction * time_micros,
            }
        )
    )
    with_latest_order = with_running_aggregate(
        timeline,
        F.max,
        col("offer"),
        "latest",
        keys=["order_id", "slot", "direction"],
        order=["step", "line_arrived_at"],
        chunk=SECOND_MICROS,
    )
    matched = with_latest_order.dropna(subset=["line_arrived_at", "latest"])
    return get_latest_pairs(
        convert_pairs_to_sales(matched.select(*lines.columns, "latest.order.*"))
    )


def find_unmatched_messages(messages: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Return messages with no `order_id` match on the other `side` within `max_wait_seconds`.

    With time buckets as wide as the maximum wait, only each side's earliest and latest arrival per
    bucket need checking, and only against that bucket and the two adjacent ones.
    """
    max_wait_micros = max_wait_seconds * SECOND_MICROS
    arrival_micros = unix_micros("arrived_at")
    bucket = col("slot")
    join_keys = ["order_id", "is_order", "slot"]
    bucketed = messages.withColumns(
        {
            "is_order": col("side") == "order",
            "slot": floor_div(arrival_micros, max_wait_micros),
        }
    )
    other_side_bounds = (
        bucketed.groupBy(join_keys)
        .agg(array(F.min(arrival_micros), F.max(arrival_micros)).alias("ends"))
        .withColumn("is_order", ~col("is_order"))
        .withColumn("slot", explode(sequence(bucket - 1, bucket + 1)))
        .groupBy(join_keys)
        .agg(flatten(collect_list("ends")).alias("ends"))
    )
    has_match = coalesce(
        exists("ends", lambda bound: F.abs(bound - arrival_micros) <= max_wait_micros),
        lit(False),
    )
    return (
        skew_join(bucketed, other_side_bounds, join_keys, "left")
        .filter(~has_match)
        .select(messages.columns)
    )
