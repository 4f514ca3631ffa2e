"""Order message parsing, masking, deduplication and first-order detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillflow.functions.people import mask_phone
from tillflow.functions.times import date_of, hour_of
from tillflow.functions.values import is_blank, read_money, read_time
from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import first_per_key, get_latest_messages
from tillflow.sources.feeds import ORDERS

# Values of `order_status`.
UNPAID = "1"
PAID = "2"
SHIPPED = "3"
COMPLETED = "4"
CANCELLED = "5"

REJECTED_ORDERS_SCHEMA = f"{ORDERS.schema}, row_no int, reason string"


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse order amounts and timestamps, and add `create_date` and `create_hour`.

    Messages without an id or a valid `create_time` are dropped; other malformed values become
    null. Phone numbers are not masked, so use `clean_orders` for data that will be stored.
    """
    parsed_df = messages.withColumns(
        {
            "total_amount": read_money("total_amount"),
            "create_time": read_time("create_time"),
            "expire_time": read_time("expire_time"),
            "operate_time": read_time("operate_time"),
        }
    )
    valid_df = parsed_df.filter(col("id").isNotNull() & col("create_time").isNotNull())
    return valid_df.withColumns(
        {"create_date": date_of("create_time"), "create_hour": hour_of("create_time")}
    )


def clean_orders(messages: DataFrame) -> DataFrame:
    """Apply `parse_orders` and mask phone numbers."""
    return parse_orders(messages).withColumn(
        "consignee_tel", mask_phone("consignee_tel")
    )


def get_rejected_orders(messages: DataFrame) -> DataFrame:
    """Return the messages that `parse_orders` drops, with a `reason` and masked phone numbers."""
    reason = (
        when(col("id").isNull(), "missing id")
        .when(is_blank(col("create_time")), "missing create_time")
        .when(read_time("create_time").isNull(), "malformed create_time")
    )
    annotated_df = messages.withColumns(
        {"reason": reason, "consignee_tel": mask_phone("consignee_tel")}
    )
    return annotated_df.filter(col("reason").isNotNull())


def get_latest_orders(messages: DataFrame) -> DataFrame:
    """Return one cleaned row per order, from its latest valid message."""
    return get_latest_messages(clean_orders(messages))


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return each buyer's earliest order regardless of status, breaking ties by lowest id."""
    orders_with_buyer = orders.filter(col("user_id").isNotNull())
    return first_per_key(orders_with_buyer, ["user_id"], "create_time", "id")


def flag_first_orders(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Set `order_flag` to 1 for orders whose id is in `first_orders`, and to 0 otherwise."""
    flags = first_orders.select("id", lit(1).alias("order_flag"))
    return orders.drop("order_flag").join(flags, "id", "left").fillna({"order_flag": 0})


def flag_new_buyers(orders: DataFrame, known_buyers: DataFrame) -> DataFrame:
    """Add `new_buyer` for users who are not in `known_buyers`, and flag their earliest order."""
    buyer_lookup = known_buyers.select("user_id", lit(True).alias("_known"))
    flagged_orders = (
        skew_join(orders, buyer_lookup, "user_id", "left")
        .withColumn("new_buyer", col("user_id").isNotNull() & col("_known").isNull())
        .drop("_known")
    )
    return flag_first_orders(
        flagged_orders, get_first_orders(flagged_orders.filter("new_buyer"))
    )
