"""Batch loads for orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct, to_json, trunc

from tillflow.operators.changes import DATABASE, route_changes
from tillflow.operators.orders import (
    get_latest_orders,
    get_first_orders,
    flag_first_orders,
    flag_new_buyers,
    get_rejected_orders,
)
from tillflow.operators.sales import get_latest_lines, build_sale_details, parse_lines
from tillflow.operators.users import get_latest_users
from tillflow.sources.feeds import LINES, ORDERS, USERS, Feed
from tillflow.sources.folders import materialize
from tillflow.sources.keyed_tables import RankedTable, RevisedTable
from tillflow.sources.serving import order_bootstrap_table, order_table, sale_table
from tillflow.sources.tables import Table, save_table


def load_order_table(orders: DataFrame, root: str) -> None:
    """Bootstrap the order table from current orders before the streaming job starts."""
    spark = orders.sparkSession
    orders = materialize(orders)
    by_month = orders.withColumn("month", trunc("create_date", "month"))
    order_table(spark, root).load(flag_first_orders(orders, get_first_orders(orders)))
    order_bootstrap_table(spark, root).replace(by_month)


def known_buyers_table(spark: SparkSession, path: str) -> RevisedTable:
    """Return the table of users who have placed at least one order."""
    return RevisedTable(spark, path, "user_id string", keys=["user_id"])


def flag_new_buyers_in_load(
    order_messages: DataFrame, known_buyers: RevisedTable, load_id: int
) -> DataFrame:
    """Flag orders from users not seen in earlier loads, and record those users as known buyers.

    Load ids increase from 0. Rerunning a load with the same id produces the same flags.
    """
    batch_table = known_buyers.for_batch(load_id)
    orders = get_latest_orders(order_messages)
    flagged = materialize(
        flag_new_buyers(orders, batch_table.lookup(order_messages.select("user_id")))
    )
    batch_table.put(flagged.filter(col("order_flag") == 1))
    return flagged


def line_table(spark: SparkSession, path: str) -> RankedTable:
    """Return the table of typed order lines, which keeps the latest version of each line."""
    schema = """
        order_detail_id string, order_id string, sku_id string, sku_name string, img_url string,
        sku_price decimal(18,2), sku_num int, line_amount decimal(18,2), msg_id bigint, row_no int
    """
    latest_first = [desc("msg_id"), desc("row_no")]
    return RankedTable(
        spark, path, schema, keys=["order_detail_id"], precedence=latest_first
    )


def load_lines(line_messages: DataFrame, table: RankedTable) -> None:
    """Upsert a batch of order line messages. Loads are idempotent and may arrive out of order."""
    table.upsert(parse_lines(line_messages))


def rebuild_sale_details(
    change_log: DataFrame, root: str, database: str = DATABASE
) -> Table:
    """Rebuild `<root>/sale_details` from a complete change log.

    Invalid row images are written to `<root>/quarantine/images` with the rejection reason.
    """
    records = materialize(route_changes(change_log, database))
    orders, lines, users = (
        feed.decode(records.filter(col("topic") == feed.topic))
        for feed in (ORDERS, LINES, USERS)
    )

    def get_rows_missing_id(messages: DataFrame) -> DataFrame:
        return messages.filter(isnull("id")).withColumn("reason", lit("missing id"))

    def to_quarantine_rows(feed: Feed, rejects: DataFrame) -> DataFrame:
        row_image = to_json(struct(*feed.fields))
        return rejects.select(lit(feed.topic), "msg_id", "row_no", "reason", row_image)

    quarantined = (
        to_quarantine_rows(ORDERS, get_rejected_orders(orders))
        .union(to_quarantine_rows(LINES, get_rows_missing_id(lines)))
        .union(to_quarantine_rows(USERS, get_rows_missing_id(users)))
        .toDF("topic", "entry_id", "row_no", "reason", "image")
    )
    save_table(quarantined, f"{root}/quarantine/images", "topic")

    sales = build_sale_details(
        get_latest_orders(orders), get_latest_lines(lines), get_latest_users(users)
    )
    table = sale_table(change_log.sparkSession, root)
    table.replace(sales)
    return table
