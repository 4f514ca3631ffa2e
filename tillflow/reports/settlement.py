"""Order outcome and payment reconciliation reports, using updates found only in the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tillflow.functions.times import date_of
from tillflow.functions.values import money_sum_or_zero, read_money, read_time
from tillflow.operators.changes import (
    DATABASE,
    build_table_snapshot,
    extract_order_images,
)
from tillflow.operators.orders import CANCELLED, COMPLETED, PAID, SHIPPED, UNPAID
from tillflow.relational.ranking import get_latest_messages

_SETTLED_STATUSES = (PAID, SHIPPED, COMPLETED)


def order_outcomes(change_log: DataFrame, database: str = DATABASE) -> DataFrame:
    """Aggregate order counts and original amounts by creation date and current `outcome`.

    The dashboard counts every order at insert time; this shows how much of that is still valid.
    """
    images = extract_order_images(
        change_log, "create_time", "total_amount", database=database
    )
    inserts = images.filter(col("op") == "INSERT").withColumns(
        {"msg_id": col("entry_id"), "create_date": date_of(read_time("create_time"))}
    )
    status = col("order_status")
    outcome = (
        when(status.isin(*_SETTLED_STATUSES), "paid")
        .when(status == UNPAID, "unpaid")
        .when(status == CANCELLED, "cancelled")
        .otherwise("unknown")
    )
    snapshot = build_table_snapshot(
        change_log, "order_info", "order_status", database=database
    )
    return (
        get_latest_messages(inserts.filter(isnotnull("create_date")))
        .join(snapshot.withColumn("outcome", outcome), "id", "left")
        .fillna({"outcome": "deleted"})
        .groupBy("create_date", "outcome")
        .agg(
            count("*").alias("orders"),
            money_sum_or_zero(read_money("total_amount")).alias("amount"),
        )
    )


def find_payment_discrepancies(
    change_log: DataFrame, adjustments: DataFrame, database: str = DATABASE
) -> DataFrame:
    """Find orders whose payments do not match their status or amount, with the first `finding`.

    `net_paid` sums an order's transactions (`bookings`): change log payments, plus charges and
    refunds from `adjustments`. It should equal the order amount for paid orders, otherwise zero.
    """
    amount = read_money("total_amount")
    kind = col("kind")
    net_paid = col("net_paid")
    orders = build_table_snapshot(
        change_log, "order_info", "order_status", "total_amount", database=database
    )
    payments = build_table_snapshot(
        change_log, "payment_info", "order_id", "total_amount", database=database
    )
    signed_amount = read_money("amount") * when(kind == "charge", 1).when(
        kind == "refund", -1
    )
    payment_totals = (
        payments.select("order_id", amount.alias("amount"))
        .union(adjustments.distinct().select("order_id", signed_amount))
        .groupBy("order_id")
        .agg(
            count("*").alias("bookings"),
            count("amount").alias("readable"),
            money_sum_or_zero("amount").alias("net_paid"),
        )
    )
    status = col("order_status")
    order_total = col("total_amount")
    paid_order_discrepancy = (
        when(col("bookings") == 0, "no_payment")
        .when(order_total.isNull(), "unreadable")
        .when(net_paid < order_total, "underpaid")
        .when(net_paid > order_total, "overpaid")
    )
    discrepancy = (
        when(col("readable") < col("bookings"), "unreadable")
        .when(status.isin(*_SETTLED_STATUSES), paid_order_discrepancy)
        .when(net_paid == 0, None)
        .when(net_paid < 0, "over_refunded")
        .when(isnull("id"), "no_order")
        .when(status == CANCELLED, "refund_due")
        .otherwise("not_marked_paid")
    )
    return (
        orders.withColumns({"order_id": col("id"), "total_amount": amount})
        .join(payment_totals, "order_id", "full_outer")
        .fillna(0, ["bookings", "net_paid"])
        .withColumn("finding", discrepancy)
        .filter(isnotnull("finding"))
        .drop("id", "readable")
    )
