"""Shared serving tables, written by streaming jobs and batch loads and read by dashboards."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillflow.sources.feeds import STARTUPS
from tillflow.sources.keyed_tables import RankedTable, RevisedTable
from tillflow.sources.tables import Quarantine, Table

_DAILY_ACTIVE_SCHEMA = """
    log_date date, mid string, uid string, appid string, area string, os string, ch string,
    log_type string, vs string, log_hour string, ts bigint, log_id bigint
"""

_ORDER_SCHEMA = """
    id string, province_id string, consignee string, order_comment string, consignee_tel string,
    order_status string, payment_way string, user_id string, img_url string,
    total_amount decimal(18,2), expire_time timestamp, delivery_address string,
    create_time timestamp, operate_time timestamp, tracking_no string, parent_order_id string,
    out_trade_no string, trade_body string, create_date date, create_hour string, order_flag int,
    msg_id bigint, row_no int
"""

_SALE_IDS_DDL = """
    order_detail_id string, order_id string, order_status string, create_time timestamp,
    user_id string, sku_id string
"""
_BUYER_DDL = "user_gender string, user_age int, user_level string"
_SALE_VALUES_DDL = "sku_price decimal(18,2), sku_name string, dt date"
# When the stream matched a sale's two messages, and their positions (line first, then order).
_MATCH_METADATA_DDL = "matched_at timestamp, pair_rank array<bigint>"


def daily_active_table(spark: SparkSession, root: str) -> RankedTable:
    """Return the table of each device's first startup per day, partitioned by date."""
    return RankedTable(
        spark,
        f"{root}/daily_active",
        _DAILY_ACTIVE_SCHEMA,
        keys=["mid"],
        partition_by="log_date",
        precedence=["ts", "log_id"],
    )


def device_first_seen_table(spark: SparkSession, root: str) -> RankedTable:
    """Return the table of devices, partitioned by first-seen date.

    When an earlier date is found, `is_first` becomes false on the superseded row.
    """
    schema = "log_date date, mid string, is_first boolean"
    path = f"{root}/first_days"
    return RankedTable(
        spark, path, schema, ["mid"], "log_date", precedence=["is_first"]
    )


def device_bootstrap_table(spark: SparkSession, root: str) -> Table:
    """Return the table of batch-loaded first-seen dates that seeds the daily-active job's state."""
    schema = "mid string, log_date date, month date"
    return Table(spark, f"{root}/handover/devices", schema, "month")


def startup_quarantine(spark: SparkSession, root: str) -> Quarantine:
    """Return the quarantine of startups rejected by the daily-active job, each with a `reason`."""
    return Quarantine(spark, root, "startups", f"{STARTUPS.schema}, reason string")


def order_table(spark: SparkSession, root: str) -> RevisedTable:
    """Return the order table, partitioned by creation date.

    Rows have masked phone numbers and first-order flags.
    """
    return RevisedTable(
        spark, f"{root}/orders", _ORDER_SCHEMA, keys=["id"], partition_by="create_date"
    )


def order_bootstrap_table(
    spark: SparkSession, root: str, job_name: str = "orders"
) -> Table:
    """Return the table of initially loaded orders that seeds the given job's state."""
    schema = """
        user_id string, create_time timestamp, id string, msg_id bigint, row_no int, month date
    """
    return Table(spark, f"{root}/handover/{job_name}", schema, "month")


def sale_table(spark: SparkSession, root: str) -> Table:
    """Return the table of order lines joined to orders and buyers, partitioned by order date."""
    return Table(
        spark,
        f"{root}/sale_details",
        f"{_SALE_IDS_DDL}, {_BUYER_DDL}, {_SALE_VALUES_DDL}",
        "dt",
    )


def matched_sale_table(spark: SparkSession, root: str) -> RevisedTable:
    """Return the table of streamed order lines matched to orders, partitioned by order date."""
    schema = f"{_SALE_IDS_DDL}, {_SALE_VALUES_DDL}, {_MATCH_METADATA_DDL}"
    return RevisedTable(
        spark, f"{root}/matched_sales", schema, ["order_detail_id"], "dt"
    )


def sale_bootstrap_table(sales: RevisedTable) -> Table:
    """Return the table of lines that repairs added to `sales`, used to seed its job's state."""
    return Table(
        sales.spark, f"{sales.path}_handover", "order_detail_id string, dt date", "dt"
    )


def enriched_sale_table(spark: SparkSession, root: str) -> RevisedTable:
    """Like `matched_sale_table`, but enriched with buyer attributes as of the match time."""
    schema = f"{_SALE_IDS_DDL}, {_SALE_VALUES_DDL}, {_MATCH_METADATA_DDL}, {_BUYER_DDL}"
    return RevisedTable(
        spark, f"{root}/enriched_sales", schema, ["order_detail_id"], "dt"
    )
