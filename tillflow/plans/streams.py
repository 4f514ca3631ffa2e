"""Plans that replay one or more feeds through a single streaming job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_millis

from tillflow.functions.times import SECOND_MS
from tillflow.plans.shop import Shop
from tillflow.reports.activity import active_and_new_by_hour
from tillflow.sources.folders import create_scratch_folder
from tillflow.sources.replay import Replay, choose_state_options
from tillflow.streaming.alerts import CouponAlertJob
from tillflow.streaming.application import Application, Job
from tillflow.streaming.database import MirrorJob, UnpaidOrdersJob, UserTableJob
from tillflow.streaming.devices import (
    DailyActiveJob,
    DeviceRegistryJob,
    HourlyAudienceJob,
)
from tillflow.streaming.events import EventTableJob, TrendingItemsJob
from tillflow.streaming.job import catch_up
from tillflow.streaming.order_status import STATUS_COLUMNS, OrderStatusJob
from tillflow.streaming.orders import HourlyRevenueJob, OrderJob
from tillflow.streaming.sales import EnrichedSalesJob, SaleDetailJob
from tillflow.streaming.sessions import SessionJob
from tillflow.streaming.timeouts import JoinTimeoutJob


def _replay_job(job_type: type[Job], *source_dfs: DataFrame) -> Job:
    """Replay the DataFrames through a streaming job in micro-batches and return the job."""
    spark = source_dfs[0].sparkSession
    root = create_scratch_folder(spark, job_type.name)
    replay = Replay(root, *source_dfs)
    state_options = choose_state_options(*source_dfs, copies=job_type.state_copies)
    job = Application(spark, root).add(job_type, *replay.inboxes, **state_options)
    replay.run(job.catch_up)
    return job


def dau_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily-active table: each device's first launch per day, including late data."""
    job = _replay_job(DailyActiveJob, Shop(spark, data_dir).startups())
    return job.table.read().drop("log_id")


def dau_in_local_time(
    spark: SparkSession,
    data_dir: str,
    time_zones: str = "Asia/Shanghai,America/New_York",
) -> DataFrame:
    """Count active and new devices by local date and hour for each comma-separated time zone."""
    root = create_scratch_folder(spark, "local-time")
    replay = Replay(root, Shop(spark, data_dir).startups())
    state_options = choose_state_options(*replay.tables)
    jobs = [
        Application(spark, f"{root}/zone-{index}", **state_options).add(
            DailyActiveJob, *replay.inboxes, time_zone=time_zone
        )
        for index, time_zone in enumerate(time_zones.split(","))
    ]
    replay.run(lambda: catch_up(*jobs))
    reports = [
        active_and_new_by_hour(job.table.read(), job.first_days.read()).select(
            lit(job.time_zone).alias("time_zone"), "*"
        )
        for job in jobs
    ]
    return reduce(DataFrame.union, reports)


def order_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders with phone numbers masked and each buyer's first order flagged."""
    job = _replay_job(OrderJob, Shop(spark, data_dir).order_messages())
    return job.table.read().drop("msg_id", "row_no")


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order in the change log with its current status and deletion flag."""
    orders = _replay_job(
        OrderStatusJob, Shop(spark, data_dir).change_entries()
    ).table.read()
    order_columns = [
        "id",
        "user_id",
        "total_amount",
        "create_time",
        "create_date",
        "order_flag",
    ]
    return orders.select(*order_columns, *STATUS_COLUMNS)


def coupon_alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per device and minute when three accounts claim coupons without a click."""
    job = _replay_job(CouponAlertJob, Shop(spark, data_dir).events())
    return job.table.read().drop("log_date")


def sale_detail_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their orders when they arrive within five minutes of each other."""
    shop = Shop(spark, data_dir)
    job = _replay_job(SaleDetailJob, shop.order_messages(), shop.line_messages())
    return job.table.read().drop("matched_at", "pair_rank")


def stream_sales_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed sales with the buyer profile known when the order and line were matched."""
    shop = Shop(spark, data_dir)
    feeds = shop.order_messages(), shop.line_messages(), shop.user_messages()
    sales = _replay_job(EnrichedSalesJob, *feeds).table.read()
    return sales.drop("order_status", "create_time", "sku_name", "pair_rank")


def stream_join_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and line messages still unmatched after five minutes, for reconciliation."""
    shop = Shop(spark, data_dir)
    orders = shop.order_messages()
    lines = shop.line_messages()
    job = _replay_job(JoinTimeoutJob, orders, lines)
    arrivals = orders.select("arrived_at").union(lines.select("arrived_at"))
    last_arrival_ms = arrivals.agg(unix_millis(F.max("arrived_at"))).first()[0] or 0
    # No more matches can arrive after the replay, so advance time to expire pending messages.
    job.advance_to(last_arrival_ms + (job.max_wait_seconds + 1) * SECOND_MS)
    job.catch_up()
    return job.table.read().drop("row_no")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly order counts and revenue, corrected whenever an order is resent."""
    job = _replay_job(HourlyRevenueJob, Shop(spark, data_dir).order_messages())
    return job.table.read().drop("priced_orders")


def stream_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current profile with first-seen and last-updated times."""
    return _replay_job(UserTableJob, Shop(spark, data_dir).user_messages()).table.read()


def stream_device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first launch, last launch and number of active days."""
    return _replay_job(DeviceRegistryJob, Shop(spark, data_dir).startups()).table.read()


def stream_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events stored by event date, with duplicate deliveries removed."""
    return _replay_job(EventTableJob, Shop(spark, data_dir).events()).table.read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's sessions, split on inactivity gaps longer than 30 minutes."""
    return (
        _replay_job(SessionJob, Shop(spark, data_dir).events())
        .table.read()
        .drop("end_date")
    )


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked items per one-hour window, sliding every 15 minutes."""
    return _replay_job(TrendingItemsJob, Shop(spark, data_dir).events()).ranking()


def approx_hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and estimate distinct devices and accounts per hour, in bounded memory."""
    return _replay_job(HourlyAudienceJob, Shop(spark, data_dir).events()).table.read()


def binlog_table_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of every shop table after merging inserts, updates and deletes."""
    return _replay_job(MirrorJob, Shop(spark, data_dir).change_entries()).rows()


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were still unpaid at their deadline, with any later payment."""
    return _replay_job(
        UnpaidOrdersJob, Shop(spark, data_dir).change_entries()
    ).table.read()
