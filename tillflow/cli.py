"""The command line: streaming jobs, dashboard requests and ready-made plans."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tillflow.loads.devices import backfill_daily_active, update_first_seen_dates
from tillflow.loads.logs import reload_archive
from tillflow.loads.sales import repair_sales
from tillflow.operators.alerts import CouponRule
from tillflow.operators.changes import DATABASE
from tillflow.plans.catalog import PLANS
from tillflow.plans.shop import Shop
from tillflow.reports.dashboard import Dashboard
from tillflow.reports.search import search_page, search_shares
from tillflow.session import get_session
from tillflow.sources import schemas
from tillflow.sources.keyed_tables import KeyedTable
from tillflow.sources.serving import (
    daily_active_table,
    enriched_sale_table,
    matched_sale_table,
    sale_table,
    startup_quarantine,
)
from tillflow.sources.tables import Table
from tillflow.sources.topics import FolderTopics, KafkaTopics, StandInTopics, Topics
from tillflow.streaming.alerts import CouponAlertJob
from tillflow.streaming.application import Application
from tillflow.streaming.database import MirrorJob, UnpaidOrdersJob, UserTableJob
from tillflow.streaming.devices import (
    DailyActiveJob,
    DeviceRegistryJob,
    HourlyAudienceJob,
)
from tillflow.streaming.events import EventTableJob, TrendingItemsJob
from tillflow.streaming.job import BATCH_INTERVAL, StreamJob
from tillflow.streaming.order_status import OrderStatusJob
from tillflow.streaming.orders import HourlyRevenueJob, OrderJob
from tillflow.streaming.routers import ChangeRouter, LogRouter
from tillflow.streaming.sales import EnrichedSalesJob, SaleDetailJob
from tillflow.streaming.sessions import SessionJob
from tillflow.streaming.subscriptions import TopicMonitor
from tillflow.streaming.timeouts import JoinTimeoutJob

JOBS: Sequence[type[StreamJob]] = (
    LogRouter,
    ChangeRouter,
    DailyActiveJob,
    OrderJob,
    OrderStatusJob,
    CouponAlertJob,
    SaleDetailJob,
    EnrichedSalesJob,
    JoinTimeoutJob,
    HourlyRevenueJob,
    UserTableJob,
    DeviceRegistryJob,
    HourlyAudienceJob,
    EventTableJob,
    SessionJob,
    TrendingItemsJob,
    MirrorJob,
    UnpaidOrdersJob,
    TopicMonitor,
)

BROKERS = {"kafka://": KafkaTopics, "standin:": StandInTopics}
MAX_DISPLAY_ROWS = 50


def topics(location: str) -> Topics:
    """`kafka://<servers>`, `standin:<folder>`, or a folder of topics, optionally after `topics:`.

    The first two may go on with `?topic.<name>=<the broker's name>&<option>=<value>&...`.
    """
    for scheme, broker in BROKERS.items():
        if location.startswith(scheme):
            address, _, query = location.removeprefix(scheme).partition("?")
            options = dict(parse_qsl(query, strict_parsing=True))
            renamed = [key for key in options if key.startswith("topic.")]
            names = {key.removeprefix("topic."): options.pop(key) for key in renamed}
            return broker(address, names, options)
    return FolderTopics(location.removeprefix("topics:"))


def feed_source(location: str) -> str | Topics:
    """A broker as for topics, `topics:<folder>`, or a folder in which Parquet files land."""
    return topics(location) if location.startswith((*BROKERS, "topics:")) else location


def coupon_rule(text: str) -> CouponRule:
    """`<window seconds>,<slide seconds>,<least accounts>`."""
    return CouponRule(*map(int, text.split(",")))


# How the text of an option becomes a parameter, by the parameter's annotation.
_CONVERTERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "int | None": int,
    "float": float,
    "Topics": topics,
    "Topics | None": topics,
    "Source": feed_source,
    "CouponRule": coupon_rule,
}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    ]


def _add_command(
    commands: argparse._SubParsersAction, name: str, target: Callable
) -> argparse.ArgumentParser:
    """A subcommand with one option for each parameter of a job or function."""
    description = inspect.getdoc(target)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = commands.add_parser(name, help=summary, description=description)
    for parameter in _get_cli_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation == "bool":
            switch = argparse.BooleanOptionalAction
            parser.add_argument(flag, action=switch, default=parameter.default)
            continue
        convert = _CONVERTERS[parameter.annotation]
        form = convert.__doc__ if inspect.isfunction(convert) else ""
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=convert, required=True, help=form)
        else:
            hint = f"{form} Default: %(default)s"
            parser.add_argument(
                flag, type=convert, default=parameter.default, help=hint
            )
    parser.set_defaults(target=target)
    return parser


def application(
    spark: SparkSession,
    requests: str,
    changes: str,
    root: str,
    database: str = DATABASE,
    topics: Topics | None = None,
    time_zone: str = "UTC",
    alerts: bool = True,
    sales: bool = True,
    buyers: bool = False,
    from_newest: bool = False,
    batch_limit: int | None = None,
) -> Application:
    """Runs both routers and the daily-active, order, alert and sale jobs under one root.

    Without `topics`, they hand over through folders there. `buyers` adds the sales with their
    buyers' profiles, which live searches read. `from_newest` and `batch_limit` go to every job.
    """
    jobs = Application(
        spark, root, topics, from_newest=from_newest, batch_limit=batch_limit
    )
    jobs.add_dashboard_jobs(requests, changes, database, time_zone)
    if alerts:
        jobs.add(CouponAlertJob, jobs.topics)
    if sales:
        jobs.add(SaleDetailJob, orders=jobs.topics, lines=jobs.topics)
    if buyers:
        jobs.add(
            EnrichedSalesJob, orders=jobs.topics, lines=jobs.topics, users=jobs.topics
        )
    return jobs


def load(spark: SparkSession, data_dir: str, root: str) -> None:
    """Fills the daily-active, order and sale tables under a root from stored history."""
    shop = Shop(spark, data_dir)
    shop.load_dashboard(root)
    shop.load_sale_details(root)


def backfill(spark: SparkSession, root: str) -> None:
    """Merges the quarantined late startups into the daily-active table; stop its job first."""
    late = startup_quarantine(spark, root).read()
    backfill_daily_active(late, daily_active_table(spark, root)).show(MAX_DISPLAY_ROWS)
    update_first_seen_dates(spark, root, late)


def repair(spark: SparkSession, data_dir: str, root: str) -> None:
    """Adds the sales that missed the stream join, from stored history; stop its job first."""
    shop = Shop(spark, data_dir)
    table = matched_sale_table(spark, root)
    repair_sales(shop.order_messages(), shop.line_messages(), table).show(
        MAX_DISPLAY_ROWS
    )


def reload_logs(spark: SparkSession, archive: str, root: str, days: str = "") -> None:
    """Reads the log archive, or its comma-separated days, into typed tables under a root."""
    reload_archive(spark, archive, root, days.split(",") if days else None)


def totals(spark: SparkSession, root: str, day: str) -> DataFrame:
    """A day's active devices, new devices and order amount, from the tables under a root."""
    return Dashboard(spark, root).totals(day)


def hourly(spark: SparkSession, root: str, metric: str, day: str) -> DataFrame:
    """The hourly curve of `dau` or `order_amount` on a day and on the day before."""
    return Dashboard(spark, root).hourly_comparison(metric, day).orderBy("hour_of_day")


def search(
    spark: SparkSession,
    root: str,
    skus: str,
    day: str,
    keyword: str = "",
    offset: int = 0,
    size: int = 10,
    live: bool = False,
) -> DataFrame:
    """A page of a day's sales that match a keyword.

    `skus` is the catalogue's location. `live` searches the streamed sales, not the loaded ones.
    """
    catalogue = spark.read.schema(schemas.SKU_SCHEMA).parquet(skus)
    return search_page(
        _get_sales_table(spark, root, live), catalogue, day, keyword, offset, size
    )


def shares(
    spark: SparkSession, root: str, day: str, keyword: str = "", live: bool = False
) -> DataFrame:
    """The age and gender shares of a day's loaded or `live` sales that match a keyword."""
    return search_shares(_get_sales_table(spark, root, live), day, keyword)


def _get_sales_table(spark: SparkSession, root: str, live: bool) -> Table | KeyedTable:
    return enriched_sale_table(spark, root) if live else sale_table(spark, root)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    groups = parser.add_subparsers(required=True)

    def group(name: str, summary: str) -> argparse._SubParsersAction:
        return groups.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )

    streams = group("stream", "start or resume a streaming job")
    for name, job in {
        "application": application,
        **{job.name: job for job in JOBS},
    }.items():
        command = _add_command(streams, name, job)
        command.add_argument(
            "--interval", default=BATCH_INTERVAL, help="Default: %(default)s"
        )
        command.add_argument(
            "--once", action="store_true", help="stop when all input is read"
        )

    tables = group("tables", "fill stored tables in batch")
    for function in (load, backfill, repair, reload_logs):
        _add_command(tables, function.__name__, function)

    requests = {
        function.__name__: function for function in (totals, hourly, search, shares)
    }
    for commands, functions in (
        (group("dashboard", "answer a dashboard request from stored tables"), requests),
        (group("plan", "run a ready-made plan over a folder of shop tables"), PLANS),
    ):
        for name, function in functions.items():
            command = _add_command(commands, name, function)
            command.add_argument(
                "--save", help="write all rows to this new Parquet folder"
            )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    spark = spark or get_session()
    values = {
        p.name: getattr(options, p.name) for p in _get_cli_parameters(options.target)
    }
    match options.target(spark, **values):
        case DataFrame() as result if options.save:
            result.write.parquet(options.save)
        case DataFrame() as result:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        case StreamJob() | Application() as jobs if options.once:
            jobs.catch_up()
        case StreamJob() | Application() as jobs:
            jobs.start(options.interval)
            spark.streams.awaitAnyTermination()
