"""Orchestration of the routers that publish to topics and the jobs that consume them."""

from __future__ import annotations

from functools import reduce
from typing import Any, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.changes import DATABASE
from tillflow.sources.topics import FolderTopics, Topics
from tillflow.streaming.alerts import CouponAlertJob
from tillflow.streaming.devices import DailyActiveJob
from tillflow.streaming.job import BATCH_INTERVAL, StreamJob, catch_up
from tillflow.streaming.orders import OrderJob
from tillflow.streaming.routers import ChangeRouter, LogRouter
from tillflow.streaming.sales import SaleDetailJob

Job = TypeVar("Job", bound=StreamJob)

JOB_METRIC_NAMES = {
    DailyActiveJob: "dau",
    OrderJob: "orders",
    SaleDetailJob: "sales",
    CouponAlertJob: "alerts",
}


class Application:
    """Streaming jobs that share an output root and exchange JSON messages through topics.

    Each job is a query with its own checkpoint, so it can stop and restart independently.
    `options`, such as `batch_limit`, are passed to every job.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topics: Topics | None = None,
        **options: Any,
    ):
        self.spark = spark
        self.root = root
        self.topics = topics or FolderTopics(f"{root}/topics")
        self.options = options
        self.jobs: list[StreamJob] = []

    def add(self, job_type: type[Job], *sources: Any, **options: Any) -> Job:
        """Create and register a job with its output and checkpoint under the root directory."""
        checkpoint = f"{self.root}/checkpoints/{job_type.name}"
        options = {**self.options, **options}
        job = job_type(
            self.spark, *sources, output=self.root, checkpoint=checkpoint, **options
        )
        self.jobs.append(job)
        return job

    def add_dashboard_jobs(
        self,
        requests_path: str,
        changes_path: str,
        database: str = DATABASE,
        time_zone: str = "UTC",
    ) -> Self:
        """Register the jobs that build dashboard tables from raw requests and the change log."""
        self.add(LogRouter, requests_path, self.topics)
        self.add(ChangeRouter, changes_path, self.topics, database)
        self.add(DailyActiveJob, self.topics, time_zone=time_zone)
        self.add(OrderJob, self.topics)
        return self

    def start(self, interval: str = BATCH_INTERVAL) -> list[StreamingQuery]:
        """Start or resume all jobs. Routers start last so that no consumer skips their output."""
        ordered_jobs = [*self._stage(routers=False), *self._stage(routers=True)]
        return [job.start(interval) for job in ordered_jobs]

    def catch_up(self) -> None:
        """Process all available input, running the routers first and then the other jobs."""
        catch_up(*self._stage(routers=True))
        catch_up(*self._stage(routers=False))

    def daily_counts(self) -> DataFrame:
        """Count rows per `report_date` in the daily-active, order, sale and alert tables."""
        metric_dfs = [
            job.table.read().select(
                job.table.partition_by, lit(JOB_METRIC_NAMES[type(job)])
            )
            for job in self.jobs
            if type(job) in JOB_METRIC_NAMES
        ]
        combined_df = reduce(DataFrame.union, metric_dfs).toDF("report_date", "figure")
        count_cols = [
            count_if(col("figure") == name).alias(name)
            for name in JOB_METRIC_NAMES.values()
        ]
        return combined_df.groupBy("report_date").agg(*count_cols)

    def _stage(self, routers: bool) -> list[StreamJob]:
        return [
            job
            for job in self.jobs
            if isinstance(job, LogRouter | ChangeRouter) == routers
        ]
