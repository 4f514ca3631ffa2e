"""Streaming jobs that route raw logs and CDC records to topics as JSON messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.concurrency import together
from tillflow.operators.changes import DATABASE, route_changes
from tillflow.operators.logs import REJECTED, stamp_logs
from tillflow.sources import schemas
from tillflow.sources.archive import archive_logs
from tillflow.sources.folders import read_parquet_stream
from tillflow.sources.tables import Quarantine
from tillflow.sources.topics import Topics
from tillflow.streaming.job import MicroBatch, StreamJob


@dataclass
class LogRouter(StreamJob):
    """Timestamps the requests landing in `source`, archives them and publishes each to its topic.

    Requests whose body is not a JSON object are quarantined unchanged.
    """

    source: str
    topics: Topics

    name = "log_router"

    def __post_init__(self) -> None:
        self.archive = f"{self.output}/archive"
        self.quarantine = Quarantine(
            self.spark, self.output, "requests", schemas.REQUESTS
        )

    def stream(self) -> DataFrame:
        """Stream timestamped requests with their target topic."""
        return stamp_logs(
            read_parquet_stream(self.spark, self.source, schemas.REQUESTS, self.reading)
        )

    def process(self, batch: MicroBatch) -> None:
        """Quarantine invalid requests; archive and publish the rest. Each write is idempotent."""
        is_rejected = col("topic") == REJECTED
        valid_logs = batch.rows.filter(~is_rejected)
        records = valid_logs.select(
            "topic",
            col("request_id").alias("msg_id"),
            lit(1).alias("row_no"),
            col("received_at").alias("arrived_at"),
            col("payload").alias("value"),
        )
        together(
            self.spark,
            lambda: self.quarantine.put(batch.rows.filter(is_rejected), batch.id),
            lambda: archive_logs(valid_logs, self.archive, batch.id),
            lambda: self.topics.publish(records, f"{self.identity()}-{batch.id}"),
        )


@dataclass
class ChangeRouter(StreamJob):
    """Routes a database's order inserts, order line inserts and user changes to their topics."""

    source: str
    topics: Topics
    database: str = DATABASE

    name = "change_router"
    single_pass = True

    def stream(self) -> DataFrame:
        """Stream one topic record per routed row change."""
        entries = read_parquet_stream(
            self.spark, self.source, schemas.CHANGE_ENTRIES, self.reading
        )
        return route_changes(entries, self.database)

    def process(self, batch: MicroBatch) -> None:
        """Publish the batch as one delivery, sorted by arrival time if `batch_limit` is set."""
        records = (
            batch.keep(batch.rows).orderBy("arrived_at")
            if self.batch_limit
            else batch.rows
        )
        self.topics.publish(records, f"{self.identity()}-{batch.id}")
