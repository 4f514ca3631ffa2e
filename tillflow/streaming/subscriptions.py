"""Topic subscriptions that start from the latest offset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillflow.functions.times import date_of
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.sources.topics import Topics
from tillflow.streaming.job import MicroBatch, StreamJob


@dataclass
class TopicMonitor(StreamJob):
    """Counts a topic's messages per day, starting from the monitor's first run.

    On restart, it resumes from its checkpoint without missing or double-counting messages.
    """

    topics: Topics
    topic: str
    from_newest: bool = field(default=True, kw_only=True)

    name = "topic_monitor"
    single_pass = True

    def __post_init__(self) -> None:
        self.table = RevisedTable(
            self.spark,
            f"{self.output}/arrivals",
            """topic string, arrival_date date, messages bigint,
               first_arrival timestamp, last_arrival timestamp""",
            keys=["topic", "arrival_date"],
        )

    def stream(self) -> DataFrame:
        """Stream the arrival time of every message."""
        read_options = replace(self.reading, once=True)
        return self.topics.stream(self.spark, self.topic, read_options).select(
            "arrived_at"
        )

    def process(self, batch: MicroBatch) -> None:
        """Merge the batch into the daily message counts and first and last arrival times."""
        table = self.table.for_batch(batch.id)
        received = batch.rows.select(
            lit(self.topic), date_of("arrived_at"), lit(1), "arrived_at", "arrived_at"
        )
        stored = table.read()
        totals = (
            stored.union(received)
            .groupBy(table.identity)
            .agg(
                F.sum("messages").alias("messages"),
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
            )
        )
        table.revise(stored, totals)


def create_topic_monitors(
    spark: SparkSession,
    topics: Topics,
    topic_names: Sequence[str],
    root: str,
    subscriber: str,
) -> list[TopicMonitor]:
    """Create one monitor per topic, each checkpointed under `<root>/<subscriber>/<topic>`."""
    output_paths = {name: f"{root}/{subscriber}/{name}" for name in topic_names}
    return [
        TopicMonitor(spark, topics, name, output=path, checkpoint=f"{path}/position")
        for name, path in output_paths.items()
    ]
