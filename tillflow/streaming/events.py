"""Streaming jobs that build the event table and trending items from the event feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    timestamp_millis,
)

from tillflow.functions.times import MINUTE_MS, date_of_ms, floor_to, window_starts
from tillflow.operators.logs import CLICK, with_log_time
from tillflow.relational.ranking import top_per_key
from tillflow.sources.feeds import EVENTS, Source
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.sources.schemas import build_string_schema
from tillflow.sources.tables import Table
from tillflow.streaming.job import MicroBatch, StreamJob


@dataclass
class EventTableJob(StreamJob):
    """Writes each event exactly once to a plain Parquet table partitioned by the date of `ts`.

    The state store deduplicates events with no time limit. Only a batch retried after a failure
    reads the table, so that it appends just the rows its first attempt did not write.
    """

    source: Source

    name = "event_table"

    def __post_init__(self) -> None:
        self.table = Table(
            self.spark,
            f"{self.output}/events",
            f"""log_id bigint, log_type string, {build_string_schema(EVENTS.fields)}, ts bigint,
                log_date date, log_hour string""",
            partition_by="log_date",
            sort_by="log_id",
        )

    def stream(self) -> DataFrame:
        """Stream deduplicated events with date and hour columns."""
        events = EVENTS.stream(self.spark, self.source, self.reading).filter(
            isnotnull("ts")
        )
        return with_log_time(events.dropDuplicates(["log_id"]))

    def process(self, batch: MicroBatch) -> None:
        """Append the batch's events."""
        batch.append(self.table, batch.rows, ["log_id"])


@dataclass
class TrendingItemsJob(StreamJob):
    """Maintains the top N items by click count for each sliding window.

    Clicks are pre-aggregated per item and step (a time bucket of one slide interval). Each batch
    increments the affected steps and re-ranks only the windows that contain them.
    """

    source: Source
    slide_minutes: int = 15
    steps_per_window: int = 4
    places: int = 10

    name = "trending_items"

    def __post_init__(self) -> None:
        self.counts = RevisedTable(
            self.spark,
            f"{self.output}/item_clicks",
            "log_date date, step bigint, itemid string, clicks bigint",
            keys=["step", "itemid"],
            partition_by="log_date",
            time_steps=True,
        )
        self.table = RevisedTable(
            self.spark,
            f"{self.output}/trending_items",
            "log_date date, start_ms bigint, place int, itemid string, clicks bigint",
            keys=["start_ms", "place"],
            partition_by="log_date",
        )

    def ranking(self) -> DataFrame:
        """Return the stored ranking for every window with at least one click."""
        window_start = timestamp_millis("start_ms").alias("window_start")
        return self.table.read().select(window_start, "place", "itemid", "clicks")

    def stream(self) -> DataFrame:
        """Stream deduplicated item clicks."""
        clicks = EVENTS.stream(self.spark, self.source, self.reading).filter(
            col("evid") == CLICK
        )
        return (
            clicks.select("log_id", "itemid", "ts").dropna().dropDuplicates(["log_id"])
        )

    def process(self, batch: MicroBatch) -> None:
        """Update step counts and re-rank their windows. Counts only grow, so no deletes are needed."""
        slide_ms = self.slide_minutes * MINUTE_MS
        window_ms = self.steps_per_window * slide_ms
        window_start = col("start_ms")
        step = col("step")
        exploded_windows = explode(window_starts(step, window_ms, slide_ms))
        exploded_steps = explode(
            sequence(window_start, window_start + window_ms - 1, lit(slide_ms))
        )
        total_clicks = F.sum("clicks").alias("clicks")

        counts_table = self.counts.for_batch(batch.id)
        new_clicks = batch.rows.withColumns(
            {
                "log_date": date_of_ms("ts"),
                "step": floor_to("ts", slide_ms),
                "clicks": lit(1),
            }
        )
        stored_counts = counts_table.lookup(new_clicks.select(counts_table.identity))
        counts_table.put(
            stored_counts.union(new_clicks.select(counts_table.columns))
            .groupBy(counts_table.identity)
            .agg(total_clicks)
        )

        affected_windows = new_clicks.select(
            exploded_windows.alias("start_ms")
        ).distinct()
        window_steps = affected_windows.select(exploded_steps.alias("step"))
        window_totals = (
            self.counts.lookup(window_steps.withColumn("log_date", date_of_ms(step)))
            .withColumn("start_ms", exploded_windows)
            .groupBy("start_ms", "itemid")
            .agg(total_clicks)
        )
        rankings = top_per_key(
            window_totals, ["start_ms"], self.places, desc("clicks"), "itemid"
        )
        updated_rankings = rankings.join(affected_windows, "start_ms", "left_semi")
        self.table.for_batch(batch.id).put(
            updated_rankings.withColumn("log_date", date_of_ms(window_start))
        )
