"""Streaming jobs that track device activity."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from tillflow.concurrency import together
from tillflow.functions.sketches import distinct_sketch
from tillflow.functions.times import validate_time_zone, date_of_ms
from tillflow.operators.devices import filter_valid_startups
from tillflow.operators.logs import is_delayed_beyond, with_log_time
from tillflow.sources.feeds import EVENTS, STARTUPS, Source
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.sources.serving import (
    daily_active_table,
    device_bootstrap_table,
    device_first_seen_table,
    startup_quarantine,
)
from tillflow.streaming.job import MicroBatch, StreamJob
from tillflow.streaming.state import (
    is_current_batch,
    demultiplex_stream,
    multiplex_streams,
    add_batch_timestamp,
)


@dataclass
class DailyActiveJob(StreamJob):
    """Maintains the first startup per device and day in the daily-active table.

    The state store tracks devices already counted, so batches need no table reads. Each batch
    writes only unseen devices and late startups that precede the stored one, and also updates
    first-seen dates. Dates and hours use `time_zone`, which must not change between runs.

    If `max_delay_hours` is set, startups that exceed it are quarantined for backfill, so closed
    days change only through an explicit backfill.
    """

    source: Source
    max_delay_hours: int | None = None
    time_zone: str = "UTC"

    name = "daily_active"
    output_mode = "update"

    def __post_init__(self) -> None:
        validate_time_zone(self.spark, self.time_zone)
        self.table = daily_active_table(self.spark, self.output)
        self.first_days = device_first_seen_table(self.spark, self.output)
        self.quarantine = startup_quarantine(self.spark, self.output)

    def stream(self) -> DataFrame:
        """Stream new daily first startups, new first-seen dates and rejected startups."""
        rejection_reason = (
            when(isnull("mid"), "missing mid")
            .when(isnull("ts"), "missing ts")
            .when(is_delayed_beyond(self.max_delay_hours), "late")
        )
        startups = STARTUPS.stream(self.spark, self.source, self.reading)
        checked_startups = startups.withColumn("reason", rejection_reason)
        valid_startups = with_log_time(
            checked_startups.filter(isnull("reason")), self.time_zone
        )
        return multiplex_streams(
            launch=self._new_launches(valid_startups),
            first_day=self._new_first_days(valid_startups),
            rejected=checked_startups.filter(isnotnull("reason")),
        )

    def shown(self, df: DataFrame) -> DataFrame:
        """Return the startups counted in this batch for preview."""
        return demultiplex_stream(df, "launch")

    def process(self, batch: MicroBatch) -> None:
        """Write new first startups and first-seen dates, and quarantine rejected startups."""
        together(
            self.spark,
            lambda: self.quarantine.put(
                demultiplex_stream(batch.rows, "rejected"), batch.id
            ),
            lambda: self.table.put(demultiplex_stream(batch.rows, "launch")),
            lambda: self.first_days.put(demultiplex_stream(batch.rows, "first_day")),
        )

    def _new_launches(self, startups: DataFrame) -> DataFrame:
        ordering_cols = [*self.table.precedence, "seen_at"]
        value_cols = [
            name
            for name in self.table.columns
            if name not in self.table.identity + ordering_cols
        ]
        first_startup = F.min(struct(*ordering_cols, *value_cols)).alias("first")
        daily_startups = (
            add_batch_timestamp(startups)
            .groupBy(self.table.identity)
            .agg(first_startup)
        )
        return daily_startups.filter(is_current_batch("first.seen_at")).select(
            *self.table.identity, "first.*"
        )

    def _new_first_days(self, startups: DataFrame) -> DataFrame:
        devices = (
            add_batch_timestamp(
                startups.select("mid", "log_date"),
                device_bootstrap_table(self.spark, self.output),
            )
            .groupBy("mid")
            .agg(
                F.min(struct("log_date", "seen_at")).alias("first"),
                F.min("seen_at").alias("known_since"),
                collect_set("log_date").alias("days"),
            )
            .filter(is_current_batch("first.seen_at"))
        )
        # Emit all dates for an existing device, since one of them is its previous first-seen date.
        affected_dates = when(is_current_batch("known_since"), array("first.log_date"))
        device_dates = devices.withColumn(
            "log_date", explode(affected_dates.otherwise(col("days")))
        )
        return device_dates.selectExpr(
            "log_date", "mid", "log_date = first.log_date AS is_first"
        )


@dataclass
class DeviceRegistryJob(StreamJob):
    """Maintains a registry of all devices with their first and last startup and active day count.

    Each batch is merged into per-device state that never expires, so batch cost does not grow
    with the size of the registry.
    """

    source: Source

    name = "device_registry"
    output_mode = "update"
    single_pass = True

    def __post_init__(self) -> None:
        schema = """
            mid string, first_ts bigint, first_date date, first_ch string,
            last_ts bigint, last_vs string, last_uid string, active_days bigint
        """
        self.table = RevisedTable(
            self.spark, f"{self.output}/devices", schema, keys=["mid"]
        )

    def stream(self) -> DataFrame:
        """Stream the updated registry row for each device affected by a batch."""
        devices = (
            filter_valid_startups(
                STARTUPS.stream(self.spark, self.source, self.reading)
            )
            .groupBy("mid")
            .agg(
                F.min(struct("ts", "log_id", "ch")).alias("first"),
                F.max(struct("ts", "log_id", "vs", "uid")).alias("last"),
                collect_set("log_date").alias("days"),
            )
        )
        return devices.select(
            "mid",
            col("first.ts").alias("first_ts"),
            date_of_ms("first.ts").alias("first_date"),
            col("first.ch").alias("first_ch"),
            col("last.ts").alias("last_ts"),
            col("last.vs").alias("last_vs"),
            col("last.uid").alias("last_uid"),
            size("days").alias("active_days"),
        )

    def process(self, batch: MicroBatch) -> None:
        """Upsert the changed devices."""
        self.table.for_batch(batch.id).put(batch.rows)


@dataclass
class HourlyAudienceJob(StreamJob):
    """Estimates distinct devices and accounts per hour using two fixed-size HLL sketches."""

    source: Source

    name = "hourly_audience"
    output_mode = "update"
    single_pass = True

    def __post_init__(self) -> None:
        self.table = RevisedTable(
            self.spark,
            f"{self.output}/hourly_audience",
            "log_date date, log_hour string, deliveries bigint, devices bigint, accounts bigint",
            keys=["log_hour"],
            partition_by="log_date",
        )

    def stream(self) -> DataFrame:
        """Stream updated estimates for each hour affected by a batch."""
        events = EVENTS.stream(
            self.spark, self.source, replace(self.reading, once=True)
        )
        return (
            with_log_time(events.filter(isnotnull("ts")))
            .groupBy("log_date", "log_hour")
            .agg(
                count("*").alias("deliveries"),
                hll_sketch_estimate(distinct_sketch("mid")).alias("devices"),
                hll_sketch_estimate(distinct_sketch("uid")).alias("accounts"),
            )
        )

    def process(self, batch: MicroBatch) -> None:
        """Upsert the changed hours."""
        self.table.for_batch(batch.id).put(batch.rows)
