"""Streaming job that records order and line messages whose join timed out without a match."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from tillflow.concurrency import together
from tillflow.functions.times import SECOND_MICROS, SECOND_MS, date_of
from tillflow.operators.orders import parse_orders
from tillflow.operators.sales import parse_lines, find_unmatched_messages
from tillflow.sources.folders import Folder, read_parquet_stream
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.sources.tables import Table
from tillflow.streaming.job import MicroBatch
from tillflow.streaming.sales import ArrivalJob

_JOIN_SIDES = ["order", "line"]
_MESSAGE_SCHEMA = """
    side string, msg_id bigint, order_id string, order_detail_id string, arrived_at timestamp,
    row_no int
"""
_MIN_TIMESTAMP_MICROS = -(1 << 55)


@dataclass
class JoinTimeoutJob(ArrivalJob):
    """Records order and line messages that time out unmatched so they can be repaired.

    The watermark advances with the messages of both streams. When the streams are idle,
    `advance_to` advances it instead. Messages are buffered in a table sorted by arrival time, and
    each batch reads only the time range around the expiring messages. No joined rows are produced.
    """

    name = "join_timeouts"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.table = Table(
            self.spark,
            f"{self.output}/join_timeouts",
            _MESSAGE_SCHEMA,
            "side",
            "msg_id",
        )
        self.waiting = Table(
            self.spark,
            f"{self.output}/join_waiting",
            f"{_MESSAGE_SCHEMA}, day date",
            "day",
            "arrived_at",
        )
        self.clocks = RevisedTable(
            self.spark,
            f"{self.output}/join_clocks",
            "side string, micros bigint",
            keys=["side"],
        )
        self._heartbeats = Folder(self.spark, f"{self.output}/join_heartbeats")

    def advance_to(self, watermark_ms: int) -> None:
        """Write a heartbeat marking both streams complete up to `watermark_ms` (epoch ms)."""
        heartbeat_ts = timestamp_millis(
            lit(watermark_ms + self.disorder_seconds * SECOND_MS)
        )
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            heartbeat_ts.alias("arrived_at")
        )
        heartbeat_df.write.mode("append").parquet(self._heartbeats.path)

    def stream(self) -> DataFrame:
        """Union the order and line messages with timestamp-only heartbeats for each join side."""
        orders_df, lines_df = self._messages()
        metadata_cols = ["msg_id", "row_no", "arrived_at"]
        orders_df = parse_orders(orders_df).selectExpr(
            "'order' AS side", "id AS order_id", *metadata_cols
        )
        lines_df = parse_lines(lines_df).withColumn("side", lit("line"))
        heartbeats_df = read_parquet_stream(
            self.spark, self._heartbeats.create().path, "arrived_at timestamp"
        )
        heartbeats_df = heartbeats_df.withColumn("side", explode(lit(_JOIN_SIDES)))
        return (
            lines_df.select(self.table.empty.columns)
            .unionByName(orders_df, allowMissingColumns=True)
            .unionByName(heartbeats_df, allowMissingColumns=True)
        )

    def process(self, batch: MicroBatch) -> None:
        """Buffer on-time messages, advance the watermark and record expired unmatched messages."""
        clock_table = self.clocks.for_batch(batch.id)
        arrived_at = col("arrived_at")
        arrivals_df = clock_table.read().union(
            batch.rows.select("side", unix_micros(arrived_at))
        )
        latest_df = arrivals_df.groupBy("side").agg(F.max("micros").alias("micros"))
        prev_watermark = self._complete_until(clock_table.read())
        watermark = self._complete_until(latest_df)

        messages_df = batch.rows.filter(isnotnull("msg_id")).withColumn(
            "day", date_of(arrived_at)
        )
        is_late = arrived_at < _micros_to_timestamp(prev_watermark)
        key_cols = ["side", "msg_id", "row_no"]
        with_id_df = messages_df.withColumn(
            "id", coalesce("order_detail_id", "order_id")
        )
        together(
            self.spark,
            lambda: batch.append(self.waiting, messages_df.filter(~is_late), key_cols),
            lambda: self.too_late.put(with_id_df.filter(is_late), batch.id),
            lambda: clock_table.put(latest_df),
        )
        timeout_micros = self.max_wait_seconds * SECOND_MICROS
        unmatched_df = find_unmatched_messages(
            self._arrived_between(prev_watermark - 2 * timeout_micros, watermark),
            self.max_wait_seconds,
        )
        is_newly_expired = (
            arrived_at >= _micros_to_timestamp(prev_watermark - timeout_micros)
        ) & (arrived_at < _micros_to_timestamp(watermark - timeout_micros))
        batch.append(
            self.table, unmatched_df.filter(is_newly_expired).distinct(), key_cols[1:]
        )

    def _complete_until(self, latest_df: DataFrame) -> int:
        """Return the watermark in epoch microseconds, before which both streams are complete."""
        side_count, min_micros = latest_df.agg(count("*"), F.min("micros")).first()
        disorder_micros = self.disorder_seconds * SECOND_MICROS
        return (
            min_micros - disorder_micros
            if side_count == len(_JOIN_SIDES)
            else _MIN_TIMESTAMP_MICROS
        )

    def _arrived_between(self, start_micros: int, end_micros: int) -> DataFrame:
        bounds = _micros_to_timestamp(start_micros), _micros_to_timestamp(end_micros)
        partitions_df = self.spark.tvf.explode(
            lit(self.waiting.partitions()).cast("array<date>")
        )
        days_df = partitions_df.toDF("day").filter(
            col("day").between(*map(date_of, bounds))
        )
        return self.waiting.read_matching(days_df).filter(
            col("arrived_at").between(*bounds)
        )


def _micros_to_timestamp(micros: int) -> Column:
    return timestamp_micros(lit(micros).cast("bigint"))
