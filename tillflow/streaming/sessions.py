"""Sessionize events per device, with no limit on how late they may arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillflow.concurrency import together
from tillflow.functions.times import MINUTE_MS, date_of_ms, floor_div
from tillflow.functions.values import count_sum_or_zero
from tillflow.operators.logs import CART, CLICK, COUPON
from tillflow.relational.joins import skew_join
from tillflow.sources.feeds import EVENTS, Source
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.streaming.job import MicroBatch, StreamJob

_COUNTED_EVENTS = {"clicks": CLICK, "carts": CART, "coupons": COUPON}
_SESSION_KEY = ["mid", "session_start"]


@dataclass
class SessionJob(StreamJob):
    """Maintains each device's sessions: runs of events with no gap longer than `gap_minutes`.

    Each batch is pre-aggregated into partial sessions, one per device and gap-sized time slot,
    which are then merged with nearby stored sessions. No step collects all events of a device or
    session, so the job tolerates an unbounded session on the id shared by all anonymous devices.
    """

    source: Source
    gap_minutes: int = 30

    name = "sessions"
    single_pass = True

    def __post_init__(self) -> None:
        self.table = RevisedTable(
            self.spark,
            f"{self.output}/sessions",
            """mid string, start_ts bigint, end_ts bigint, events bigint, clicks bigint,
               carts bigint, coupons bigint, accounts bigint, end_date date""",
            keys=["mid", "start_ts"],
            partition_by="end_date",
        )
        self.members = RevisedTable(
            self.spark,
            f"{self.output}/session_accounts",
            "start_date date, start_ts bigint, mid string, uid string",
            keys=["start_ts", "mid", "uid"],
            partition_by="start_date",
        )

    def stream(self) -> DataFrame:
        """Stream events that have a device id and timestamp, deduplicated by `log_id`."""
        events = EVENTS.stream(self.spark, self.source, self.reading).dropna(
            subset=["mid", "ts"]
        )
        return events.select("log_id", "mid", "uid", "evid", "ts").dropDuplicates(
            ["log_id"]
        )

    def process(self, batch: MicroBatch) -> None:
        """Create, extend and merge sessions from the batch's new events."""
        sessions = self.table.for_batch(batch.id)
        members = self.members.for_batch(batch.id)
        gap_ms = self.gap_minutes * MINUTE_MS
        slot = floor_div("ts", gap_ms)
        events = batch.keep(batch.rows).withColumn("slot", slot)
        parts = batch.keep(
            _assign_session_starts(
                _find_candidate_sessions(sessions, events, gap_ms),
                _pieces(events),
                gap_ms,
            )
        )
        new_members = _find_new_session_members(batch, members, parts, events)
        together(
            self.spark,
            lambda: sessions.revise(
                parts.filter(isnull("slot")), _merge_session_parts(parts, new_members)
            ),
            lambda: members.put(new_members),
        )


def _pieces(events: DataFrame) -> DataFrame:
    """Aggregate events per device and slot. A gap-sized slot cannot contain a session boundary."""
    counts = [
        count_if(col("evid") == evid).alias(name)
        for name, evid in _COUNTED_EVENTS.items()
    ]
    return events.groupBy("mid", "slot").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("events"),
        *counts,
    )


def _find_candidate_sessions(
    sessions: RevisedTable, events: DataFrame, gap_ms: int
) -> DataFrame:
    """Look up each device's stored sessions that end late enough to merge with its new events."""
    lower_bounds = events.groupBy("mid").agg(
        date_of_ms(F.min("ts") - gap_ms).alias("from_date")
    )
    stored_dates = lit(sessions.partitions()).cast("array<date>")
    dates = F.filter(stored_dates, lambda day: day >= col("from_date"))
    return sessions.lookup(lower_bounds.select("mid", explode(dates).alias("end_date")))


def _assign_session_starts(
    stored: DataFrame, partials: DataFrame, gap_ms: int
) -> DataFrame:
    """Assign the merged `session_start` to stored sessions (null `slot`) and new partial sessions.

    A device has at most a few rows per slot, so the window sort is bounded by the time range.
    """
    window = Window.partitionBy("mid").orderBy("start_ts", "slot")
    max_prior_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = isnull(max_prior_end) | (col("start_ts") - max_prior_end > gap_ms)
    return (
        stored.unionByName(partials, allowMissingColumns=True)
        .withColumn("session_start", when(starts_session, col("start_ts")))
        .withColumn("session_start", F.max("session_start").over(window))
    )


def _find_new_session_members(
    batch: MicroBatch, members: RevisedTable, parts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return membership rows for accounts that are new to a session.

    These come from new events and from stored sessions merged into one with an earlier start.
    Start times only move earlier, so a merged session's old rows are never matched again.
    """
    start_date = date_of_ms("start_ts").alias("start_date")
    merged_sessions = parts.filter(
        isnull("slot") & (col("start_ts") != col("session_start"))
    )
    former_members = members.lookup(
        merged_sessions.select(start_date, "start_ts", "mid")
    )
    inherited_members = skew_join(former_members, merged_sessions, ["mid", "start_ts"])
    active_members = skew_join(events.filter(isnotnull("uid")), parts, ["mid", "slot"])
    candidates = batch.keep(
        inherited_members.select(*_SESSION_KEY, "uid")
        .union(active_members.select(*_SESSION_KEY, "uid"))
        .distinct()
        .toDF("mid", "start_ts", "uid")
        .select("*", start_date)
    )
    return batch.keep(
        candidates.join(members.lookup(candidates), members.identity, "left_anti")
    )


def _merge_session_parts(parts: DataFrame, new_members: DataFrame) -> DataFrame:
    """Aggregate each session's parts, adding new members to the account count for its start."""
    has_same_start = col("start_ts") == col("session_start")
    account_deltas = new_members.select("mid", "start_ts", lit(1)).toDF(
        *_SESSION_KEY, "accounts"
    )
    return (
        parts.withColumn("accounts", when(has_same_start, col("accounts")))
        .unionByName(account_deltas, allowMissingColumns=True)
        .groupBy("mid", col("session_start").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            *[
                count_sum_or_zero(name).alias(name)
                for name in ("events", *_COUNTED_EVENTS, "accounts")
            ],
        )
        .withColumn("end_date", date_of_ms("end_ts"))
    )
