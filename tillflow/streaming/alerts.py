"""Streaming detection of coupon abuse."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillflow.concurrency import together
from tillflow.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    date_of_ms,
    floor_div,
    floor_to,
)
from tillflow.operators.alerts import (
    LIVE_RULE,
    RULE_COLUMNS,
    CouponRule,
    alert_id,
    deduplicate_with_counts,
    detect_coupon_alerts,
)
from tillflow.operators.logs import CLICK, COUPON
from tillflow.relational.joins import skew_join
from tillflow.sources.feeds import EVENTS, Source
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.streaming.job import MicroBatch, StreamJob
from tillflow.streaming.state import demultiplex_stream, multiplex_streams


@dataclass
class CouponAlertJob(StreamJob):
    """Maintains one alert per device and minute for windows that violate a `CouponRule`.

    There is no watermark because logs can arrive days late, and a late event can raise an alert
    or, if it is a click, clear one. The state store holds a few aggregates per device and minute,
    which rule out almost all alerts. Events are also stored in a date-partitioned table, from which
    each batch reads only those needed for the remaining candidate (device, minute) pairs.
    """

    source: Source
    rule: CouponRule = LIVE_RULE

    name = "coupon_alerts"
    output_mode = "update"

    def __post_init__(self) -> None:
        self.events = RevisedTable(
            self.spark,
            f"{self.output}/alert_events",
            """log_date date, minute bigint, mid string, log_id bigint, uid string, evid string,
               itemid string, ts bigint, delivered_in bigint, copies bigint""",
            keys=["minute", "mid", "log_id", "delivered_in"],
            partition_by="log_date",
            time_steps=True,
        )
        self.table = RevisedTable(
            self.spark,
            f"{self.output}/alerts",
            """alert_id string, mid string, uids array<string>, item_ids array<string>,
               events array<string>, ts bigint, log_date date""",
            keys=["alert_id"],
            partition_by="log_date",
        )

    def stream(self) -> DataFrame:
        """Stream events with a device ID, plus the (device, minute) pairs with enough coupons."""
        events = EVENTS.stream(
            self.spark, self.source, replace(self.reading, once=True)
        )
        events = events.dropna(subset=["mid", "ts"]).select(RULE_COLUMNS)
        return multiplex_streams(
            event=events, claimed=_find_candidate_minutes(events, self.rule)
        )

    def shown(self, df: DataFrame) -> DataFrame:
        """Return the batch's events for preview."""
        return demultiplex_stream(df, "event")

    def process(self, batch: MicroBatch) -> None:
        """Store the batch's deduplicated events with their delivery counts and update alerts."""
        metadata_cols = {
            "log_date": date_of_ms("ts"),
            "minute": floor_to("ts", MINUTE_MS),
            "delivered_in": lit(batch.id),
        }
        deduplicated_events = deduplicate_with_counts(
            demultiplex_stream(batch.rows, "event")
        ).withColumns(metadata_cols)
        writes = [partial(self.events.for_batch(batch.id).put, deduplicated_events)]
        if not demultiplex_stream(batch.rows, "claimed").isEmpty():
            # Existing files are listed here, before this batch writes new ones.
            writes.append(partial(self._revise_alerts, batch, self._context(batch)))
        together(self.spark, *writes)

    def _context(self, batch: MicroBatch) -> DataFrame:
        """Return the stored and new events needed to evaluate candidate (device, minute) pairs."""
        events_table = self.events.for_batch(batch.id)
        candidates = demultiplex_stream(batch.rows, "claimed")
        minute = col("minute")
        lookback_minutes = _explode_minutes(minute - self.rule.window_ms, minute)
        lookup_keys = candidates.filter("unclicked").select(
            "mid", lookback_minutes.alias("minute")
        )
        stored_events = events_table.lookup(
            lookup_keys.withColumn("log_date", date_of_ms(minute))
        )
        new_events = demultiplex_stream(batch.rows, "event").withColumns(
            {"minute": floor_to("ts", MINUTE_MS), "copies": lit(1)}
        )
        new_events = skew_join(new_events, lookup_keys, ["mid", "minute"], "left_semi")
        return stored_events.select(new_events.columns).union(new_events)

    def _revise_alerts(self, batch: MicroBatch, events: DataFrame) -> None:
        """Write only the alerts that this batch raises, updates or clears."""
        alerts_table = self.table.for_batch(batch.id)
        events = batch.keep(events)
        candidates = demultiplex_stream(batch.rows, "claimed")
        minute = col("minute")
        alert_keys = candidates.select(
            date_of_ms(minute).alias("log_date"), alert_id(minute), "unclicked"
        )
        alert_keys = alert_keys.toDF(*alerts_table.identity, "unclicked")
        detected_alerts = detect_coupon_alerts(events, self.rule).join(
            alert_keys.filter("unclicked"), "alert_id"
        )
        alerts_table.revise(
            alerts_table.lookup(alert_keys.select(alerts_table.identity)),
            detected_alerts,
        )


def _explode_minutes(start_ms: Column, end_ms: Column) -> Column:
    """Generate one row per minute start, from the minute of `start_ms` through that of `end_ms`."""
    bounds = floor_to(start_ms, MINUTE_MS), floor_to(end_ms, MINUTE_MS)
    return explode(sequence(*bounds, lit(MINUTE_MS)))


def _find_candidate_minutes(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Find (device, minute) pairs whose windows may contain coupons from enough accounts.

    Windows end on whole seconds, so a bitmask with one bit per second of the minute records which
    windows contain an event. A minute is `unclicked` if any window has a coupon and no click.
    """
    ts, is_click = col("ts"), col("evid") == CLICK
    second_offset = floor_div(ts - col("minute"), SECOND_MS).cast("int")

    def build_seconds_mask(last_second: Column) -> Column:
        num_bits = least(greatest(last_second + 1, lit(0)), lit(MINUTE_MS // SECOND_MS))
        return call_function("shiftleft", lit(1).cast("bigint"), num_bits) - 1

    window_mask = build_seconds_mask(
        second_offset + rule.window_seconds
    ) - build_seconds_mask(second_offset)
    account_hash = when((col("evid") == COUPON) & isnotnull("uid"), xxhash64("uid"))
    may_have_enough_accounts = (F.min(account_hash) < F.max(account_hash)) | lit(
        rule.min_accounts == 1
    )
    click_mask = bit_or(when(is_click, window_mask).otherwise(0))
    coupon_mask = bit_or(when(account_hash.isNotNull(), window_mask))
    return (
        events.withColumn("minute", _explode_minutes(ts, ts + rule.window_ms))
        .groupBy("mid", "minute")
        .agg(
            (
                may_have_enough_accounts & (count(account_hash) >= rule.min_accounts)
            ).alias("enough"),
            (coupon_mask.bitwiseAND(bitwise_not(click_mask)) != 0).alias("unclicked"),
        )
        .filter("enough")
    )
