"""Coupon abuse detection: multiple accounts on one device claim coupons without viewing items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillflow.functions.times import MINUTE_MS, SECOND_MS, floor_div, floor_to
from tillflow.operators.logs import CLICK, COUPON
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import as_of_join
from tillflow.relational.ranking import first_per_key
from tillflow.sources.folders import materialize

RULE_COLUMNS = ["log_id", "mid", "uid", "evid", "itemid", "ts"]


@dataclass(frozen=True)
class CouponRule:
    """Alert when a device's sliding window has at least `min_accounts` claimants and no clicks."""

    window_seconds: int = 30
    slide_seconds: int = 5
    min_accounts: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.min_accounts < 1:
            raise ValueError("an alert needs at least one account")

    @property
    def window_ms(self) -> int:
        """The window duration in milliseconds."""
        return self.window_seconds * SECOND_MS

    @property
    def slide_ms(self) -> int:
        """The slide interval in milliseconds."""
        return self.slide_seconds * SECOND_MS


LIVE_RULE = CouponRule()


def alert_id(ts: Column | str) -> Column:
    """Build an id from the device and epoch minute, so upserts keep one alert per minute."""
    return concat(F.col("mid"), lit("_"), floor_div(ts, MINUTE_MS).cast("string"))


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Deduplicate events on `RULE_COLUMNS`, with the occurrence count in `copies`."""
    return events.groupBy(RULE_COLUMNS).agg(count("*").alias("copies"))


def filter_coupons_and_clicks(events: DataFrame) -> DataFrame:
    """Keep coupon and click events, which determine whether a window triggers an alert."""
    return events.filter(F.col("evid").isin(COUPON, CLICK))


def _find_candidate_blocks(events: DataFrame, min_accounts: int) -> DataFrame:
    """Find each device's click-free time blocks with enough claimants, counting adjacent blocks."""
    block = F.col("block")
    is_click = F.col("evid") == CLICK
    core_blocks = when(is_click, array(block)).otherwise(
        array(block - 1, block, block + 1)
    )
    return (
        filter_coupons_and_clicks(events)
        .withColumn("core", explode(core_blocks))
        .groupBy("mid", "core")
        .agg(
            count_distinct(when(~is_click, F.col("uid"))).alias("accounts"),
            bool_or(is_click).alias("clicked"),
        )
        .filter(~F.col("clicked") & (F.col("accounts") >= min_accounts))
        .select("mid", "core")
    )


def _assign_candidate_windows(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Return one row per distinct event and candidate alert window, with its `copies` count.

    Exploding every event into all its windows would multiply the shuffle by window / slide and
    collect lists for the busiest devices, which never alert because they always have clicks.
    Instead, events are bucketed into blocks of half a window. Every window fully covers one block
    (its core) and extends at most into the two adjacent blocks. Per-block counts prune almost all
    cores, and only events around the remaining ones are assigned to windows.
    """
    block_ms = rule.window_ms // 2
    ts, core = F.col("ts"), F.col("core")
    bucketed_events = events.filter(isnotnull("mid")).withColumn(
        "block", floor_div(ts, block_ms)
    )
    candidate_blocks = _find_candidate_blocks(
        bucketed_events, rule.min_accounts
    ).withColumn("block", explode(array(core - 1, core, core + 1)))
    candidate_events = (
        skew_join(bucketed_events, candidate_blocks, ["mid", "block"])
        .groupBy("core", *RULE_COLUMNS)
        .agg(F.sum("copies" if "copies" in events.columns else lit(1)).alias("copies"))
    )
    lower = floor_to(
        greatest(ts - rule.window_ms, (core - 1) * block_ms), rule.slide_ms
    )
    upper = floor_to(least(ts, core * block_ms), rule.slide_ms)
    window_starts = when(
        lower < upper, sequence(lower + rule.slide_ms, upper, lit(rule.slide_ms))
    )
    windowed_events = candidate_events.withColumn(
        "window_start", explode(window_starts)
    )
    return windowed_events.withColumn(
        "window_end", F.col("window_start") + rule.window_ms
    )


def _when_coupon(column: str) -> Column:
    return when(F.col("evid") == COUPON, F.col(column))


def _coupon_list_aggregates() -> list[Column]:
    source_cols = {"uids": "uid", "item_ids": "itemid"}
    return [
        sort_array(collect_set(_when_coupon(col))).alias(name)
        for name, col in source_cols.items()
    ]


def find_alert_windows(
    events: DataFrame, rule: CouponRule, *extra_aggs: Column
) -> DataFrame:
    """Return one row per device and alert window, with its coupon `uids` and `item_ids`.

    `events` can be raw events or the output of `deduplicate_with_counts`. `extra_aggs` are
    additional aggregates over the window's distinct events and their `copies`.
    """
    return (
        _assign_candidate_windows(events, rule)
        .groupBy("mid", "window_start", "window_end")
        .agg(
            count_if(F.col("evid") == CLICK).alias("clicks"),
            *_coupon_list_aggregates(),
            *extra_aggs,
        )
        .filter((F.col("clicks") == 0) & (size("uids") >= rule.min_accounts))
        .drop("clicks")
    )


def throttle_alerts(alerts: DataFrame) -> DataFrame:
    """Add `alert_id` and keep the latest alert by `ts` for each device and minute."""
    keyed_alerts = alerts.select(alert_id("ts").alias("alert_id"), "*")
    return first_per_key(keyed_alerts, ["alert_id"], desc("ts"))


def detect_coupon_alerts(events: DataFrame, rule: CouponRule = LIVE_RULE) -> DataFrame:
    """Return throttled alerts, each with its window end as `ts` and all its event types in order.

    The latest alert window per minute is selected from counts, so only its events are collected.
    """
    windowed_events = _assign_candidate_windows(events, rule)
    alert_windows = (
        windowed_events.groupBy("mid", F.col("window_end").alias("ts"))
        .agg(
            F.sum(when(F.col("evid") == CLICK, F.col("copies"))).alias("clicks"),
            count_distinct(_when_coupon("uid")).alias("accounts"),
        )
        .filter(isnull("clicks") & (F.col("accounts") >= rule.min_accounts))
    )
    latest_windows = throttle_alerts(alert_windows).select(
        "alert_id", "mid", F.col("ts").alias("window_end")
    )
    event_struct = when(isnotnull("evid"), struct("ts", "log_id", "evid", "copies"))
    sorted_events = sort_array(collect_list(event_struct))
    event_types = transform(
        sorted_events, lambda e: array_repeat(e["evid"], e["copies"].cast("int"))
    )
    return (
        skew_join(windowed_events, latest_windows, ["mid", "window_end"])
        .groupBy("alert_id", "mid")
        .agg(
            *_coupon_list_aggregates(),
            flatten(event_types).alias("events"),
            F.max("window_end").alias("ts"),
        )
    )


def find_claims_without_click(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Find coupon claims with no click since the account last logged in on that device.

    Returns `mid`, `uid`, `ts` and `login_ts`. A claim qualifies if the latest login or click at or
    before it is a login. A click with the same timestamp as the login disqualifies it.
    """
    event_cols = ["mid", "uid", "ts"]
    logins = startups.select(*event_cols, lit(False).alias("is_click"))
    clicks = events.filter(F.col("evid") == CLICK).select(*event_cols, lit(True))
    claims = events.filter(F.col("evid") == COUPON).select(event_cols).dropna()
    joined_df = as_of_join(
        claims.distinct(),
        logins.union(clicks).distinct(),
        "last",
        keys=["mid", "uid"],
        at=F.col("ts"),
        since=F.col("ts"),
        tie_break=["is_click"],
    )
    claims_without_click = joined_df.filter(~F.col("last.is_click"))
    return claims_without_click.select(
        *event_cols, F.col("last.since").alias("login_ts")
    )


def _sweep_claims(
    claims: DataFrame, within_seconds: int, min_accounts: int
) -> DataFrame:
    """Alert on the last claim per device and minute with at least `min_accounts` active accounts.

    An account is active from its first claim until `within_seconds` after its login. A sweep line
    over the interval endpoints, partitioned by device and minute, avoids a self-join on claims.
    """
    partition_cols = ["mid", "minute"]
    minutes = sequence(floor_div("start", MINUTE_MS), floor_div("end", MINUTE_MS))
    intervals = (
        claims.groupBy("mid", "uid", "login_ts")
        .agg(F.min("ts").alias("start"))
        .withColumn("end", F.col("login_ts") + within_seconds * SECOND_MS)
        .filter(F.col("start") <= F.col("end"))
        .withColumn("minute", explode(minutes))
    )
    # Start each interval after the account's previous one ends to avoid double counting.
    previous_end = lag("end").over(
        Window.partitionBy(*partition_cols, "uid").orderBy("login_ts")
    )
    endpoints = array(
        struct(F.col("start").alias("ts"), lit(1).alias("step")),
        struct((F.col("end") + 1).alias("ts"), lit(-1).alias("step")),
    )
    deltas = intervals.withColumn("start", greatest("start", previous_end + 1)).select(
        *partition_cols, inline(endpoints)
    )
    query_points = claims.select("mid", floor_div("ts", MINUTE_MS), "ts", lit(0))
    alerts = (
        deltas.union(query_points)
        .withColumn(
            "accounts",
            F.sum("step").over(Window.partitionBy(*partition_cols).orderBy("ts")),
        )
        .filter((F.col("step") == 0) & (F.col("accounts") >= min_accounts))
        .groupBy(*partition_cols)
        .agg(F.max("ts").alias("ts"))
    )
    return (
        intervals.join(alerts, partition_cols)
        .filter(F.col("ts").between(F.col("start"), F.col("end")))
        .groupBy(alert_id("ts").alias("alert_id"), "mid", "ts")
        .agg(
            sort_array(collect_set("uid")).alias("uids"),
            F.min("login_ts").alias("first_login_ts"),
        )
    )


def detect_login_alerts(
    startups: DataFrame,
    events: DataFrame,
    within_seconds: int = 300,
    min_accounts: int = 3,
) -> DataFrame:
    """Alert when enough accounts log in and claim coupons with no click inside `within_seconds`.

    The rule is evaluated at every claim, and the latest alert per device and minute is kept.
    Logs are sorted only for the few devices with at least `min_accounts` claimants overall.
    """
    candidate_devices = materialize(
        events.filter(F.col("evid") == COUPON)
        .groupBy("mid")
        .agg(count_distinct("uid").alias("accounts"))
        .filter(F.col("accounts") >= min_accounts)
    )
    claims = find_claims_without_click(
        skew_join(startups, candidate_devices, "mid", "left_semi"),
        skew_join(events, candidate_devices, "mid", "left_semi"),
    )
    return _sweep_claims(materialize(claims), within_seconds, min_accounts)
