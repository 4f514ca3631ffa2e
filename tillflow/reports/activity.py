"""Reports on app launches. `daily_active` has one row per device and day."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    grouping,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from tillflow.functions.times import HOURS, date_of_ms
from tillflow.functions.values import count_sum_or_zero, money_sum
from tillflow.operators.devices import filter_valid_startups, with_is_new
from tillflow.operators.logs import deduplicate_logs
from tillflow.relational.ordered import TIME_CHUNK_MS, with_previous

SEGMENTS = ("area", "os", "ch", "vs")
WEEK_DAYS = 7
MONTH_DAYS = 30


def devices_by_first_hour(daily_active: DataFrame, *metrics: Column) -> DataFrame:
    """Aggregate device counts and `metrics` by date and first-launch hour, with daily totals."""
    device_count = count("*").alias("devices")
    hourly = daily_active.groupBy("log_date", "log_hour").agg(device_count, *metrics)
    return hourly.withColumn(
        "day_total", F.sum("devices").over(Window.partitionBy("log_date"))
    )


def active_and_new_by_hour(
    daily_active: DataFrame, first_seen_dates: DataFrame
) -> DataFrame:
    """Extend `devices_by_first_hour` with `new_devices`, the count first seen on that date."""
    flagged = daily_active.join(first_seen_dates, ["log_date", "mid"], "left")
    return devices_by_first_hour(flagged, count_if("is_first").alias("new_devices"))


def daily_metrics(daily_active: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate active and new devices, orders, buyers and revenue for each date with activity."""
    device_metrics = (
        with_is_new(daily_active)
        .groupBy(col("log_date").alias("report_date"))
        .agg(count("*").alias("dau"), count_if("is_new").alias("new_devices"))
    )
    order_metrics = orders.groupBy(col("create_date").alias("report_date")).agg(
        count("*").alias("orders"),
        count_distinct("user_id").alias("buyers"),
        money_sum("total_amount").alias("revenue"),
    )
    joined = device_metrics.join(order_metrics, "report_date", "full_outer")
    return joined.fillna(0, ["dau", "new_devices", "orders", "buyers"])


def hourly_trend(startups: DataFrame) -> DataFrame:
    """Return four launch metrics and day-over-day changes for all 24 hours of each active date."""
    hour_keys = ["log_date", "log_hour"]
    # Aggregate to one row per device and hour to bound the size of each device's window partition.
    device_hours = (
        filter_valid_startups(deduplicate_logs(startups, "mid", "ts"))
        .groupBy("mid", *hour_keys)
        .count()
        .withColumn(
            "last_date",
            lag("log_date").over(Window.partitionBy("mid").orderBy(*hour_keys)),
        )
    )
    active_hours = device_hours.groupBy(*hour_keys).agg(
        F.sum("count").alias("launches"),
        count("*").alias("active_devices"),
        count_if(~col("last_date").eqNullSafe(col("log_date"))).alias("first_today"),
        count_if(isnull("last_date")).alias("new_devices"),
    )
    dates = filter_valid_startups(startups).select("log_date").distinct()
    intraday_window = Window.partitionBy("log_date").orderBy("log_hour")
    all_hours = (
        dates.withColumn("log_hour", explode(lit(HOURS)))
        .join(active_hours, hour_keys, "left")
        .fillna(0)
        .withColumn("cumulative_dau", F.sum("first_today").over(intraday_window))
    )

    def day_over_day_change(metric: str) -> Column:
        same_hour_window = Window.partitionBy("log_hour").orderBy(unix_date("log_date"))
        previous_day_value = F.max(metric).over(same_hour_window.rangeBetween(-1, -1))
        return try_divide(col(metric) - previous_day_value, previous_day_value)

    change_aliases = {
        "launches": "launches_change",
        "active_devices": "active_change",
        "cumulative_dau": "cumulative_change",
        "new_devices": "new_change",
    }
    change_columns = [
        day_over_day_change(metric).alias(name)
        for metric, name in change_aliases.items()
    ]
    return all_hours.select(*hour_keys, *change_aliases, *change_columns)


def segment_cube(daily_active: DataFrame) -> DataFrame:
    """Count daily active and new devices for every subset of `SEGMENTS`, named in `grouped_by`."""
    segment_counts = (
        with_is_new(daily_active)
        .groupBy("log_date", *SEGMENTS)
        .agg(count("*").alias("devices"), count_if("is_new").alias("new_devices"))
    )
    subsets = [
        s for size in range(len(SEGMENTS) + 1) for s in combinations(SEGMENTS, size)
    ]
    grouping_labels = [when(grouping(name) == 0, name) for name in SEGMENTS]
    cube = segment_counts.groupingSets(
        [("log_date", *s) for s in subsets], "log_date", *SEGMENTS
    ).agg(
        concat_ws(",", *grouping_labels).alias("grouped_by"),
        F.sum("devices").alias("devices"),
        F.sum("new_devices").alias("new_devices"),
    )
    return cube.select("log_date", "grouped_by", *SEGMENTS, "devices", "new_devices")


def rolling_actives(daily_active: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active device counts over the full date range.

    Each date counts a device once, using its most recent active day as of that date. This
    replaces distinct counts over overlapping windows with simple sums.
    """
    next_active_date = lead("log_date").over(
        Window.partitionBy("mid").orderBy("log_date")
    )
    forward_fill_days = least(datediff(next_active_date, "log_date"), lit(MONTH_DAYS))
    recency_counts = (
        daily_active.withColumn("days", forward_fill_days)
        .groupBy("log_date", "days")
        .count()
        .withColumn("days_ago", explode(sequence(lit(0), col("days") - 1)))
        .withColumn("log_date", date_add("log_date", "days_ago"))
    )
    date_range = daily_active.agg(
        sequence(F.min("log_date"), F.max("log_date")).alias("dates")
    )

    def count_active_within(days: int) -> Column:
        return count_sum_or_zero(when(col("days_ago") < days, col("count")))

    return (
        date_range.select(explode("dates").alias("log_date"))
        .join(recency_counts, "log_date", "left")
        .groupBy("log_date")
        .agg(
            count_active_within(1).alias("dau"),
            count_active_within(WEEK_DAYS).alias("wau"),
            count_active_within(MONTH_DAYS).alias("mau"),
        )
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def retention_cohorts(daily_active: DataFrame) -> DataFrame:
    """Compute day-N device retention for cohorts defined by first active date and channel."""
    device_window = Window.partitionBy("mid").orderBy("log_date")
    cohort_date = first("log_date").over(device_window)
    visits = daily_active.select(
        cohort_date.alias("cohort_date"),
        first("ch").over(device_window).alias("ch"),
        datediff("log_date", cohort_date).alias("day_offset"),
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_date", "ch"))
    counts = visits.groupBy(visits.columns).agg(count("*").alias("retained"))
    retention_rate = (col("retained") / cohort_size).alias("rate")
    return counts.select(
        *visits.columns, cohort_size.alias("cohort_size"), "retained", retention_rate
    )


def version_changes(startups: DataFrame) -> DataFrame:
    """Count app version transitions and distinct devices per date and version pair."""
    launches = with_previous(
        deduplicate_logs(startups, "mid", "vs", "ts").dropna(),
        ["vs"],
        keys=["mid"],
        order=["ts", "log_id"],
        chunk=TIME_CHUNK_MS,
    )
    return (
        launches.filter(col("vs") != col("previous.vs"))
        .groupBy(
            date_of_ms("ts").alias("log_date"),
            col("previous.vs").alias("from_vs"),
            col("vs").alias("to_vs"),
        )
        .agg(count("*").alias("changes"), count_distinct("mid").alias("devices"))
    )
