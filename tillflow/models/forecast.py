"""Forecast the dashboard's hourly metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    timestamp_millis,
    try_divide,
    weekday,
)

from tillflow.functions.times import HOUR_MS, date_of, epoch_ms, start_of_day, parse_day
from tillflow.operators.devices import get_daily_first_startups
from tillflow.reports.dashboard import HOURLY_METRICS
from tillflow.sources.folders import materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# Age at which a day has half the weight of the latest day. Weights never decay to zero.
HALF_LIFE_DAYS = 28


def build_hourly_history(
    startups: DataFrame, orders: DataFrame, end_date: date | str
) -> DataFrame:
    """Return the `value` of each dashboard `metric` per `day` and `hour` before `end_date`."""
    cutoff = start_of_day(end_date)
    devices_metric, amount_metric = HOURLY_METRICS
    first_startups = get_daily_first_startups(
        startups.filter(col("ts") < epoch_ms(cutoff))
    )
    past_orders = orders.filter(col("create_time") < cutoff)
    return (
        first_startups.select(lit(devices_metric), "log_date", "log_hour", lit(1))
        .union(
            past_orders.select(
                lit(amount_metric), "create_date", "create_hour", "total_amount"
            )
        )
        .toDF("metric", "day", "hour", "value")
        .groupBy("metric", "day", col("hour").cast("int").alias("hour"))
        .agg(greatest(F.sum("value").cast("double"), lit(0.0)).alias("value"))
    )


def forecast_week(history: DataFrame, start_date: date | str) -> DataFrame:
    """Forecast each metric for 168 hours from `start_date`, given `build_hourly_history` output.

    Each forecast is the expected daily total for its weekday times that hour's typical share of
    a day. The total averages the overall daily median and the weekday median, making it robust to
    a one-off promotion or outage. Recent days are weighted most heavily, and a metric with no
    history is forecast as 0.
    """
    scaled_age = datediff(lit(parse_day(start_date)), "day") / HALF_LIFE_DAYS
    history = materialize(
        history.withColumn("weight", ceil(1000 / (1 + scaled_age**2)))
    )
    daily_totals = history.groupBy("metric", "day", "weight").agg(
        F.sum("value").alias("total")
    )
    weighted_median = percentile("total", 0.5, col("weight"))
    overall_medians = daily_totals.groupBy("metric").agg(
        weighted_median.alias("any_day")
    )
    weekday_medians = daily_totals.groupBy(
        "metric", weekday("day").alias("weekday")
    ).agg(weighted_median.alias("this_weekday"))
    share = try_divide("value", F.sum("value").over(Window.partitionBy("metric")))
    weighted_sum = F.sum(col("value") * col("weight")).alias("value")
    hourly_totals = history.groupBy("metric", "hour").agg(weighted_sum)

    hour_offset = col("id")
    hour_start = timestamp_millis(
        epoch_ms(start_of_day(start_date)) + hour_offset * HOUR_MS
    )
    time_spine = history.sparkSession.range(
        DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1
    ).select(
        explode(lit(list(HOURLY_METRICS))).alias("metric"),
        hour_start.alias("hour_start"),
        weekday(date_of(hour_start)).alias("weekday"),
        (hour_offset % HOURS_PER_DAY).alias("hour"),
    )
    expected_total = (col("any_day") + coalesce("this_weekday", "any_day")) / 2
    forecast = coalesce(F.round(expected_total * col("share"), 4), lit(0.0))
    return (
        time_spine.join(overall_medians, "metric", "left")
        .join(weekday_medians, ["metric", "weekday"], "left")
        .join(hourly_totals.withColumn("share", share), ["metric", "hour"], "left")
        .select("metric", "hour_start", forecast.alias("forecast"))
    )
