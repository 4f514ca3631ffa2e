"""Live dashboard metrics, computed from the daily-active and order tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillflow.functions.times import HOURS, parse_day
from tillflow.functions.values import MONEY_TYPE, money_sum, money_sum_or_zero
from tillflow.sources.serving import (
    daily_active_table,
    device_first_seen_table,
    order_table,
)

HOURLY_METRICS = ("dau", "order_amount")


class Dashboard:
    """Query the tables that the daily-active job and the order job maintain under `root`.

    Every query takes a UTC date, rejects malformed dates, and reads only the dates it needs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.daily_active = daily_active_table(spark, root)
        self.first_days = device_first_seen_table(spark, root)
        self.orders = order_table(spark, root)

    def active_devices(self, day: date | str) -> DataFrame:
        """Return the number of devices that started the app on `day` as a single `value`."""
        return self.daily_active.read([parse_day(day)]).agg(count("*").alias("value"))

    def new_devices(self, day: date | str) -> DataFrame:
        """Return the number of devices first active on `day` as a single `value`."""
        return self.first_days.read([parse_day(day)]).agg(
            count_if("is_first").alias("value")
        )

    def order_amount(self, day: date | str) -> DataFrame:
        """Return the day's total order amount across all statuses as `value`; null if no orders."""
        return self.orders.read([parse_day(day)]).agg(
            money_sum("total_amount").alias("value")
        )

    def totals(self, day: date | str) -> DataFrame:
        """Return the three summary metrics as rows of `id`, display `name` and `value`."""
        metrics = [
            ("dau", "Active devices", self.active_devices(day)),
            ("new_mid", "New devices", self.new_devices(day)),
            ("order_amount", "Order amount", self.order_amount(day)),
        ]
        metric_dfs = [
            metric_df.select(lit(metric_id), lit(name), col("value").cast(MONEY_TYPE))
            for metric_id, name, metric_df in metrics
        ]
        return reduce(DataFrame.union, metric_dfs).toDF("id", "name", "value")

    def by_hour(self, metric: str, *days: date | str) -> DataFrame:
        """Return a metric's `value` per `day` and `hour_of_day`, omitting hours without data.

        A device counts in the hour of its first startup, so hourly values sum to the daily total.
        """
        dates = [parse_day(day) for day in days]
        if metric == "dau":
            hourly = (
                self.daily_active.read(dates).groupBy("log_date", "log_hour").count()
            )
        elif metric == "order_amount":
            orders_by_hour = self.orders.read(dates).groupBy(
                "create_date", "create_hour"
            )
            hourly = orders_by_hour.agg(money_sum("total_amount"))
        else:
            raise ValueError(
                f"unknown metric {metric!r}; choose one of {HOURLY_METRICS}"
            )
        return hourly.toDF("day", "hour_of_day", "value")

    def hourly_comparison(self, metric: str, day: date | str) -> DataFrame:
        """Return a metric's 24 hourly values for `day` and the day before, filling gaps with 0."""
        today = parse_day(day)
        yesterday = today - timedelta(days=1)

        def sum_for_date(target_date: date) -> Column:
            return money_sum_or_zero(when(col("day") == target_date, col("value")))

        all_hours = self.spark.tvf.explode(lit(HOURS)).toDF("hour_of_day")
        return (
            self.by_hour(metric, today, yesterday)
            .unionByName(all_hours, allowMissingColumns=True)
            .groupBy(lit(metric).alias("metric"), "hour_of_day")
            .agg(
                sum_for_date(today).alias("today"),
                sum_for_date(yesterday).alias("yesterday"),
            )
        )
