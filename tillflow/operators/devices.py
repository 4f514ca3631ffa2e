"""Daily active devices, derived from startup logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.operators.logs import with_log_time
from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import first_per_key


def filter_valid_startups(startups: DataFrame) -> DataFrame:
    """Keep startups with a non-null device id and timestamp, and add the log date and hour."""
    return with_log_time(
        startups.filter(col("mid").isNotNull() & col("ts").isNotNull())
    )


def get_distinct_device_days(startups: DataFrame) -> DataFrame:
    """Return the distinct (`log_date`, `mid`) pairs that have a startup."""
    return filter_valid_startups(startups).select("log_date", "mid").distinct()


def get_daily_first_startups(startups: DataFrame) -> DataFrame:
    """Return the first startup per device and day, ordered by `ts` and then `log_id`."""
    return first_per_key(
        filter_valid_startups(startups), ["log_date", "mid"], "ts", "log_id"
    )


def with_is_new(daily_active: DataFrame) -> DataFrame:
    """Add `is_new`, true on a device's first day. The input has one row per device and day."""
    first_day = F.min("log_date").over(Window.partitionBy("mid"))
    return daily_active.withColumn("is_new", col("log_date") == first_day)


def filter_unseen_startups(startups: DataFrame, seen_devices: DataFrame) -> DataFrame:
    """Return deduplicated startups whose (`log_date`, `mid`) is not in `seen_devices`."""
    distinct_startups = filter_valid_startups(startups).distinct()
    return skew_join(distinct_startups, seen_devices, ["log_date", "mid"], "left_anti")
