"""Startup log loads: deduplicate devices across loads and backfill late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, struct, trunc, when

from tillflow.concurrency import together
from tillflow.functions.times import date_of, date_of_ms
from tillflow.operators.devices import (
    get_daily_first_startups,
    get_distinct_device_days,
    filter_valid_startups,
    filter_unseen_startups,
    with_is_new,
)
from tillflow.sources.folders import materialize
from tillflow.sources.keyed_tables import RankedTable, RevisedTable
from tillflow.sources.serving import device_bootstrap_table, device_first_seen_table


def seen_devices_table(spark: SparkSession, path: str) -> RevisedTable:
    """Return the table of devices already counted on each date."""
    schema = "log_date date, mid string"
    return RevisedTable(spark, path, schema, keys=["mid"], partition_by="log_date")


def load_unseen_startups(
    startups: DataFrame, seen_devices: RevisedTable, load_id: int
) -> DataFrame:
    """Return startups of devices that no earlier load saw that day, and record them as seen.

    Load ids increase from 0. Rerunning a load with the same id returns the same result.
    """
    batch_table = seen_devices.for_batch(load_id)
    unseen = materialize(
        filter_unseen_startups(
            startups, batch_table.lookup(get_distinct_device_days(startups))
        )
    )
    batch_table.put(get_distinct_device_days(unseen))
    return unseen


def update_first_seen_dates(
    spark: SparkSession, root: str, startups: DataFrame
) -> None:
    """Update device first-seen dates from the startups merged by a batch load."""
    table = device_first_seen_table(spark, root)
    incoming = (
        filter_valid_startups(startups)
        .groupBy("mid")
        .agg(F.min("log_date").alias("log_date"))
    )
    existing = table.lookup(incoming.select("mid")).select(incoming.columns)
    dates = materialize(
        with_is_new(existing.union(incoming)).withColumnRenamed("is_new", "is_first")
    )
    by_month = dates.withColumn("month", trunc("log_date", "month"))
    together(
        spark,
        lambda: table.put(dates),
        lambda: device_bootstrap_table(spark, root).append(by_month),
    )


def is_late_arrival() -> Column:
    """Return a predicate matching logs that arrived after their UTC event date."""
    return date_of("arrived_at") > date_of_ms("ts")


def backfill_daily_active(late_startups: DataFrame, table: RankedTable) -> DataFrame:
    """Merge late startups into the daily-active table and return the changes.

    Only date partitions with late rows are read, and only changed ones are rewritten. A rerun
    completes an interrupted backfill and is a no-op after a successful one.
    """
    startup_columns = ["ts", "log_id", "log_hour"]
    existing = table.lookup(get_distinct_device_days(late_startups))
    old_startups = existing.select(
        *table.identity, struct(*startup_columns).alias("old")
    )
    changes = materialize(
        get_daily_first_startups(late_startups)
        .join(old_startups, table.identity, "left")
        .filter(isnull("old") | (struct(*startup_columns) < col("old")))
    )
    table.put(changes)
    table.compact(changes.agg(collect_set("log_date")).first()[0])
    return changes.select(
        *table.identity,
        when(isnull("old"), "inserted").otherwise("replaced").alias("action"),
        col("old.ts").alias("old_ts"),
        col("old.log_hour").alias("old_hour"),
        col("log_id").alias("new_log_id"),
        col("ts").alias("new_ts"),
        col("log_hour").alias("new_hour"),
    )
