"""Data quality reports on the schema and delivery of app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    unix_millis,
)

from tillflow.functions.json_objects import field_types, get_field_value
from tillflow.functions.times import date_of, date_of_ms
from tillflow.operators.logs import log_topic, filter_valid_requests
from tillflow.relational.percentiles import exact_percentiles
from tillflow.sources.feeds import EVENTS, STARTUPS
from tillflow.sources.folders import materialize


def profile_fields(requests: DataFrame) -> DataFrame:
    """Profile each topic's top-level fields and JSON types, with their frequency and date range."""
    fields = map_entries(field_types(col("log_string")))
    # Append one null field per request to count the requests in the same pass.
    observed_fields = filter_valid_requests(requests).select(
        log_topic(get_field_value(col("fields"), "type")).alias("topic"),
        date_of("received_at").alias("day"),
        inline(array_append(fields, lit(None))).alias("field_name", "json_type"),
    )
    share = col("logs") / F.max("logs").over(Window.partitionBy("topic"))
    return (
        observed_fields.groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("logs"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .withColumn("share", share)
        .filter(isnotnull("field_name"))
        .select(
            "topic",
            "field_name",
            "json_type",
            "logs",
            "share",
            "first_date",
            "last_date",
        )
    )


def clock_offsets(requests: DataFrame) -> DataFrame:
    """Return each device's median, min and max clock offset (device minus collector time)."""
    offsets = filter_valid_requests(requests.filter(isnotnull("client_time"))).select(
        get_field_value(col("fields"), "mid").alias("mid"),
        (col("client_time") - unix_millis("received_at")).alias("offset_ms"),
    )
    percentiles = {"median_offset_ms": 50, "min_offset_ms": 0, "max_offset_ms": 100}
    device_stats = exact_percentiles(
        offsets.dropna(), ["mid"], "offset_ms", percentiles
    )
    return device_stats.withColumnRenamed("n", "logs")


def delivery_health(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Report duplicates, missing device ids and exact delay percentiles per topic and date."""

    def select_deliveries(logs: DataFrame, topic: str) -> DataFrame:
        return logs.select(
            lit(topic).alias("topic"),
            date_of_ms("ts").alias("log_date"),
            (unix_millis("arrived_at") - col("ts")).alias("delay_ms"),
            isnull("mid").alias("no_device"),
            (date_of("arrived_at") > date_of_ms("ts")).alias("after_midnight"),
            "log_id",
        )

    group_keys = ["topic", "log_date"]
    count_cols = ["deliveries", "logs", "no_device", "after_midnight"]
    deliveries = select_deliveries(startups, STARTUPS.topic).union(
        select_deliveries(events, EVENTS.topic)
    )
    by_delay = materialize(
        deliveries.groupBy(deliveries.columns)
        .count()
        .groupBy(*group_keys, "delay_ms")
        .agg(
            F.sum("count"),
            count("*"),
            count_if("no_device"),
            count_if("after_midnight"),
        )
        .toDF(*group_keys, "delay_ms", *count_cols)
    )
    percentiles = {"p50_delay_ms": 50, "p99_delay_ms": 99, "max_delay_ms": 100}
    delay_stats = exact_percentiles(
        by_delay, group_keys, "delay_ms", percentiles, weight="logs"
    )
    totals = by_delay.groupBy(group_keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return totals.join(delay_stats.drop("n"), group_keys)
