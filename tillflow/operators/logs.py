"""App log processing: timestamp and route raw requests, and derive log dates and hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, unix_millis, when

from tillflow.functions.json_objects import (
    get_field_value,
    object_fields,
    with_number_field,
)
from tillflow.functions.times import HOUR_MS, date_of_ms, hour_of_ms, to_local_ms
from tillflow.sources.feeds import EVENTS, STARTUPS

REJECTED = "rejected"

# Values of an event's `evid`.
CLICK = "clickItem"
CART = "addCart"
COUPON = "coupon"


def log_topic(log_type: Column) -> Column:
    """Return the startup topic for type 'startup', and the event topic for any other or null."""
    return when(log_type == "startup", STARTUPS.topic).otherwise(EVENTS.topic)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add `fields`, the body's top-level fields as strings; null unless it is one JSON object."""
    # Filters cannot be pushed below a generator, so each body is parsed only once.
    return requests.withColumn(
        "fields", explode(array(object_fields(col("log_string"))))
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests whose body is a single JSON object, and add the parsed `fields`."""
    return parse_requests(requests).filter(col("fields").isNotNull())


def stamp_logs(requests: DataFrame) -> DataFrame:
    """Add the collector's timestamp to each request body and assign its topic.

    Device clocks are unreliable, so `ts` in `payload` is set to the time of receipt, overwriting
    any client value. All other fields pass through. A malformed body gets the topic 'rejected'
    and a null payload.
    """
    fields = col("fields")
    ts = unix_millis("received_at")
    is_valid = fields.isNotNull()
    return parse_requests(requests).select(
        *requests.columns,
        when(is_valid, log_topic(get_field_value(fields, "type")))
        .otherwise(REJECTED)
        .alias("topic"),
        ts.alias("ts"),
        date_of_ms(ts).alias("log_date"),
        when(is_valid, with_number_field(col("log_string"), fields, "ts", ts)).alias(
            "payload"
        ),
    )


def with_log_time(logs: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add `log_date` and `log_hour`, derived from `ts` in the given time zone."""
    local_ms = col("ts") if time_zone == "UTC" else to_local_ms("ts", time_zone)
    return logs.withColumns(
        {"log_date": date_of_ms(local_ms), "log_hour": hour_of_ms(local_ms)}
    )


def is_delayed_beyond(hours: int | None) -> Column:
    """Check whether a log arrived more than `hours` after its `ts`. Always false for None."""
    if hours is None:
        return lit(False)
    return unix_millis("arrived_at") - col("ts") > hours * HOUR_MS


def deduplicate_logs(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `log_id` and the given columns, dropping duplicates caused by redelivery."""
    return logs.select("log_id", *columns).distinct()
