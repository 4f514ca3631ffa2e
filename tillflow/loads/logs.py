"""Reload typed log tables from the archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillflow.functions.times import hour_of_ms, parse_day
from tillflow.operators.logs import log_topic
from tillflow.sources.archive import LOG_FIELDS, read_archive
from tillflow.sources.feeds import EVENTS, STARTUPS
from tillflow.sources.schemas import build_string_schema
from tillflow.sources.tables import Table

_TYPED_LOGS = f"""
    request_id bigint, topic string, log_type string, {build_string_schema(LOG_FIELDS)},
    ts bigint, log_date date, log_hour string
"""


def reload_archive(
    spark: SparkSession,
    archive_path: str,
    root: str,
    days: Sequence[date | str] | None = None,
) -> list[Table]:
    """Load the archive, optionally filtered to `days`, into the startup and event tables.

    Only the loaded date partitions are overwritten. Returns both tables.
    """
    logs = read_archive(spark, archive_path)
    if days is not None:
        logs = logs.filter(col("log_date").isin([parse_day(day) for day in days]))
    typed_logs = logs.withColumns(
        {"topic": log_topic(col("log_type")), "log_hour": hour_of_ms("ts")}
    )
    tables = []
    for topic in (STARTUPS.topic, EVENTS.topic):
        table = Table(spark, f"{root}/{topic}_logs", _TYPED_LOGS, "log_date")
        table.replace_partitions(typed_logs.filter(col("topic") == topic))
        tables.append(table)
    return tables
