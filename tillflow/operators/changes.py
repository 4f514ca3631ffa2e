"""Flatten change data capture (CDC) entries into row changes and route them to topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    map_from_entries,
    posexplode,
    to_json,
    when,
)

from tillflow.functions.images import get_image_value, tidy_image
from tillflow.relational.ranking import get_latest_messages
from tillflow.sources.feeds import LINES, ORDERS, USERS

DATABASE = "shop"

# Topic, source table and forwarded operations. All other changes are dropped.
ROUTES = (
    (ORDERS.topic, "order_info", ["INSERT"]),
    (LINES.topic, "order_detail", ["INSERT"]),
    (USERS.topic, "user_info", ["INSERT", "UPDATE"]),
)


def flatten_changes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Return one row per row change in `database`, with its 1-based entry position as `row_no`."""
    row_entries = entries.filter(
        (col("entry_type") == "ROWDATA") & (col("db_name") == database)
    )
    header_cols = ["entry_id", "executed_at", "table_name", "op"]
    changes = row_entries.select(
        *header_cols, posexplode("row_changes").alias("index", "change")
    )
    return changes.select(*header_cols, (col("index") + 1).alias("row_no"), "change.*")


def route_changes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Convert changes matching `ROUTES` to topic records with the after image as JSON.

    Columns pass through without a fixed schema, so new source columns need no code change.
    """
    topic = coalesce(
        *[
            when((col("table_name") == table) & col("op").isin(operations), topic_name)
            for topic_name, table, operations in ROUTES
        ]
    )
    return (
        flatten_changes(entries, database)
        .filter(topic.isNotNull())
        .select(
            topic.alias("topic"),
            col("entry_id").alias("msg_id"),
            "row_no",
            col("executed_at").alias("arrived_at"),
            to_json(map_from_entries(tidy_image(col("after_cols")))).alias("value"),
        )
    )


def extract_row_writes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Extract inserts, updates and deletes of rows with a non-null `id`, exposed as `row_id`."""
    is_delete = col("op") == "DELETE"
    image = when(is_delete, col("before_cols")).otherwise(col("after_cols"))
    return (
        flatten_changes(entries, database)
        .filter(isnotnull("table_name") & col("op").isin("INSERT", "UPDATE", "DELETE"))
        .withColumn("row_id", get_image_value(image, "id"))
        .filter(isnotnull("row_id"))
    )


def extract_row_states(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Return the after-image column names and values for each write from `extract_row_writes`."""
    writes = extract_row_writes(entries, database).withColumn(
        "cells", tidy_image(col("after_cols"))
    )
    return writes.select(
        "table_name",
        "row_id",
        "entry_id",
        "row_no",
        "op",
        col("cells.col_name").alias("col_names"),
        col("cells.col_value").alias("col_values"),
    )


def build_table_snapshot(
    entries: DataFrame, table: str, *columns: str, database: str = DATABASE
) -> DataFrame:
    """Build a snapshot of a table's `id` and the given columns as of the end of the change log."""
    values = [get_image_value("after_cols", name).alias(name) for name in columns]
    writes = extract_row_writes(entries, database).filter(col("table_name") == table)
    messages = writes.select(
        col("row_id").alias("id"),
        col("entry_id").alias("msg_id"),
        "row_no",
        "op",
        *values,
    )
    return (
        get_latest_messages(messages)
        .filter(col("op") != "DELETE")
        .select("id", *columns)
    )


def extract_order_images(
    entries: DataFrame, *columns: str, database: str = DATABASE
) -> DataFrame:
    """Extract the given after-image columns from order inserts and updates that have an `id`."""

    def get_after_value(name: str) -> Column:
        return get_image_value("after_cols", name).alias(name)

    changes = flatten_changes(entries, database).filter(
        (col("table_name") == "order_info") & col("op").isin("INSERT", "UPDATE")
    )
    values = [get_after_value(name) for name in ("id", *columns)]
    images = changes.select("entry_id", "row_no", "executed_at", "op", *values)
    return images.filter(col("id").isNotNull())


def extract_order_writes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Extract order inserts, updates and deletes as order messages with an `op` column."""
    changes = flatten_changes(entries, database).filter(
        (col("table_name") == "order_info")
        & col("op").isin("INSERT", "UPDATE", "DELETE")
    )
    image = when(col("op") == "DELETE", col("before_cols")).otherwise(col("after_cols"))
    return changes.select(
        "op",
        col("entry_id").alias("msg_id"),
        "row_no",
        col("executed_at").alias("arrived_at"),
        *[get_image_value(image, name).alias(name) for name in ORDERS.fields],
    )
