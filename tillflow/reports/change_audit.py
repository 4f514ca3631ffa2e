"""Reports on the database change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from tillflow.functions.images import tidy_image
from tillflow.functions.times import SECOND_MICROS, date_of
from tillflow.functions.values import is_blank
from tillflow.operators.changes import (
    DATABASE,
    flatten_changes,
    extract_order_images,
    extract_row_writes,
)
from tillflow.relational.ordered import NUMBER_CHUNK, with_previous
from tillflow.relational.percentiles import exact_percentiles
from tillflow.sources.folders import materialize


def column_changes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Count the updates that changed, populated or cleared each column, per date and table."""
    updates = flatten_changes(entries, database).filter(
        (col("op") == "UPDATE") & isnotnull("table_name")
    )
    old_value, new_value = (
        try_element_at(image, "col_name") for image in ("old_row", "new_row")
    )
    column_names = array_union(map_keys("old_row"), map_keys("new_row"))
    changes = (
        updates.withColumn("old_row", map_from_entries(tidy_image(col("before_cols"))))
        .withColumn("new_row", map_from_entries(tidy_image(col("after_cols"))))
        .withColumn("col_name", explode(column_names))
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            date_of("executed_at").alias("change_date"),
            "table_name",
            "col_name",
            "entry_id",
            "row_no",
            (is_blank(old_value) & ~is_blank(new_value)).alias("filled"),
            (is_blank(new_value) & ~is_blank(old_value)).alias("cleared"),
        )
    )
    return (
        changes.distinct()
        .groupBy("change_date", "table_name", "col_name")
        .agg(
            count("*").alias("changes"),
            count_if("filled").alias("filled"),
            count_if("cleared").alias("cleared"),
        )
    )


def _with_previous_write(
    writes: DataFrame, keys: list[str], *columns: str
) -> DataFrame:
    """Add a `previous` struct with `columns` from the same row's preceding write in log order."""
    log_order = ["entry_id", "row_no"]
    return with_previous(
        materialize(writes), columns, keys=keys, order=log_order, chunk=NUMBER_CHUNK
    )


def count_continuity_breaks(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Count writes that are inconsistent with the row's previous write, per date and table.

    The before image of an update or delete should match the previous write's after image, and an
    insert should not target an existing row. A mismatch means the log lost a change or started
    after the row was created. Only columns in both images are compared; differing column sets
    count as `schema_changes`. Fields are hashed to reduce shuffle size.
    """

    def hash_fields(image_col: str) -> Column:
        return transform(
            tidy_image(col(image_col)),
            lambda field: struct(
                xxhash64(field["col_name"]).alias("name"), xxhash64(field)
            ),
        )

    writes = extract_row_writes(entries, database).select(
        date_of("executed_at").alias("change_date"),
        "table_name",
        "row_id",
        "entry_id",
        "row_no",
        when(col("op") != "INSERT", hash_fields("before_cols")).alias("found"),
        when(col("op") != "DELETE", hash_fields("after_cols")).alias("left"),
    )
    writes_with_previous = _with_previous_write(
        writes.distinct(), ["table_name", "row_id"], "left"
    )
    actual = col("found")
    expected = col("previous.left")
    common_column_count = size(array_intersect(actual["name"], expected["name"]))
    matching_field_count = size(array_intersect(actual, expected))
    return writes_with_previous.groupBy("change_date", "table_name").agg(
        count("*").alias("writes"),
        count_if(actual.isNotNull() & expected.isNull()).alias("unknown_rows"),
        count_if(actual.isNull() & expected.isNotNull()).alias("repeated_inserts"),
        count_if(matching_field_count < common_column_count).alias("stale_images"),
        count_if(actual["name"] != expected["name"]).alias("schema_changes"),
    )


def status_transitions(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Return each order status transition, with time spent in the previous status as `micros`."""
    images = (
        extract_order_images(entries, "order_status", database=database)
        .drop("op")
        .dropna()
        .distinct()
    )
    status_starts = _with_previous_write(images, ["id"], "order_status").filter(
        ~col("order_status").eqNullSafe(col("previous.order_status"))
    )
    transitions = _with_previous_write(
        status_starts.drop("previous"), ["id"], "order_status", "executed_at"
    )
    return transitions.filter(isnotnull("previous")).select(
        col("previous.order_status").alias("from_status"),
        col("order_status").alias("to_status"),
        (unix_micros("executed_at") - unix_micros("previous.executed_at")).alias(
            "micros"
        ),
    )


def status_durations(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Return the count and the mean, exact median and maximum duration per transition type."""
    transition_keys = ["from_status", "to_status"]
    transitions = materialize(status_transitions(entries, database))
    means = transitions.groupBy(transition_keys).agg(avg("micros").alias("mean"))
    percentiles = {"median": 50, "max": 100}
    stats = exact_percentiles(
        transitions, transition_keys, "micros", percentiles, chunk=10 * SECOND_MICROS
    )
    durations = [
        (col(name) / SECOND_MICROS).alias(f"{name}_seconds")
        for name in ("mean", *percentiles)
    ]
    return stats.join(means, transition_keys).select(
        *transition_keys, col("n").alias("transitions"), *durations
    )
