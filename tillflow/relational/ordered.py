"""Running aggregates, lags and as-of joins that avoid sorting all of a key's rows in one task.

A window partitioned only by key sends all rows of a hot device or buyer to a single task. These
functions split each key into chunks by sort order. One carry-over row per chunk holds the
aggregate of all preceding chunks, so the chunks can be scanned in parallel. Duplicate rows
cannot be split this way, so callers must deduplicate first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tillflow.functions.times import MINUTE_MS, floor_div

# Chunk widths: ten minutes for time sort keys, or a fixed range of values for numeric ones.
TIME_CHUNK_MS = 10 * MINUTE_MS
NUMBER_CHUNK = 1 << 16


def with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value: Column,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: int,
    include_current: bool = True,
) -> DataFrame:
    """Add column `name` with the running sum, minimum or maximum of `value` per key.

    The first `order` column must be a non-null integer and is split into chunks of width `chunk`.
    Null keys are grouped like any other value.
    """
    chunked = df.withColumns({"_chunk": floor_div(order[0], chunk), "_value": value})
    preceding_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_rows = (
        chunked.groupBy(*keys, "_chunk")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(preceding_chunks_window))
        .filter(col("_value").isNotNull())
    )
    # Carry-over rows have null `order` columns, so they sort first within their chunk.
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        chunked.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(running_window))
        .filter(col(order[0]).isNotNull())
        .drop("_chunk", "_value")
    )


def with_global_row_number(
    df: DataFrame, rank: Column, key: str, name: str
) -> DataFrame:
    """Add a 1-based row number ordered by the integer `rank`, avoiding a single-partition sort.

    Ties are broken by a hash of the unique column `key`, which spreads tied rows across chunks.
    """
    salt_buckets = 64
    salted_rank = rank.cast("bigint") * salt_buckets + pmod(
        xxhash64(key), lit(salt_buckets)
    )
    salted = df.withColumn("_position", salted_rank)
    numbered = with_running_aggregate(
        salted, F.sum, lit(1), name, keys=[], order=["_position", key], chunk=1
    )
    return numbered.drop("_position")


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: int,
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, or null if none exists.

    The `order` columns must uniquely identify each row within a key.
    """
    row_struct = struct(*order, *columns)
    return with_running_aggregate(
        df,
        F.max,
        row_struct,
        "previous",
        keys=keys,
        order=order,
        chunk=chunk,
        include_current=False,
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    at: Column,
    since: Column,
    tie_break: Sequence[str],
    columns: Sequence[str] = (),
    chunk: int = TIME_CHUNK_MS,
) -> DataFrame:
    """Join each row to the `history` entry in effect for its key at time `at`.

    The match is the entry with the latest `since` at or before `at`, then the highest `tie_break`.
    Both times must be non-null integers in the same unit. The struct `name` holds `since`,
    `tie_break` and `columns`, or is null if there is no match. Null keys never match.
    No candidate pairs are generated, so the work is linear regardless of a key's history length.
    """
    history_entries = history.dropna(subset=list(keys)).select(
        *keys,
        since.alias("_time"),
        lit(False).alias("_is_row"),
        struct(since.alias("since"), *tie_break, *columns).alias("_entry"),
    )
    probe_rows = df.withColumns({"_time": at, "_is_row": lit(True)})
    timeline = probe_rows.unionByName(history_entries, allowMissingColumns=True)
    matched = with_running_aggregate(
        timeline,
        F.max,
        col("_entry"),
        name,
        keys=keys,
        order=["_time", "_is_row"],
        chunk=chunk,
    )
    return matched.filter("_is_row").select(*df.columns, name)
