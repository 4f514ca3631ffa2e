"""Helpers for tracking keys in Spark's state store to avoid table scans in each batch.

An aggregation in update mode emits state only for the keys in the current batch, and partial
aggregation before the shuffle prevents skew from hot keys. Each row carries its batch timestamp,
which shows whether a minimum or a key first appeared in the current batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    current_timestamp,
    equal_null,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
)

from tillflow.sources.folders import read_parquet_stream
from tillflow.sources.tables import Table


def read_bootstrap_stream(table: Table) -> DataFrame:
    """Stream the rows written by batch loads to bootstrap a job's state."""
    schema_ddl = table.empty.drop(table.partition_by).schema.toDDL()
    return read_parquet_stream(table.spark, table.folder.create().path, schema_ddl)


def add_batch_timestamp(
    df: DataFrame, bootstrap_table: Table | None = None
) -> DataFrame:
    """Add the batch timestamp as `seen_at`. It is stable across replays of the batch.

    Rows from `bootstrap_table`, if given, are included with `seen_at` set to the Unix epoch.
    """
    live_df = df.withColumn("seen_at", current_timestamp())
    if bootstrap_table is None:
        return live_df
    epoch = timestamp_seconds(lit(0))
    return live_df.unionByName(
        read_bootstrap_stream(bootstrap_table).withColumn("seen_at", epoch)
    )


def is_current_batch(seen_at: Column | str) -> Column:
    """Check whether `seen_at` equals the current batch timestamp.

    Use this on the streaming DataFrame, not inside `foreachBatch`.
    """
    return equal_null(seen_at, current_timestamp())


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams to share one checkpoint, wrapping each row in a struct named for its stream."""
    wrapped = [df.select(struct("*").alias(name)) for name, df in streams.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped
    )


def demultiplex_stream(multiplexed_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from the output of `multiplex_streams`."""
    return multiplexed_df.filter(isnotnull(name)).select(f"{name}.*")
