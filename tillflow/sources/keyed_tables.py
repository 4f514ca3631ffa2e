"""Merge-on-read upserts on plain Parquet.

Rewriting a partition for every micro-batch has a cost proportional to the partition's size.
Instead, an upsert appends only new row versions, a read resolves the current version of each key,
and `compact` periodically drops superseded versions. Appending a version twice does not change
the result, so every write is idempotent and safe to retry after a failure.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, isnull, lit, struct
from pyspark.sql.types import StructType

from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import first_per_key
from tillflow.sources.tables import Table

INITIAL_LOAD_ID = -1

_DEFAULT_PARTITION = "part"


@dataclass(frozen=True)
class KeyedTable(ABC):
    """A table with one current row per partition and key.

    Without `partition_by`, all files go in a single partition. Keys must not be null. Files are
    sorted by the first key, so lookups can skip older files if that key increases over time. Set
    `time_steps` if the first key is a time bucket, such as a minute.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: str | None = None
    time_steps: bool = False

    _bookkeeping: ClassVar[tuple[str, ...]] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names exposed to readers."""
        return StructType.fromDDL(self.schema).names

    @cached_property
    def versions(self) -> Table:
        """The underlying table of all row versions, including superseded ones."""
        partition_col = self.partition_by or _DEFAULT_PARTITION
        extra_fields = [] if self.partition_by else [f"{partition_col} string"]
        schema = ", ".join([self.schema, *self._bookkeeping, *extra_fields])
        return Table(
            self.spark, self.path, schema, partition_col, self.keys[0], self.time_steps
        )

    @property
    def identity(self) -> list[str]:
        """The primary key columns: the partition column, if any, followed by `keys`."""
        return [self.partition_by, *self.keys] if self.partition_by else list(self.keys)

    def for_batch(self, batch_id: int) -> Self:
        """Return a view of the table for one micro-batch's reads and writes."""
        return self

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return self.versions.partitions()

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        return self._current(self.versions.read(partitions)).select(self.columns)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return current rows matching `lookup_df` on primary key columns. For the writer only."""
        self.versions.finish_rewrites()
        return self._current(self.versions.read_matching(lookup_df)).select(
            self.columns
        )

    def search(self, lookup_df: DataFrame) -> DataFrame:
        """Like `lookup`, but match on any columns.

        Finds the keys with any matching version, then checks that their current rows still match.
        """
        self.versions.finish_rewrites()
        candidates = self.versions.read_around(lookup_df)
        lookup_df = lookup_df.distinct()
        matched_versions = skew_join(
            candidates, lookup_df, lookup_df.columns, "left_semi"
        )
        current = self._current(
            candidates.join(matched_versions, self.identity, "left_semi")
        )
        return skew_join(current, lookup_df, lookup_df.columns, "left_semi").select(
            self.columns
        )

    def compact(self, partitions: Iterable[object] | None = None) -> None:
        """Compact partitions into fewer files, keeping only the current rows."""
        self.versions.finish_rewrites()
        self.versions.rewrite_partitions(self._current(self.versions.read(partitions)))

    @abstractmethod
    def _current(self, versions: DataFrame) -> DataFrame:
        """Resolve row versions to the current row for each key."""

    def _append(self, versions: DataFrame) -> None:
        self.versions.finish_rewrites()
        self.versions.append(self._partitioned(versions))

    def _partitioned(self, versions: DataFrame) -> DataFrame:
        return (
            versions
            if self.partition_by
            else versions.withColumn(_DEFAULT_PARTITION, lit("all"))
        )


@dataclass(frozen=True, kw_only=True)
class RankedTable(KeyedTable):
    """A table that keeps the first row per key by `precedence`, regardless of arrival order."""

    precedence: Sequence[Column | str]

    def put(self, df: DataFrame) -> None:
        """Upsert without reading the table. Outranked rows are hidden until compacted away."""
        self._append(self._current(df))

    def upsert(self, df: DataFrame) -> None:
        """Upsert, writing only rows that have a new key or outrank the existing row."""
        existing = self.lookup(df.select(self.identity)).withColumn(
            "_offered", lit(False)
        )
        incoming = df.select(*self.columns, lit(True).alias("_offered"))
        candidates = existing.unionByName(incoming)
        top_ranked = first_per_key(
            candidates, self.identity, *self.precedence, "_offered"
        )
        self._append(top_ranked.filter("_offered"))

    def _current(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.identity, *self.precedence)


@dataclass(frozen=True, kw_only=True)
class RevisedTable(KeyedTable):
    """A table that keeps the latest micro-batch's row for each key and supports deletes.

    `for_batch` gives each batch a snapshot containing only earlier batches' writes. If a batch
    fails partway, its retry starts from the same state and writes the same rows, so a job can
    update several tables without a transaction.
    """

    batch_id: int | None = None

    _bookkeeping: ClassVar[tuple[str, ...]] = ("_batch_id bigint", "_deleted boolean")

    def for_batch(self, batch_id: int) -> Self:
        """Return a view that reads the snapshot before `batch_id` and tags writes with that ID."""
        return replace(self, batch_id=batch_id)

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot for the first batch, replacing any previous initial load."""
        if (
            not self.versions.read()
            .filter(col("_batch_id") > INITIAL_LOAD_ID)
            .isEmpty()
        ):
            raise ValueError(
                f"{self.path} cannot be loaded: batches have already revised it"
            )
        metadata_cols = {"_batch_id": lit(INITIAL_LOAD_ID), "_deleted": lit(False)}
        self.versions.replace(self._partitioned(df.withColumns(metadata_cols)))

    def put(self, df: DataFrame, deleted: DataFrame | None = None) -> None:
        """Upsert `df` (one row per key) and delete the keys in `deleted` that are not in `df`."""
        self._write(self._changes(df, deleted))

    def amend(self, df: DataFrame, deleted: DataFrame) -> None:
        """Like `put`, but for use between batches. Rewrites the affected partitions.

        An interrupted call either has no effect or is completed by the next write.
        """
        self.versions.finish_rewrites()
        changes = self._changes(df, deleted)
        partition_values = collect_set(self.versions.partition_by)
        if (
            affected_partitions := self._partitioned(changes)
            .agg(partition_values)
            .first()[0]
        ):
            unchanged = self.read(affected_partitions).join(
                changes, self.identity, "left_anti"
            )
            merged = self._changes(unchanged, None).unionByName(changes)
            versions = merged.withColumn("_batch_id", lit(INITIAL_LOAD_ID))
            self.versions.rewrite_partitions(self._partitioned(versions))

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Diff the existing rows in `old_df` against `new_df` and write only the changes."""
        value_cols = [name for name in self.columns if name not in self.identity]
        before = old_df.select(*self.identity, struct(*value_cols).alias("_old"))
        after = new_df.select(*self.identity, struct(*value_cols).alias("_new"))
        joined = before.join(after, self.identity, "full_outer")
        changed = joined.filter(~col("_old").eqNullSafe(col("_new")))
        self._write(
            changed.select(*self.identity, "_new.*", isnull("_new").alias("_deleted"))
        )

    def _changes(self, df: DataFrame, deleted: DataFrame | None) -> DataFrame:
        upserts = df.select(*self.columns, lit(False).alias("_deleted"))
        if deleted is None:
            return upserts
        tombstones = deleted.select(*self.identity, lit(True).alias("_deleted"))
        return upserts.unionByName(tombstones, allowMissingColumns=True)

    def _write(self, changes: DataFrame) -> None:
        if self.batch_id is None:
            raise ValueError("revisions need a batch: write through for_batch")
        self._append(changes.withColumn("_batch_id", lit(self.batch_id)))

    def _current(self, versions: DataFrame) -> DataFrame:
        if self.batch_id is not None:
            versions = versions.filter(col("_batch_id") < self.batch_id)
        latest = first_per_key(versions, self.identity, desc("_batch_id"), "_deleted")
        return latest.filter(~col("_deleted"))
