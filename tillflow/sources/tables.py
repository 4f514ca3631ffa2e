"""Partitioned Parquet tables with an explicit schema."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, count_if, greatest, lit
from pyspark.sql.types import StructType

from tillflow.relational.joins import skew_join
from tillflow.sources.folders import NO_SUCCESS_FILE, Folder

SMALL_FILE_BYTES = 16 * 1024 * 1024

_REWRITES_DIR = "_rewrites"
_STAGED_MARKER = "_STAGED"
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, partitioned by a single non-null column.

    A table that has not been written yet reads as empty. Concurrent writers are not supported.
    Files are sorted by `sort_by` so that filters on that column can skip row groups. Set
    `time_steps` if that column is a time bucket, such as a minute, whose cardinality is bounded by
    the time range.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str
    sort_by: str | None = None
    time_steps: bool = False

    @cached_property
    def folder(self) -> Folder:
        """The table's root directory."""
        return Folder(self.spark, self.path)

    @cached_property
    def empty(self) -> DataFrame:
        """An empty DataFrame with the table's schema."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.partition_by}="
        return [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        A partition that is being swapped is read from its staged copy. A read concurrent with a
        swap may fail on a deleted file, but never treats the partition as empty.
        """
        requested = None if partitions is None else {str(value) for value in partitions}
        # Treat a partition as missing only if two checks miss it with no pending swap in between.
        existing = self._stored(requested)
        pending_swaps = self._swaps()
        if requested is None or existing != requested:
            existing |= self._stored(requested)
        staged_dfs = []
        for staging_dir in pending_swaps:
            staged_table = replace(self, path=staging_dir.path)
            staged_dfs.append(staged_table._load(staged_table._stored(requested)))
            existing -= staged_table._stored(requested)
        return reduce(DataFrame.union, staged_dfs, self._load(existing))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table to `lookup_df`, using all columns of `lookup_df` as join keys."""
        df = skew_join(
            self.read_around(lookup_df),
            lookup_df.distinct(),
            lookup_df.columns,
            "left_semi",
        )
        return df.to(self.empty.schema)

    def read_around(self, lookup_df: DataFrame) -> DataFrame:
        """Read candidate matches for `lookup_df` using partition pruning and data skipping.

        If `lookup_df` has the partition column, only its partitions are read. If it has the sort
        column, only the row groups that overlap its value range or time buckets are read.
        """
        if not self.folder.exists():
            return self.empty
        agg_exprs = []
        if self.partition_by in lookup_df.columns:
            agg_exprs.append(
                collect_set(col(self.partition_by).cast("string")).alias("parts")
            )
        if self.sort_by in lookup_df.columns and self.time_steps:
            agg_exprs.append(array_join(collect_set(self.sort_by), ",").alias("steps"))
        elif self.sort_by in lookup_df.columns:
            agg_exprs += [
                F.min(self.sort_by).alias("low"),
                F.max(self.sort_by).alias("high"),
            ]
        bounds = lookup_df.agg(*agg_exprs).first().asDict() if agg_exprs else {}
        df = self.read(bounds.get("parts"))
        if bounds.get("steps"):
            df = df.filter(f"{self.sort_by} IN ({bounds['steps']})")
        if "low" in bounds:
            df = df.filter(col(self.sort_by).between(bounds["low"], bounds["high"]))
        return df

    def append(self, df: DataFrame) -> None:
        """Append rows to the table. An empty DataFrame writes no files."""
        # Hadoop's committer publishes every completed task under its attempt ID, including those
        # left by a killed write. A unique attempt ID keeps that stale output out of this commit.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        self._writer(df).options(**attempt_conf).mode("append").parquet(self.path)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose key is not yet in their partition, deduplicating by partition and key.

        The call is idempotent: a retry after a partial write inserts only the remaining rows.
        """
        self.finish_rewrites()
        key_cols = [self.partition_by, *keys]
        existing_keys = self.read_matching(df.select(key_cols)).select(key_cols)
        self.append(
            df.dropDuplicates(key_cols).join(existing_keys, key_cols, "left_anti")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Raise ValueError if its directory has unrelated entries."""
        allowed_prefixes = (f"{self.partition_by}=", "_", ".")
        unexpected = [
            name
            for name in self.folder.names()
            if not name.startswith(allowed_prefixes)
        ]
        if unexpected:
            raise ValueError(
                f"{self.path} is not this table: it holds {unexpected[0]!r}"
            )
        self._overwrite(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._overwrite(df, "dynamic")

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like `replace_partitions`, but safe when `df` reads the partitions being overwritten.

        Swapping partitions is not atomic, so the data is fully staged first. If the swap is
        interrupted, `finish_rewrites` retries it from the staged copy.
        """
        with (self.folder / _REWRITES_DIR).staging() as staging_dir:
            self._writer(df).mode("append").parquet(staging_dir.path)
            staging_dir.mark(_STAGED_MARKER)
            self._publish(staging_dir)

    def compact(self, partitions: Iterable[object] | None = None) -> None:
        """Compact partitions into fewer files without changing their rows."""
        self.finish_rewrites()
        self.rewrite_partitions(self.read(partitions))

    def finish_rewrites(self) -> None:
        """Complete any interrupted rewrites. Writers call this before any other operation."""
        for staging_dir in self._swaps():
            self._publish(staging_dir)

    def fragmented_partitions(self, min_small_files: int) -> list[str]:
        """Return the partitions that need compaction.

        These have at least `min_small_files` small files, and no fewer small files than large ones.
        """
        if not self.partitions():
            return []
        is_small = col("length") < SMALL_FILE_BYTES
        file_counts = (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .groupBy(col(self.partition_by).cast("string").alias("value"))
            .agg(count_if(is_small).alias("small"), count_if(~is_small).alias("large"))
        )
        fragmented = file_counts.filter(
            col("small") >= greatest("large", lit(min_small_files))
        )
        return fragmented.agg(collect_set("value")).first()[0]

    def _swaps(self) -> list[Folder]:
        """Return the directories of rewrites that are fully staged but not yet published."""
        rewrites_dir = self.folder / _REWRITES_DIR
        staging_dirs = [rewrites_dir / name for name in rewrites_dir.names()]
        return [
            d
            for d in staging_dirs
            if (d / _STAGED_MARKER).exists() and not (d / _PUBLISHED_MARKER).exists()
        ]

    def _publish(self, staging_dir: Folder) -> None:
        self.replace_partitions(replace(self, path=staging_dir.path).read())
        staging_dir.mark(_PUBLISHED_MARKER)

    def _partition(self, value: str) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _stored(self, requested: set[str] | None) -> set[str]:
        if requested is None:
            return set(self.partitions())
        return {
            value
            for value in requested
            if Folder(self.spark, self._partition(value)).exists()
        }

    def _load(self, partitions: set[str]) -> DataFrame:
        if not partitions:
            return self.empty
        reader = self.spark.read.schema(self.empty.schema).option("basePath", self.path)
        return reader.parquet(*map(self._partition, sorted(partitions))).to(
            self.empty.schema
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.mode("overwrite").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # The union binds the write to the table's session. A stateful stream's session disables
        # adaptive query execution, which `rebalance` needs to split a large partition across tasks.
        return (
            self.empty.union(df.to(self.empty.schema))
            .hint("rebalance", self.partition_by)
            .sortWithinPartitions(
                [name for name in (self.partition_by, self.sort_by) if name]
            )
            .write.partitionBy(self.partition_by)
            .options(**NO_SUCCESS_FILE)
        )


def save_table(
    df: DataFrame, path: str, partition_by: str, sort_by: str | None = None
) -> Table:
    """Save `df` as a partitioned table, overwriting the output of any previous run."""
    table = Table(df.sparkSession, path, df.schema, partition_by, sort_by)
    table.replace(df)
    return table


class Quarantine:
    """Stores a job's rejected rows under `<root>/quarantine/<name>` for later repair."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        path = f"{root}/quarantine/{name}"
        self.table = Table(spark, path, f"{schema}, batch_id bigint", "batch_id")

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rejected rows to its own partition, which is overwritten on retry."""
        self.table.replace_partitions(df.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        """Read all rejected rows with their batch IDs."""
        return self.table.read()
