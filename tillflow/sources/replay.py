"""Replay historical data to a streaming job in arrival order, across several micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import zip_longest
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from tillflow.concurrency import together
from tillflow.sources.folders import Folder, repartition_small_input

NUM_SLICES = 3
ROWS_PER_STATE_PARTITION = 20_000
ROWS_PER_PARTITION_PAIR = 100_000
HEAP_ROWS_PER_CORE = 4_000_000


def assign_time_slices(*tables: DataFrame, slices: int = NUM_SLICES) -> list[Column]:
    """Return one expression per table that computes each row's zero-based time slice index.

    All tables share the same boundaries, chosen to give slices of similar size. Each table must
    have exactly one timestamp column, with no nulls.
    """
    fractions = [i / slices for i in range(slices)]
    quantiles = (
        _union_timestamps(tables)
        .agg(percentile_approx("micros", fractions, 100))
        .first()[0]
    )
    bounds = (quantiles or [])[1:]
    return [
        sum(((_timestamp_micros(t) > bound).cast("int") for bound in bounds), lit(0))
        for t in tables
    ]


def state_partitions(*tables: DataFrame) -> int:
    """Return the state partition count for a replay, capped at the session's shuffle partitions.

    Every state partition writes files in every batch, however few rows it has, and its task sends
    the driver a metric for each of the other partitions. Beyond one partition per core, the count
    therefore scales with the square root of the row count, keeping that traffic linear in the
    input size.
    """
    spark = tables[0].sparkSession
    row_count = _union_timestamps(tables).count()
    target_partitions = row_count // ROWS_PER_STATE_PARTITION + 1
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        isqrt(row_count // ROWS_PER_PARTITION_PAIR),
    )
    return min(
        target_partitions,
        max_partitions,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def choose_state_options(
    *tables: DataFrame, copies: Sequence[int] = ()
) -> dict[str, int | bool]:
    """Return state store options sized for a replay of the given tables.

    State never expires, so it goes to disk if it would not fit on the heap, regardless of the
    session configuration. Smaller replays keep the session's state store because disk is slower.
    `copies` gives the number of state rows per input row for each table, defaulting to one.
    """
    max_heap_rows = (
        HEAP_ROWS_PER_CORE * tables[0].sparkSession.sparkContext.defaultParallelism
    )
    state_rows = sum(
        table.count() * n for table, n in zip_longest(tables, copies, fillvalue=1)
    )
    return {
        "state_partitions": state_partitions(*tables),
        "state_on_disk": state_rows > max_heap_rows,
    }


class Replay:
    """Replays one or more tables into landing directories, in consecutive time slices.

    `inboxes` holds one directory per table for a job to read as a stream. Every row is delivered
    exactly once, unchanged.
    """

    def __init__(self, root: str, *tables: DataFrame):
        self.spark = tables[0].sparkSession
        self.tables = tables
        self._homes = [
            Folder(self.spark, f"{root}/replay-{i}") for i in range(len(tables))
        ]
        self.inboxes = [(base_dir / "inbox").create().path for base_dir in self._homes]

    def run(self, process_slice: Callable[[], None], slices: int = NUM_SLICES) -> None:
        """Stage the time slices, then publish them in order, calling `process_slice` after each."""
        slice_exprs = assign_time_slices(*self.tables, slices=slices)
        write_args = zip(self.tables, slice_exprs, self._homes, strict=True)
        together(
            self.spark,
            *[
                partial(_write_slice, *args, i)
                for args in write_args
                for i in range(slices)
            ],
        )
        for slice_index in range(slices):
            for base_dir in self._homes:
                if (
                    slice_dir := base_dir / "waiting" / f"slice={slice_index}"
                ).exists():
                    slice_dir.move_to(base_dir / "inbox" / f"slice-{slice_index}")
            process_slice()


def _timestamp_micros(table: DataFrame) -> Column:
    (timestamp_col,) = [name for name, dtype in table.dtypes if dtype == "timestamp"]
    return unix_micros(timestamp_col)


def _union_timestamps(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [t.select(_timestamp_micros(t).alias("micros")) for t in tables],
    )


def _write_slice(table: DataFrame, number: Column, home: Folder, wanted: int) -> None:
    # A single write partitioned by slice would force every task to buffer and sort all its rows.
    repartition_small_input(table).filter(number == wanted).write.parquet(
        (home / "waiting" / f"slice={wanted}").path
    )
