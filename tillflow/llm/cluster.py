"""Distribute code and small tables to executors, and materialize intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tillflow.llm.arrays import slice_batches
from tillflow.session import changed_settings
from tillflow.sources.folders import Folder, materialize, create_scratch_folder

# Broadcast row limit. With a few numeric columns, this is tens of megabytes.
BROADCAST_ROWS = 500_000

# A single row can be several megabytes, so check the row group size after every row.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship this library as a zip so Python workers can import it without installing it."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(files("tillflow"), "tillflow"):
            archive.writestr(name, source)
    zip_path = (
        Folder(spark, create_scratch_folder(spark, "code")) / "tillflow-workers.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def map_slices(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply `transform` to Arrow batch slices to produce the columns in `schema`.

    Each slice is a few megabytes, as measured by the `sized_by` column. If the transform returns
    one row per input row, the `carried` columns can be passed through ahead of its output columns.
    """
    ship_library(rows.sparkSession)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by):
            yield pa.record_batch(
                {name: batch[name] for name in carried} | transform(batch)
            )

    fields = [*(rows.schema[name] for name in carried), *StructType.fromDDL(schema)]
    return rows.mapInArrow(transform_partition, StructType(fields))


def store(rows: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and clean up its upstream shuffle files."""
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, scratch, _WIDE_ROW_WRITE_OPTIONS)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if `keys` has at most `BROADCAST_ROWS` rows.

    This triggers a count and expects a materialized DataFrame with narrow rows.
    """
    return broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def estimate_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return `ceil(amount / per_task)`, or the default parallelism if higher, to use every core."""
    return max(spark.sparkContext.defaultParallelism, -(-amount // per_task))
