"""Directory helpers for Hadoop-compatible file systems, and scratch space shared by executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Spark's minimum file split size under the default configuration.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


class Folder:
    """A path on HDFS, an object store or local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme that non-Hadoop libraries expect."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self._files.createNewFile((self / name)._location)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        with closing(self._files.create(self._location, False)) as stream:
            stream.write(content)

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def set_modified(self, timestamp_ms: int) -> None:
        """Set the modification time, in epoch milliseconds."""
        self._files.setTimes(self._location, timestamp_ms, -1)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not already exist."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging path in this directory, deleted on success and kept on error."""
        staging_dir = self / uuid.uuid4().hex
        yield staging_dir
        self._files.delete(staging_dir._location, True)

    def temporary(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._files.deleteOnExit(temp_dir._location)
        return temp_dir


@dataclass(frozen=True)
class StreamReadOptions:
    """Options for reading a streaming source.

    `limit` caps the broker messages or files per micro-batch; the rest are deferred to later
    batches. `skip` advances past the available data without reading it. `once` deduplicates
    messages that a producer resent after a failure, which matters for jobs that count messages.
    """

    limit: int | None = None
    skip: bool = False
    once: bool = False


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    reading: StreamReadOptions = StreamReadOptions(),
) -> DataFrame:
    """Stream the Parquet files that land in a directory or its subdirectories."""
    rate_limit = {"maxFilesPerTrigger": reading.limit} if reading.limit else {}
    df = (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(path)
    )
    # A filter on file metadata is evaluated without opening the files.
    return df.filter("_metadata.file_size < 0") if reading.skip else df


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Rebalance `df` if its input files are too few and too small to give every core a task."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    num_tasks = sum(
        Folder(spark, unquote(uri)).size() // MIN_SPLIT_BYTES + 1 for uri in files
    )
    return df if num_tasks >= num_cores else df.hint("rebalance")


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session, whose executors share one disk, may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the shared root, deleted when the application exits."""
    return Folder(spark, shared_root(spark)).temporary(f"tillflow-{purpose}").path


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager for a directory under the shared root, deleted on success."""
    return Folder(spark, shared_root(spark)).staging()


def materialize(
    df: DataFrame,
    scratch_dir: Folder | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `df` to a new directory in `scratch_dir` or shared scratch space, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    spark = scratch_dir.spark if scratch_dir else df.sparkSession
    path = (
        (scratch_dir / uuid.uuid4().hex).path
        if scratch_dir
        else create_scratch_folder(spark, "step")
    )
    df.write.mode("append").options(**NO_SUCCESS_FILE, **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
