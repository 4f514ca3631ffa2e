"""Base class for streaming jobs: query startup, checkpoint recovery and table compaction."""

from __future__ import annotations

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.session import ROCKSDB_STATE_SETTINGS, changed_settings
from tillflow.sources.folders import (
    Folder,
    StreamReadOptions,
    materialize,
    temporary_folder,
)
from tillflow.sources.keyed_tables import KeyedTable
from tillflow.sources.tables import Table

logger = logging.getLogger(__name__)

BATCH_INTERVAL = "5 seconds"
PREVIEW_ROWS = 10

_POSITIONED = "_POSITIONED"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its id, and a scratch directory that is deleted when it ends.

    `repeated` is true for a replayed batch, whose output may already be partially written.
    """

    rows: DataFrame
    id: int
    scratch: Folder
    repeated: bool

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for reuse within this batch."""
        return materialize(df, self.scratch)

    def append(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows unique to this batch. Existing keys are checked only on replay."""
        if self.repeated:
            table.insert_missing(df, keys)
        else:
            table.finish_rewrites()
            table.append(df)


@dataclass
class StreamJob(ABC):
    """Base class for a streaming query and its micro-batch handler.

    The job writes all data under `output` and saves its progress in `checkpoint`. After a failure,
    Spark replays the unfinished batch with the same id, so `process` must be idempotent.

    Every `compact_every` batches, partitions that have accumulated that many small files are
    compacted. With `preview`, the first rows of each batch are printed. Spark fixes the number
    of `state_partitions` at a job's first start, by default to the session's shuffle partitions.
    It also fixes the state store then: RocksDB with `state_on_disk`, otherwise the session's.

    With `from_newest`, the first start skips the source backlog; checkpointed offsets always take
    precedence. `batch_limit` caps each batch's messages per broker topic, or files per directory,
    and the remainder is deferred to later batches.
    """

    spark: SparkSession
    output: str = field(kw_only=True)
    checkpoint: str = field(kw_only=True)
    compact_every: int = field(default=50, kw_only=True)
    preview: bool = field(default=False, kw_only=True)
    state_partitions: int | None = field(default=None, kw_only=True)
    state_on_disk: bool = field(default=False, kw_only=True)
    from_newest: bool = field(default=False, kw_only=True)
    batch_limit: int | None = field(default=None, kw_only=True)

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    # Whether `process` reads a batch's rows only once, making materialization unnecessary.
    single_pass: ClassVar[bool] = False
    # State rows per message for each source under default options. Empty means one per message.
    state_copies: ClassVar[tuple[int, ...]] = ()

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame that the job consumes."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Process one micro-batch and write its output."""

    @cached_property
    def reading(self) -> StreamReadOptions:
        """The options that `stream` uses to read its sources."""
        return StreamReadOptions(limit=self.batch_limit)

    def tables(self) -> list[Table | KeyedTable]:
        """Return the tables held as attributes of this job."""
        return [
            value
            for value in vars(self).values()
            if isinstance(value, Table | KeyedTable)
        ]

    def shown(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to preview, without the consignee's phone number."""
        return batch_df.drop("consignee_tel")

    def start(self, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
        """Start or resume the query. Without an interval, process all available data and stop."""
        self._claim_output()
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        if not (checkpoint_dir / _POSITIONED).exists():
            if self.from_newest:
                self._skip_backlog()
            checkpoint_dir.mark(_POSITIONED)
        return self._query(self.run_batch, interval)

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        catch_up(self)

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of `stream`. An empty batch writes nothing."""
        if batch_id and batch_id % self.compact_every == 0:
            for table in self.tables():
                self._compact(table, batch_id)
        with temporary_folder(self.spark) as scratch_dir:
            if self.preview or not self.single_pass:
                # Caching would preserve lineage, so every downstream task would report on all
                # state partitions again. Materializing also commits all of the state.
                batch_df = materialize(batch_df, scratch_dir)
                if batch_df.isEmpty():
                    return
            if self.preview:
                self.shown(batch_df).show(PREVIEW_ROWS)
            self.process(
                MicroBatch(batch_df, batch_id, scratch_dir, self._begin(batch_id))
            )
        logger.info("%s wrote batch %d", self.name, batch_id)

    def identity(self) -> str:
        """Return a job id that is stable across restarts and unique to the checkpoint."""
        identity_dir = Folder(self.spark, self.checkpoint) / "_identity"
        if not identity_dir.names():
            identity_dir.mark(f"{self.name}-{uuid.uuid4().hex[:12]}")
        return identity_dir.names()[0]

    def watermark_ms(self, batch_id: int) -> int:
        """Return the previous batch's watermark, Spark's cutoff for late rows in this batch."""
        entry = Folder(self.spark, f"{self.checkpoint}/offsets/{batch_id - 1}")
        return (
            json.loads(entry.read_text().splitlines()[1])["batchWatermarkMs"]
            if batch_id
            else 0
        )

    def _query(
        self, batch_handler: Callable[[DataFrame, int], object], interval: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(batch_handler)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        # No job emits rows without new input, and state eviction can wait for the next batch.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.state_on_disk:
            settings |= ROCKSDB_STATE_SETTINGS
        with changed_settings(self.spark, settings):
            return writer.start()

    def _skip_backlog(self) -> None:
        """Checkpoint the latest offsets of all sources. The count commits the empty state."""
        skip_job = copy(self)
        skip_job.reading = StreamReadOptions(skip=True)
        skip_job._query(lambda df, _: df.count(), interval=None).awaitTermination()

    def _begin(self, batch_id: int) -> bool:
        """Mark a batch as started and return whether it is a replay."""
        marker_dir = Folder(self.spark, self.checkpoint) / "_begun"
        markers = marker_dir.names()
        if not markers:
            marker_dir.mark(str(batch_id))
        elif markers != [str(batch_id)]:
            (marker_dir / markers[0]).move_to(marker_dir / str(batch_id))
        return markers == [str(batch_id)]

    def _compact(self, table: Table | KeyedTable, batch_id: int) -> None:
        is_keyed = isinstance(table, KeyedTable)
        backing_table = table.versions if is_keyed else table
        if fragmented := backing_table.fragmented_partitions(self.compact_every):
            (table.for_batch(batch_id) if is_keyed else table).compact(fragmented)

    def _claim_output(self) -> None:
        """Refuse another checkpoint for a used output: its batch ids would pass for replays."""
        owner_dir = Folder(self.spark, self.output) / "_jobs" / self.name
        if owner_dir.names() not in ([], [self.identity()]):
            raise ValueError(
                f"{self.output} was written by {self.name} under another checkpoint;"
                " resume from that one or choose a new output"
            )
        owner_dir.mark(self.identity())


def catch_up(*jobs: StreamJob) -> None:
    """Run independent jobs concurrently until each has processed all available data."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(interval=None))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
