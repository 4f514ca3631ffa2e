"""Maintain an order table that includes the updates and deletes omitted from the order topic."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, struct, when

from tillflow.functions.times import date_of
from tillflow.functions.values import read_time
from tillflow.operators.changes import DATABASE, extract_order_writes
from tillflow.sources import schemas
from tillflow.sources.folders import read_parquet_stream
from tillflow.streaming.job import MicroBatch
from tillflow.streaming.orders import OrderChanges, OrderJob
from tillflow.streaming.state import demultiplex_stream, multiplex_streams

STATUS_COLUMNS = [
    "order_status",
    "operate_time",
    "tracking_no",
    "updated_at",
    "deleted",
]


@dataclass
class OrderStatusJob(OrderJob):
    """Maintains every inserted order with its current status, directly from the CDC log.

    Inserts are stored and flagged as in `OrderJob`. The state store tracks each order's latest
    insert, update and operation, so changes may arrive out of order: a change that precedes its
    insert is buffered in state. Deletes are soft deletes that set the `deleted` column.
    """

    source: str
    database: str = DATABASE

    name = "order_status"

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = f"{self.table.schema}, updated_at timestamp, deleted boolean"
        self.table = replace(
            self.table, path=f"{self.output}/order_status", schema=schema
        )

    def stream(self) -> DataFrame:
        """Stream inserts as order messages, along with the status of each affected order."""
        entries = read_parquet_stream(
            self.spark, self.source, schemas.CHANGE_ENTRIES, self.reading
        )
        changes = extract_order_writes(entries, self.database)
        op = col("op")
        create_date = when(op == "INSERT", date_of(read_time("create_time")))
        status = struct(
            "order_status",
            read_time("operate_time").alias("operate_time"),
            "tracking_no",
            col("arrived_at").alias("updated_at"),
        )
        position = struct("msg_id", "row_no")
        insert_position = when(create_date.isNotNull(), position)
        status_position = when(op == "UPDATE", position).otherwise(insert_position)
        is_deleted = max_by(op, position) == "DELETE"
        statuses = (
            changes.filter(isnotnull("id"))
            .groupBy("id")
            .agg(
                max_by(create_date, insert_position).alias("create_date"),
                max_by(status, status_position)
                .withField("deleted", is_deleted)
                .alias("current"),
            )
        )
        inserts = changes.filter(op == "INSERT").drop("op")
        return multiplex_streams(**self._remembered(inserts), status=statuses)

    def _changes(self, batch: MicroBatch, batch_df: DataFrame) -> OrderChanges:
        """Compute the rows changed by inserts or a new status, using their date partitions."""
        table = self.table.for_batch(batch.id)
        flagged, replaced, resolved_buyers = super()._changes(batch, batch_df)
        statuses = demultiplex_stream(batch_df, "status").filter(
            isnotnull("create_date")
        )
        status_only = table.lookup(statuses.select(table.identity)).join(
            flagged, "id", "left_anti"
        )
        orders = status_only.unionByName(flagged, allowMissingColumns=True)
        current_status = coalesce("current", struct(*STATUS_COLUMNS))
        updated = orders.join(statuses.drop("create_date"), "id", "left").withColumns(
            {name: current_status[name] for name in STATUS_COLUMNS}
        )
        return OrderChanges(updated, replaced, resolved_buyers)
