"""Change data capture (CDC) jobs for user profiles, table replicas and overdue orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from tillflow.concurrency import together
from tillflow.functions.times import HOUR_MS, floor_div
from tillflow.functions.values import read_money, read_time
from tillflow.operators.changes import (
    DATABASE,
    extract_order_images,
    extract_row_states,
)
from tillflow.operators.orders import PAID, UNPAID
from tillflow.operators.users import PROFILE_FIELDS, parse_users
from tillflow.sources import schemas
from tillflow.sources.feeds import USERS, Source
from tillflow.sources.folders import read_parquet_stream
from tillflow.sources.keyed_tables import RankedTable, RevisedTable
from tillflow.streaming.job import MicroBatch, StreamJob
from tillflow.streaming.state import (
    is_current_batch,
    demultiplex_stream,
    multiplex_streams,
    add_batch_timestamp,
)


@dataclass
class UserTableJob(StreamJob):
    """Maintains each user's latest profile. Late-arriving older messages never overwrite it."""

    source: Source

    name = "users"
    output_mode = "update"
    single_pass = True

    def __post_init__(self) -> None:
        schema = """
            user_id string, login_name string, user_level string, birthday date, gender string,
            msg_id bigint, first_seen_at timestamp, updated_at timestamp
        """
        self.table = RevisedTable(
            self.spark, f"{self.output}/users", schema, keys=["user_id"]
        )

    def stream(self) -> DataFrame:
        """Stream the latest profile of each user affected by a batch."""
        updated_at = col("arrived_at").alias("updated_at")
        return (
            parse_users(USERS.stream(self.spark, self.source, self.reading))
            .groupBy("user_id")
            .agg(
                F.max(struct("msg_id", "row_no", *PROFILE_FIELDS, updated_at)).alias(
                    "latest"
                ),
                F.min("arrived_at").alias("first_seen_at"),
            )
            .select("user_id", "latest.*", "first_seen_at")
        )

    def process(self, batch: MicroBatch) -> None:
        """Upsert the changed users."""
        self.table.for_batch(batch.id).put(batch.rows)


@dataclass
class MirrorJob(StreamJob):
    """Replicates every table in a database from its change log.

    Rows are stored as column names and values, so new tables and columns need no migration. Deletes
    are stored as tombstones, so a late-arriving older change cannot restore a deleted row.
    """

    source: str
    database: str = DATABASE

    name = "mirror"
    single_pass = True

    def __post_init__(self) -> None:
        self.table = RankedTable(
            self.spark,
            f"{self.output}/mirror",
            """table_name string, row_id string, entry_id bigint, row_no int, op string,
               col_names array<string>, col_values array<string>""",
            keys=["row_id", "table_name"],
            precedence=[desc("entry_id"), desc("row_no")],
        )

    def rows(self) -> DataFrame:
        """Return all non-deleted rows, each with its latest change."""
        return self.table.read().filter(col("op") != "DELETE").drop("row_no")

    def stream(self) -> DataFrame:
        """Stream the row state after each change."""
        entries = read_parquet_stream(
            self.spark, self.source, schemas.CHANGE_ENTRIES, self.reading
        )
        return extract_row_states(entries, self.database)

    def process(self, batch: MicroBatch) -> None:
        """Merge the batch's latest change for each row."""
        self.table.put(batch.rows)


@dataclass
class UnpaidOrdersJob(StreamJob):
    """Tracks orders that were inserted as unpaid and not paid by their deadline.

    The clock is the latest event time in the change log. The state store tracks inserts and
    payments per order, which may arrive out of order: a payment after the deadline is recorded on
    the overdue order, while a late-arriving on-time payment removes it. Orders not yet due are
    stored in `watched`, partitioned by deadline hour, and each batch reads only the partitions
    that its clock advances through.
    """

    source: str
    database: str = DATABASE

    name = "unpaid_orders"
    output_mode = "update"

    def __post_init__(self) -> None:
        schema = """
            order_id string, user_id string, total_amount decimal(18,2), expire_time timestamp,
            paid_at timestamp
        """
        self.table = RevisedTable(
            self.spark, f"{self.output}/unpaid_orders", schema, keys=["order_id"]
        )
        self.watched = RevisedTable(
            self.spark,
            f"{self.output}/watched_orders",
            f"{schema}, due_hour bigint",
            keys=["order_id"],
            partition_by="due_hour",
        )
        self.clock = RevisedTable(
            self.spark,
            f"{self.output}/change_clock",
            "job string, micros bigint",
            keys=["job"],
        )

    def stream(self) -> DataFrame:
        """Stream the state of each affected order, plus the timestamp of every change log entry."""
        entries = read_parquet_stream(
            self.spark, self.source, schemas.CHANGE_ENTRIES, self.reading
        )
        is_unpaid = col("inserted.order_status") == UNPAID
        deadline = when(is_unpaid, col("inserted.expire_time"))
        paid_at = col("paid_at")
        orders = (
            add_batch_timestamp(_extract_inserts_and_payments(entries, self.database))
            .groupBy("order_id")
            .agg(
                *[
                    F.min(name).alias(name)
                    for name in ("inserted", "paid_at", "seen_at")
                ],
                F.min(deadline).alias("first_due"),
                collect_set(_to_epoch_hour(deadline)).alias("due_hours"),
            )
            .withColumn(
                "at_risk",
                deadline.isNotNull() & (paid_at.isNull() | (paid_at > deadline)),
            )
            .select("*", "inserted.*", (~is_current_batch("seen_at")).alias("known"))
        )
        return multiplex_streams(order=orders, entry=entries.select("executed_at"))

    def process(self, batch: MicroBatch) -> None:
        """Re-evaluate orders that changed or passed their deadline in this batch."""
        overdue_table = self.table.for_batch(batch.id)
        watched_table = self.watched.for_batch(batch.id)
        clock_table = self.clock.for_batch(batch.id)
        previous_time, current_time = _get_clock_bounds(
            demultiplex_stream(batch.rows, "entry"), clock_table
        )
        order_updates = demultiplex_stream(batch.rows, "order")
        deadline = col("expire_time")
        is_past_due = deadline < current_time
        partition_hours = self.spark.tvf.explode(
            lit(watched_table.partitions()).cast("array<bigint>")
        )
        hours_to_scan = partition_hours.filter(
            col("col").between(
                _to_epoch_hour(previous_time), _to_epoch_hour(current_time)
            )
        )
        expiring_orders = watched_table.lookup(hours_to_scan.toDF("due_hour")).filter(
            is_past_due & (deadline >= previous_time)
        )
        overdue_orders = expiring_orders.join(
            order_updates, "order_id", "left_anti"
        ).unionByName(
            order_updates.filter(col("at_risk") & is_past_due), allowMissingColumns=True
        )
        pending_orders = order_updates.filter(col("at_risk") & ~is_past_due).withColumn(
            "due_hour", _to_epoch_hour(deadline)
        )
        existing_orders = order_updates.filter("known")
        previously_watched = existing_orders.withColumn(
            "due_hour", explode("due_hours")
        )
        clock_cols = [
            lit(self.name).alias("job"),
            unix_micros(current_time).alias("micros"),
        ]
        together(
            self.spark,
            lambda: overdue_table.put(
                overdue_orders,
                deleted=existing_orders.filter(col("first_due") < previous_time),
            ),
            lambda: watched_table.put(
                pending_orders,
                previously_watched.filter(
                    col("due_hour") >= _to_epoch_hour(current_time)
                ),
            ),
            lambda: clock_table.put(
                self.spark.range(1, numPartitions=1).select(clock_cols)
            ),
        )


def _to_epoch_hour(timestamp: Column) -> Column:
    return floor_div(unix_millis(timestamp), HOUR_MS)


def _get_clock_bounds(entries: DataFrame, clock_table: RevisedTable) -> list[Column]:
    """Return literals for the stored clock (initially null) and the clock after `entries`."""
    stored_clock = clock_table.read().select(col("micros").alias("before"), "micros")
    entry_times = entries.select(unix_micros("executed_at").alias("micros"))
    all_times = stored_clock.unionByName(entry_times, allowMissingColumns=True)
    bounds = all_times.agg(F.max("before"), F.max("micros")).first()
    return [timestamp_micros(lit(micros).cast("bigint")) for micros in bounds]


def _extract_inserts_and_payments(entries: DataFrame, database: str) -> DataFrame:
    order_images = extract_order_images(
        entries,
        "order_status",
        "user_id",
        "total_amount",
        "expire_time",
        database=database,
    )
    is_insert = col("op") == "INSERT"
    insert_struct = struct(
        "entry_id",
        "row_no",
        "order_status",
        "user_id",
        read_money("total_amount").alias("total_amount"),
        read_time("expire_time").alias("expire_time"),
    )
    return order_images.filter(is_insert | (col("order_status") == PAID)).select(
        col("id").alias("order_id"),
        when(~is_insert, col("executed_at")).alias("paid_at"),
        when(is_insert, insert_struct).alias("inserted"),
    )
