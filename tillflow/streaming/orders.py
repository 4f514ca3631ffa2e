"""Streaming jobs that consume the order feed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillflow.concurrency import together
from tillflow.functions.times import date_of
from tillflow.functions.values import money_sum
from tillflow.operators.orders import (
    REJECTED_ORDERS_SCHEMA,
    clean_orders,
    get_rejected_orders,
    parse_orders,
)
from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import get_latest_messages
from tillflow.sources.feeds import ORDERS, Source
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.sources.serving import order_bootstrap_table, order_table
from tillflow.sources.tables import Quarantine
from tillflow.streaming.job import MicroBatch, StreamJob
from tillflow.streaming.state import (
    is_current_batch,
    demultiplex_stream,
    multiplex_streams,
    add_batch_timestamp,
)

# Sorting by a struct of these columns puts a buyer's earliest order first.
_ORDER_SORT_COLUMNS = ["create_time", "id"]


class OrderChanges(NamedTuple):
    """A batch's changes to the order table.

    `rows` holds the orders to upsert, `replaced` the stored rows they supersede, and `settled`
    the buyers whose first order was recomputed.
    """

    rows: DataFrame
    replaced: DataFrame | None = None
    settled: DataFrame | None = None


@dataclass
class OrderJob(StreamJob):
    """Maintains the typed order table, with phones masked and each buyer's first order flagged.

    The state store tracks each order's latest message and each buyer's earliest order, so a typical
    batch reads no stored orders. The flags are independent of arrival order. When a late order
    becomes the first, or a resend changes an order's time, only the buyer's date partitions are
    read. A full scan is needed only when a resend reassigns a first order to another buyer. A
    minimum in state cannot be retracted, so the few first orders changed by resends are stored in
    `corrections`.
    """

    source: Source

    name = "orders"
    output_mode = "update"
    single_pass = True

    def __post_init__(self) -> None:
        self.table = order_table(self.spark, self.output)
        self.corrections = RevisedTable(
            self.spark,
            f"{self.output}/{self.name}_corrections",
            "user_id string, corrected struct<create_time: timestamp, id: string>",
            keys=["user_id"],
        )
        self.quarantine = Quarantine(
            self.spark, self.output, self.name, REJECTED_ORDERS_SCHEMA
        )

    def stream(self) -> DataFrame:
        """Stream order messages, multiplexed with the state of their orders and buyers."""
        messages = ORDERS.stream(self.spark, self.source, self.reading)
        return multiplex_streams(**self._remembered(messages))

    def shown(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's order messages for the preview."""
        return super().shown(demultiplex_stream(batch_df, "message"))

    def process(self, batch: MicroBatch) -> None:
        """Quarantine invalid messages and upsert the valid ones."""
        batch_df = batch.keep(batch.rows)
        together(
            self.spark,
            lambda: self.quarantine.put(
                get_rejected_orders(demultiplex_stream(batch_df, "message")), batch.id
            ),
            lambda: self._write(batch, self._changes(batch, batch_df)),
        )

    def _write(self, batch: MicroBatch, changes: OrderChanges) -> None:
        writes = [
            partial(self.table.for_batch(batch.id).put, changes.rows, changes.replaced)
        ]
        if changes.settled is not None:
            mismatched = changes.settled.filter(
                "first IS NULL OR NOT first <=> corrected"
            )
            outdated = changes.settled.filter("is_corrected")
            writes.append(
                partial(self.corrections.for_batch(batch.id).put, mismatched, outdated)
            )
        together(self.spark, *writes)

    def _remembered(self, messages: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_orders(messages).select(
            "user_id", *_ORDER_SORT_COLUMNS, "msg_id", "row_no"
        )
        parsed = add_batch_timestamp(
            parsed, order_bootstrap_table(self.spark, self.output, self.name)
        )
        buyer_and_time = struct("user_id", "create_time")
        dates = collect_set(date_of("create_time"))
        orders = parsed.groupBy("id").agg(
            F.max(struct("msg_id", "row_no")).alias("latest"),
            (F.min(buyer_and_time) != F.max(buyer_and_time)).alias("moved"),
            dates.alias("order_dates"),
        )
        buyers = (
            parsed.filter(isnotnull("user_id"))
            .groupBy("user_id")
            .agg(
                F.min(
                    struct(struct(*_ORDER_SORT_COLUMNS).alias("first"), "seen_at")
                ).alias("earliest"),
                F.min("seen_at").alias("known_since"),
                dates.alias("dates"),
            )
        )
        first_changed = is_current_batch("earliest.seen_at") & ~is_current_batch(
            "known_since"
        )
        buyers = buyers.select(
            "user_id", "earliest.first", "dates", first_changed.alias("overtaken")
        )
        return {"message": messages, "order": orders, "buyer": buyers}

    def _judged(self, batch: MicroBatch, batch_df: DataFrame) -> DataFrame:
        """Set first-order flags on valid messages from state; `in_doubt` marks those to recheck."""
        corrections = self.corrections.for_batch(batch.id).read()
        buyers = demultiplex_stream(batch_df, "buyer").join(
            corrections.withColumn("is_corrected", lit(True)), "user_id", "left"
        )
        orders = skew_join(
            clean_orders(demultiplex_stream(batch_df, "message")),
            demultiplex_stream(batch_df, "order"),
            "id",
        )
        first_order = when(col("is_corrected"), col("corrected")).otherwise(
            col("first")
        )
        supersedes_correction = col("is_corrected") & (
            first_order.isNull() | (struct(*_ORDER_SORT_COLUMNS) < first_order)
        )
        return skew_join(orders, buyers, "user_id", "left").withColumns(
            {
                "order_flag": first_order["id"].eqNullSafe(col("id")).cast("int"),
                "in_doubt": col("moved") | col("overtaken") | supersedes_correction,
            }
        )

    def _changes(self, batch: MicroBatch, batch_df: DataFrame) -> OrderChanges:
        """Return the batch's orders and any stored orders whose first-order flag changes."""
        orders = self.table.for_batch(batch.id)
        provisional = batch.keep(self._judged(batch, batch_df))
        latest = provisional.filter(struct("msg_id", "row_no") == col("latest"))
        if provisional.filter("in_doubt").isEmpty():
            return OrderChanges(get_latest_messages(latest))

        old_dates = explode("order_dates").alias("create_date")
        replaced = orders.lookup(latest.filter("moved").select("id", old_dates))
        state_aggs = [
            F.max(name).alias(name) for name in ("first", "dates", "is_corrected")
        ]
        by_buyer = _group_by_buyer(
            provisional.filter("in_doubt"), replaced.filter("order_flag = 1")
        )
        affected_buyers = batch.keep(
            by_buyer.agg(*state_aggs, lit(True).alias("unsettled"))
        )
        history = batch.keep(
            _read_buyer_orders(affected_buyers, orders).join(latest, "id", "left_anti")
        )
        stored = history.withColumn("stored_flag", col("order_flag"))
        earliest = F.min(when(isnotnull("id"), struct(*_ORDER_SORT_COLUMNS))).alias(
            "corrected"
        )
        first_orders = _group_by_buyer(affected_buyers, latest, stored).agg(
            *state_aggs, earliest, F.max("unsettled").alias("unsettled")
        )
        resolved_buyers = batch.keep(first_orders.filter("unsettled"))

        candidates = get_latest_messages(latest).unionByName(
            stored, allowMissingColumns=True
        )
        first_order_ids = resolved_buyers.select(
            "user_id", col("corrected.id").alias("holder")
        )
        flag = coalesce((col("holder") == col("id")).cast("int"), "order_flag")
        flagged = skew_join(candidates, first_order_ids, "user_id", "left").withColumn(
            "order_flag", flag
        )
        return OrderChanges(
            flagged.filter("NOT order_flag <=> stored_flag"), replaced, resolved_buyers
        )


def _group_by_buyer(df: DataFrame, *other_dfs: DataFrame) -> GroupedData:
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df.filter(isnotnull("user_id")).groupBy("user_id")


def _read_buyer_orders(buyers: DataFrame, orders: RevisedTable) -> DataFrame:
    """Read each buyer's orders from the partitions in `dates`, or all partitions if it is null."""
    dates = coalesce("dates", lit(orders.partitions()).cast("array<date>"))
    return orders.search(buyers.select("user_id", explode(dates).alias("create_date")))


@dataclass
class HourlyRevenueJob(StreamJob):
    """Maintains hourly order counts and revenue.

    Each batch applies deltas to the affected hours instead of recomputing them. The state store
    distinguishes new orders from resends. An order's previous contribution is read from its date
    partitions in the ledger only when a resend has a different amount or hour.
    """

    source: Source

    name = "hourly_revenue"
    output_mode = "update"

    def __post_init__(self) -> None:
        hour_schema = "create_date date, create_hour string"
        self.ledger = RevisedTable(
            self.spark,
            f"{self.output}/revenue_ledger",
            f"id string, {hour_schema}, total_amount decimal(18,2)",
            keys=["id"],
            partition_by="create_date",
        )
        self.table = RevisedTable(
            self.spark,
            f"{self.output}/hourly_revenue",
            f"{hour_schema}, orders bigint, revenue decimal(18,2), priced_orders bigint",
            keys=["create_hour"],
            partition_by="create_date",
        )

    def stream(self) -> DataFrame:
        """Stream each new or changed order's contribution, with the `dates` of prior versions."""
        orders = add_batch_timestamp(
            parse_orders(ORDERS.stream(self.spark, self.source, self.reading))
        )
        contribution = struct("create_date", "create_hour", "total_amount").alias(
            "terms"
        )
        order_state = orders.groupBy("id").agg(
            F.max(struct("msg_id", "row_no", contribution)).alias("latest"),
            (F.min(contribution) != F.max(contribution)).alias("varied"),
            F.min("seen_at").alias("known_since"),
            collect_set("create_date").alias("dates"),
        )
        is_new = is_current_batch("known_since")
        return order_state.filter(is_new | col("varied")).select(
            "id", "latest.terms.*", when(~is_new, col("dates")).alias("dates")
        )

    def process(self, batch: MicroBatch) -> None:
        """Apply the batch's deltas to the hourly totals and delete hours with no orders left."""
        ledger = self.ledger.for_batch(batch.id)
        hourly_table = self.table.for_batch(batch.id)
        retracted = ledger.lookup(
            batch.rows.select("id", explode("dates").alias("create_date"))
        )
        deltas = _compute_revenue_deltas(retracted, -1).union(
            _compute_revenue_deltas(batch.rows, 1)
        )
        old_totals = hourly_table.lookup(deltas.select(hourly_table.identity))
        new_totals = (
            old_totals.unionByName(deltas)
            .groupBy(hourly_table.identity)
            .agg(
                F.sum("orders").alias("orders"),
                when(F.sum("priced_orders") > 0, money_sum("revenue")).alias("revenue"),
                F.sum("priced_orders").alias("priced_orders"),
            )
            .filter(col("orders") > 0)
        )
        together(
            self.spark,
            lambda: hourly_table.revise(old_totals, new_totals),
            lambda: ledger.put(batch.rows, retracted),
        )


def _compute_revenue_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        "create_date",
        "create_hour",
        lit(sign).alias("orders"),
        (col("total_amount") * sign).alias("revenue"),
        when(isnull("total_amount"), 0).otherwise(sign).alias("priced_orders"),
    )
