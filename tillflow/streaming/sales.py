"""Streaming jobs that join the order feed with the order line feed."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    timestamp_millis,
    unix_millis,
)

from tillflow.concurrency import together
from tillflow.functions.times import SECOND_MS, date_of, date_of_ms
from tillflow.operators.orders import (
    REJECTED_ORDERS_SCHEMA,
    get_rejected_orders,
    parse_orders,
)
from tillflow.operators.sales import (
    MAX_WAIT_SECONDS,
    SLOTS_PER_ORDER,
    convert_pairs_to_sales,
    get_latest_pairs,
    flatten_buyer_profile,
    join_on_arrival,
    prepare_lines_for_join,
    prepare_orders_for_join,
)
from tillflow.operators.users import parse_users, with_profile_as_of
from tillflow.sources.feeds import LINES, ORDERS, USERS, Source
from tillflow.sources.keyed_tables import RankedTable, RevisedTable
from tillflow.sources.serving import (
    enriched_sale_table,
    matched_sale_table,
    sale_bootstrap_table,
)
from tillflow.sources.tables import Quarantine
from tillflow.streaming.job import MicroBatch, StreamJob
from tillflow.streaming.state import (
    read_bootstrap_stream,
    demultiplex_stream,
    multiplex_streams,
)

NUM_SALT_BUCKETS = 4

# State rows: one per time slot and salt for an order; one join row and two dedup rows for a line.
_ORDER_COPIES = SLOTS_PER_ORDER * NUM_SALT_BUCKETS
_LINE_COPIES = 3

_ARRIVAL_SCHEMA = (
    "side string, msg_id bigint, row_no int, id string, arrived_at timestamp"
)


@dataclass
class ArrivalJob(StreamJob):
    """Base job for matching orders and lines that arrive within `max_wait_seconds` of each other.

    Each feed should be ordered by `arrived_at`, within a tolerance of `disorder_seconds`; one feed
    may lag behind the other by any amount. Messages that arrive too late to be joined are recorded
    in the `too_late` quarantine, and a repair run backfills their sales.
    """

    orders: Source
    lines: Source
    max_wait_seconds: int = field(default=MAX_WAIT_SECONDS, kw_only=True)
    disorder_seconds: int = field(default=60, kw_only=True)

    def __post_init__(self) -> None:
        self.too_late = Quarantine(
            self.spark, self.output, f"{self.name}_too_late", _ARRIVAL_SCHEMA
        )

    def _messages(self) -> tuple[DataFrame, DataFrame]:
        orders = ORDERS.stream(self.spark, self.orders, self.reading)
        return orders, LINES.stream(self.spark, self.lines, self.reading)


@dataclass
class ArrivalJoinJob(ArrivalJob):
    """Base job for the stream-stream join of orders and lines.

    `salts` is the number of tasks across which a burst of lines for one order is spread; order
    state grows by the same factor. Neither `salts` nor `max_wait_seconds` may change once the job
    has a checkpoint.
    """

    salts: int = field(default=NUM_SALT_BUCKETS, kw_only=True)

    def _watermarked(self, messages: DataFrame, side: str) -> DataFrame:
        return messages.withWatermark(
            f"{side}_arrived_at", f"{self.disorder_seconds} seconds"
        )

    def _paired(self, orders: DataFrame, lines: DataFrame, table: RevisedTable) -> dict:
        """Build streams of new sales, lines backfilled by repair runs, and all message arrivals.

        A line's first match is emitted twice, once with a null `pair_rank`.
        """
        pairs = join_on_arrival(
            self._watermarked(prepare_orders_for_join(orders), "order"),
            self._watermarked(prepare_lines_for_join(lines), "line"),
            self.max_wait_seconds,
            self.salts,
        )
        ranks = explode(array("pair_rank", lit(None)))
        sales_with_markers = convert_pairs_to_sales(pairs).withColumn(
            "pair_rank", ranks
        )
        backfilled = read_bootstrap_stream(sale_bootstrap_table(table))
        all_sales = sales_with_markers.unionByName(backfilled, allowMissingColumns=True)
        return {
            "sale": all_sales.dropDuplicates(["order_detail_id", "pair_rank"]),
            "repaired": backfilled,
            "arrival": _union_arrivals(orders, lines),
        }

    def _list_too_late(self, batch: MicroBatch, batch_df: DataFrame) -> None:
        if watermark := self.watermark_ms(batch.id):
            is_late = col("arrived_at") <= timestamp_millis(lit(watermark))
            self.too_late.put(
                demultiplex_stream(batch_df, "arrival").filter(is_late), batch.id
            )


def _union_arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    columns = ["msg_id", "row_no", "id", "arrived_at"]
    order_arrivals = orders.select(lit("order").alias("side"), *columns)
    return order_arrivals.union(lines.select(lit("line"), *columns))


def _get_new_matches(batch_df: DataFrame) -> DataFrame:
    return demultiplex_stream(batch_df, "sale").filter(isnotnull("pair_rank"))


def _read_conflicting_sales(
    batch: MicroBatch, table: RevisedTable, batch_df: DataFrame
) -> DataFrame:
    """Read stored sales for this batch's lines that an earlier batch or repair already matched.

    Reads the new matches' date partitions, and scans all of them only if a resend changed the date.
    """
    if not table.partitions():
        return table.read([])
    sales = demultiplex_stream(batch_df, "sale")
    backfilled = demultiplex_stream(batch_df, "repaired")
    new_lines = sales.filter(isnull("pair_rank")).join(
        backfilled, "order_detail_id", "left_anti"
    )
    matched_keys = sales.select(table.identity).dropna()
    # Force a sort-merge join: most lines are new, but Spark would underestimate and broadcast them.
    resent = batch.keep(
        matched_keys.join(new_lines.hint("merge"), "order_detail_id", "left_anti")
    )
    if resent.isEmpty():
        return table.read([])
    stored = table.lookup(resent)
    moved_ids = resent.join(stored, "order_detail_id", "left_anti").select(
        "order_detail_id"
    )
    return stored if moved_ids.isEmpty() else stored.union(table.lookup(moved_ids))


@dataclass
class SaleDetailJob(ArrivalJoinJob):
    """Maintains the sale table: one row per line matched to its order within the join window.

    The state store tracks previously matched lines, so new lines need no table lookup.
    """

    name = "sale_details"
    single_pass = True
    state_copies = (_ORDER_COPIES, _LINE_COPIES)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.table = matched_sale_table(self.spark, self.output)
        self.quarantine = Quarantine(
            self.spark, self.output, "sale_orders", REJECTED_ORDERS_SCHEMA
        )

    def stream(self) -> DataFrame:
        """Stream new matches, rejected order messages and the arrival times of all messages."""
        orders, lines = self._messages()
        streams = self._paired(orders, lines, self.table)
        return multiplex_streams(**streams, rejected=get_rejected_orders(orders))

    def shown(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's sales for the preview."""
        return _get_new_matches(batch_df)

    def process(self, batch: MicroBatch) -> None:
        """Upsert the latest match for each line. A resend may move a sale to another date."""
        table = self.table.for_batch(batch.id)
        batch_df = batch.keep(batch.rows)
        if batch_df.isEmpty():
            return

        def upsert() -> None:
            stored = _read_conflicting_sales(batch, table, batch_df)
            table.put(
                get_latest_pairs(stored.unionByName(_get_new_matches(batch_df))),
                deleted=stored,
            )

        together(
            self.spark,
            upsert,
            lambda: self.quarantine.put(
                demultiplex_stream(batch_df, "rejected"), batch.id
            ),
            lambda: self._list_too_late(batch, batch_df),
        )


@dataclass
class EnrichedSalesJob(ArrivalJoinJob):
    """Maintains sales enriched with the buyer's profile as of the time the order and line matched.

    The state store holds all profile versions and emits a user's versions once per order date.
    They are partitioned by that date, so a batch reads only the partitions for its own sales.
    """

    users: Source

    name = "enriched_sales"
    single_pass = True
    # An order's buyer adds two state rows: one for deduplication and one for the profile join.
    state_copies = (_ORDER_COPIES + 2, _LINE_COPIES, 1)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.table = enriched_sale_table(self.spark, self.output)
        self.profiles = RankedTable(
            self.spark,
            f"{self.output}/sale_profiles",
            """dt date, user_id string, msg_id bigint, row_no int, arrived_at timestamp,
               user_level string, birthday date, gender string""",
            keys=["user_id", "msg_id", "row_no"],
            partition_by="dt",
            precedence=["arrived_at"],
        )

    def stream(self) -> DataFrame:
        """Stream new matches, candidate profiles per sale date and all message arrival times."""
        orders, lines = self._messages()
        last_match_date = date_of_ms(
            unix_millis("arrived_at") + self.max_wait_seconds * SECOND_MS
        )
        buyers = parse_orders(orders).select("user_id", "create_date", last_match_date)
        buyers = buyers.toDF("user_id", "dt", "last_match").dropna().dropDuplicates()
        users = parse_users(USERS.stream(self.spark, self.users, self.reading))
        profiles = buyers.join(users, "user_id").filter(
            date_of("arrived_at") <= col("last_match")
        )
        return multiplex_streams(
            **self._paired(orders, lines, self.table), profile=profiles
        )

    def process(self, batch: MicroBatch) -> None:
        """Store new profiles, then enrich new sales and any stored sales those profiles affect."""
        table = self.table.for_batch(batch.id)
        batch_df = batch.keep(batch.rows)
        if batch_df.isEmpty():
            return
        pairs = _get_new_matches(batch_df)
        new_profiles = demultiplex_stream(batch_df, "profile")
        together(
            self.spark,
            lambda: self.profiles.put(new_profiles),
            lambda: self._list_too_late(batch, batch_df),
        )
        stale_sales = table.search(new_profiles.select("dt", "user_id"))
        stored = batch.keep(
            _read_conflicting_sales(batch, table, batch_df)
            .unionByName(stale_sales)
            .distinct()
        )
        sales = batch.keep(get_latest_pairs(stored.select(pairs.columns).union(pairs)))
        profiles = (
            self.profiles.lookup(sales.select("dt", "user_id")).drop("dt").distinct()
        )
        table.revise(
            stored,
            flatten_buyer_profile(with_profile_as_of(sales, profiles, "matched_at")),
        )
