"""Plans for full and incremental batch loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.times import parse_instant
from tillflow.loads.devices import (
    load_unseen_startups,
    is_late_arrival,
    backfill_daily_active,
    seen_devices_table,
)
from tillflow.loads.documents import DocumentStore
from tillflow.loads.logs import reload_archive
from tillflow.loads.orders import (
    known_buyers_table,
    line_table,
    load_lines,
    flag_new_buyers_in_load,
    rebuild_sale_details,
)
from tillflow.loads.sales import repair_sales
from tillflow.loads.users import ProfileHistory
from tillflow.operators.alerts import alert_id
from tillflow.operators.devices import get_distinct_device_days, filter_valid_startups
from tillflow.operators.logs import COUPON, REJECTED, stamp_logs
from tillflow.operators.orders import parse_orders
from tillflow.operators.sales import (
    prepare_lines_for_join,
    prepare_orders_for_join,
    simulate_stream_join,
)
from tillflow.plans.shop import REPORT_DAY, Shop
from tillflow.sources.archive import archive_logs
from tillflow.sources.folders import (
    materialize,
    create_scratch_folder,
    repartition_small_input,
)
from tillflow.sources.replay import assign_time_slices
from tillflow.sources.serving import daily_active_table, matched_sale_table


def _split_at_cutoff(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before `cutoff` (a UTC date or time) and at or after it."""
    is_before_cutoff = col("arrived_at") < parse_instant(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def log_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive timestamped requests as JSON, then reload them as typed startups and events."""
    root = create_scratch_folder(spark, "archive")
    timestamped_logs = stamp_logs(
        repartition_small_input(Shop(spark, data_dir).requests())
    )
    archive_logs(
        timestamped_logs.filter(col("topic") != REJECTED), f"{root}/archive", batch_id=0
    )
    tables = reload_archive(spark, f"{root}/archive", root)
    return reduce(DataFrame.union, [table.read() for table in tables])


def binlog_to_sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the denormalized sales table, including buyer attributes, from the binlog alone."""
    entries = Shop(spark, data_dir).change_entries()
    return rebuild_sale_details(entries, create_scratch_folder(spark, "sales")).read()


def order_line_table_load(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY
) -> DataFrame:
    """Upsert order lines in two batches split at `cutoff`, and return the resulting table."""
    table = line_table(spark, create_scratch_folder(spark, "lines"))
    for batch in _split_at_cutoff(Shop(spark, data_dir).line_messages(), cutoff):
        load_lines(batch, table)
    return table.read().drop("row_no")


def unseen_device_startups(
    spark: SparkSession, data_dir: str, cutoff: str = f"{REPORT_DAY} 12:00:00"
) -> DataFrame:
    """Return startups arriving at or after `cutoff` whose (device, date) was not seen before it."""
    historical, incoming = _split_at_cutoff(Shop(spark, data_dir).startups(), cutoff)
    seen = seen_devices_table(spark, create_scratch_folder(spark, "seen"))
    seen.load(get_distinct_device_days(historical))
    unseen = load_unseen_startups(
        incoming.select("log_id", "mid", "uid", "ts"), seen, load_id=0
    )
    return unseen.select("log_id", "log_date", "mid", "uid", "ts")


def new_buyer_orders(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY
) -> DataFrame:
    """Return orders arriving at or after `cutoff`, flagging buyers with no orders before it."""
    historical, incoming = _split_at_cutoff(
        Shop(spark, data_dir).order_messages(), cutoff
    )
    buyers = known_buyers_table(spark, create_scratch_folder(spark, "buyers"))
    buyers.load(parse_orders(historical).select("user_id").dropna().distinct())
    flagged = flag_new_buyers_in_load(incoming, buyers, load_id=0)
    return flagged.select("id", "user_id", "create_time", "new_buyer", "order_flag")


def dau_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily actives with startups that arrived after day close, and return the changes."""
    startups = Shop(spark, data_dir).startups()
    table = daily_active_table(spark, create_scratch_folder(spark, "backfill"))
    table.put(filter_valid_startups(startups.filter(~is_late_arrival())))
    return backfill_daily_active(startups.filter(is_late_arrival()), table)


def sale_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair sales with messages that missed the five-minute join window, and return the changes."""
    shop = Shop(spark, data_dir)
    table = matched_sale_table(spark, create_scratch_folder(spark, "repair"))
    orders = shop.order_messages()
    lines = shop.line_messages()
    table.load(
        simulate_stream_join(
            prepare_orders_for_join(orders), prepare_lines_for_join(lines)
        )
    )
    return repair_sales(orders, lines, table)


def keyed_document_upsert(
    spark: SparkSession, data_dir: str, bulks: int = 3
) -> DataFrame:
    """Bulk upsert coupon events keyed by device and minute, appending those without a device."""
    coupons = Shop(spark, data_dir).events().filter(col("evid") == COUPON)
    fields = ["log_id", "mid", "uid", "itemid", "ts", "arrived_at"]
    documents = materialize(coupons.select(alert_id("ts").alias("doc_id"), *fields))
    schema = "log_id bigint, mid string, uid string, itemid string, ts bigint"
    store = DocumentStore(spark, create_scratch_folder(spark, "documents"), schema)
    (batch_id_col,) = assign_time_slices(documents, slices=bulks)
    for batch_id in range(bulks):
        store.write(
            documents.filter(batch_id_col == batch_id),
            batch_id,
            order=["arrived_at", "log_id"],
        )
    return store.read()


def user_profile_history(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY
) -> DataFrame:
    """Build the SCD Type 2 user profile history in two batches split at `cutoff`."""
    history = ProfileHistory(spark, create_scratch_folder(spark, "profiles"))
    for load_id, batch in enumerate(
        _split_at_cutoff(Shop(spark, data_dir).user_messages(), cutoff)
    ):
        history.merge(batch, load_id)
    return history.table.read()
