"""Tests that batch loads are idempotent and rewrite only the affected data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    SALE_DAY,
    assert_same_rows,
    list_parquet_files,
    make_df,
    epoch_ms_at,
    rows,
)
from tillflow.loads.devices import (
    load_unseen_startups,
    backfill_daily_active,
    seen_devices_table,
)
from tillflow.loads.documents import DocumentStore
from tillflow.loads.logs import reload_archive
from tillflow.loads.orders import (
    known_buyers_table,
    load_order_table,
    flag_new_buyers_in_load,
    rebuild_sale_details,
)
from tillflow.loads.users import ProfileHistory
from tillflow.operators.devices import get_distinct_device_days, filter_valid_startups
from tillflow.operators.logs import stamp_logs
from tillflow.operators.orders import get_latest_orders
from tillflow.plans.expected import load_expected_sql
from tillflow.plans.shop import Shop
from tillflow.sources.archive import archive_logs
from tillflow.sources.feeds import STARTUPS
from tillflow.sources.serving import daily_active_table
from tillflow.streaming.orders import OrderJob


@pytest.fixture
def shop(spark, rough_shop) -> Shop:
    return Shop(spark, rough_shop.folder)


def split_into_two_loads(messages_df):
    before_sale_day = col("arrived_at") < SALE_DAY
    return messages_df.filter(before_sale_day), messages_df.filter(~before_sale_day)


def test_load_unseen_startups_deduplicates_device_days_and_is_idempotent(
    spark, shop, tmp_path
):
    table = seen_devices_table(spark, str(tmp_path))
    first_df, second_df = split_into_two_loads(shop.startups())
    load_unseen_startups(first_df, table, 0)
    new_startups = rows(load_unseen_startups(second_df, table, 1))

    assert rows(table.versions.read(), "log_date", "mid") == rows(
        get_distinct_device_days(shop.startups())
    )
    assert rows(load_unseen_startups(second_df, table, 1)) == new_startups != []
    assert rows(load_unseen_startups(second_df, table, 2)) == []


def test_replayed_order_load_returns_same_new_buyer_flags(spark, shop, tmp_path):
    buyers = known_buyers_table(spark, str(tmp_path))
    first_df, second_df = split_into_two_loads(shop.order_messages())
    flag_new_buyers_in_load(first_df, buyers, 0)
    flagged_df = flag_new_buyers_in_load(second_df, buyers, 1)

    assert not flagged_df.filter("new_buyer").isEmpty()
    assert rows(buyers.versions.read(), "user_id") == rows(buyers.read())
    assert rows(flag_new_buyers_in_load(second_df, buyers, 1)) == rows(flagged_df)
    assert flag_new_buyers_in_load(second_df, buyers, 2).filter("new_buyer").isEmpty()


def test_order_stream_continues_from_initial_load(spark, shop, rough_shop, tmp_path):
    history_df, live_df = split_into_two_loads(shop.order_messages())
    load_order_table(get_latest_orders(history_df), str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "checkpoint")
    live_df.write.parquet(input_dir)
    job = OrderJob(spark, input_dir, output=str(tmp_path), checkpoint=checkpoint_dir)
    job.catch_up()

    expected = rough_shop.rows(load_expected_sql("order_stream_job"))
    assert_same_rows(rows(job.table.read().drop("msg_id", "row_no")), expected)


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def make_startups(*seconds):
        logs = [
            {"log_id": second, "mid": "m", "ts": epoch_ms_at(second)}
            for second in seconds
        ]
        return make_df(spark, STARTUPS.schema, logs)

    table = daily_active_table(spark, str(tmp_path))
    table.put(filter_valid_startups(make_startups(-50, 7200)))
    unaffected_files = list_parquet_files(
        tmp_path / "daily_active" / "log_date=2019-03-03"
    )

    changes_df = backfill_daily_active(make_startups(60, -40), table)
    assert rows(changes_df, "action", "old_hour", "new_hour") == [
        ("replaced", "02", "00")
    ]
    assert rows(table.versions.read(), "log_id") == [(-50,), (60,)]
    assert unaffected_files <= (written_files := list_parquet_files(tmp_path))

    assert rows(backfill_daily_active(make_startups(60, -40), table)) == []
    assert list_parquet_files(tmp_path) == written_files


def test_reloading_profile_messages_writes_no_new_version(spark, shop, tmp_path):
    history = ProfileHistory(spark, str(tmp_path))
    history.merge(shop.user_messages(), 0)
    written_files = list_parquet_files(tmp_path / "profile_history")
    history.merge(split_into_two_loads(shop.user_messages())[1], 1)
    assert list_parquet_files(tmp_path / "profile_history") == written_files


def test_documents_are_upserted_by_id_or_appended_when_id_is_null(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "store"), "text string")

    def write_batch(batch_id, *documents):
        batch_df = make_df(spark, "doc_id string, text string, place int", documents)
        return store.write(batch_df, batch_id, order=["place"])

    assert write_batch(0) == 0
    assert not (tmp_path / "store").exists()
    assert (
        write_batch(1, ("a", "first", 8), ("a", "second", 9), (None, "loose", 3)) == 3
    )
    for _ in range(2):
        assert write_batch(2, ("a", None, 1), (None, "loose", 2)) == 2
    assert rows(store.read()) == [(None, "loose"), (None, "loose"), ("a", None)]


def test_reload_archive_overwrites_only_requested_dates(spark, shop, tmp_path):
    archive_dir = str(tmp_path / "archive")
    day = date(2019, 3, 4)
    logs_df = stamp_logs(shop.requests()).filter("topic <> 'rejected'")
    archive_logs(logs_df.filter("request_id < 500"), archive_dir, 0)
    reload_archive(spark, archive_dir, str(tmp_path))
    archive_logs(logs_df.filter("request_id >= 500"), archive_dir, 1)
    startups, events = reload_archive(spark, archive_dir, str(tmp_path), [day])

    expected_df = logs_df.filter((col("request_id") < 500) | (col("log_date") == day))
    assert rows(startups.read().union(events.read()), "request_id") == rows(
        expected_df, "request_id"
    )


def test_sales_rebuild_quarantines_invalid_row_images_and_overwrites_table(
    spark, shop, tmp_path
):
    assert (
        not rebuild_sale_details(shop.change_entries(), str(tmp_path)).read().isEmpty()
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "images"))
    assert set(rows(quarantined_df, "topic", "reason")) == {
        ("order", "malformed create_time"),
        ("order", "missing create_time"),
        *[(topic, "missing id") for topic in ("order", "order_detail", "user")],
    }
    assert (
        rebuild_sale_details(shop.change_entries(), str(tmp_path), "other")
        .read()
        .isEmpty()
    )
