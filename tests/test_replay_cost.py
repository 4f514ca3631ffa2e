"""Tests that driver and per-task overhead stays low as the replayed history grows."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import timestamp_seconds

from tests.feeds import StreamJobHarness, make_log, make_message, order
from tests.support import assert_same_rows, get_physical_plan, rows
from tillflow.plans.catalog import PLANS
from tillflow.plans.expected import load_expected_sql
from tillflow.plans.shop import Shop
from tillflow.session import changed_settings
from tillflow.sources import feeds
from tillflow.sources.replay import NUM_SLICES, state_partitions
from tillflow.sources.tables import Table
from tillflow.streaming.alerts import CouponAlertJob
from tillflow.streaming.application import Application
from tillflow.streaming.devices import DailyActiveJob
from tillflow.streaming.job import StreamJob
from tillflow.streaming.sales import SaleDetailJob


def test_state_partition_count_grows_at_most_as_sqrt_of_row_count(spark):
    dfs = [
        spark.range(n).select(timestamp_seconds("id")) for n in (1_600_000, 6_400_000)
    ]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        small_input_partitions, large_input_partitions = map(state_partitions, dfs)
    assert (
        small_input_partitions**2
        <= large_input_partitions**2
        <= 4 * small_input_partitions**2
    )


def test_micro_batch_lineage_excludes_stateful_operators(spark, tmp_path):
    lineages = []

    class LineageRecordingJob(DailyActiveJob):
        def process(self, batch) -> None:
            lineages.append(batch.rows.rdd.toDebugString().decode())
            super().process(batch)

    harness = StreamJobHarness(
        spark, tmp_path, LineageRecordingJob, feeds.STARTUPS.schema
    )
    harness.feed([make_log(1, 0), make_log(2, 5)])
    assert harness.stored("log_id") == [(1,)]
    assert ["StateStoreRDD" in lineage for lineage in lineages] == [False]


def capture_planned_jobs(spark, shop, monkeypatch, plan: str) -> list[StreamJob]:
    """Interrupt a plan before its first job starts and return the jobs registered so far."""
    original_add, jobs = Application.add, []

    def spy_add(*args, **kwargs) -> StreamJob:
        jobs.append(original_add(*args, **kwargs))
        return jobs[-1]

    def interrupt(job: StreamJob, interval: str | None) -> None:
        raise InterruptedError

    monkeypatch.setattr(Application, "add", spy_add)
    monkeypatch.setattr(StreamJob, "start", interrupt)
    with pytest.raises(InterruptedError):
        PLANS[plan](spark, shop.folder)
    return jobs


def test_alert_job_does_not_reread_events_written_by_current_batch(
    spark, tmp_path, monkeypatch
):
    original_load, loaded_partitions = Table._load, []

    def spy_load(table: Table, partitions: set[str]):
        loaded_partitions.extend(partitions)
        return original_load(table, partitions)

    def run_sequentially(spark, *actions) -> None:
        for action in actions:
            action()

    monkeypatch.setattr(Table, "_load", spy_load)
    monkeypatch.setattr("tillflow.streaming.alerts.together", run_sequentially)
    harness = StreamJobHarness(spark, tmp_path, CouponAlertJob, feeds.EVENTS.schema)
    harness.feed([make_log(n, 0, evid="coupon", uid=f"u{n}") for n in range(3)])
    assert loaded_partitions == []
    assert harness.stored("uids") == [(["u0", "u1", "u2"],)]


def test_replay_slices_are_written_separately_without_concurrent_writers(
    spark, rough_shop, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writes = []

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        writes.append((Path(path).name, spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    capture_planned_jobs(spark, rough_shop, monkeypatch, "approx_hourly_active_devices")
    assert sorted(writes) == [(f"slice={n}", "0") for n in range(NUM_SLICES)]
    assert spark.conf.get(conf_key) == "0"


def test_large_replay_stores_deduplication_state_in_rocksdb(
    spark, rough_shop, monkeypatch
):
    monkeypatch.setattr("tillflow.sources.replay.HEAP_ROWS_PER_CORE", 1)
    events_df = PLANS["stream_event_table"](spark, rough_shop.folder)
    root = Path(events_df.inputFiles()[0].removeprefix("file:")).parents[2]
    assert (
        "RocksDB"
        in (root / "checkpoints" / "event_table" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert_same_rows(
        rows(events_df), rough_shop.rows(load_expected_sql("stream_event_table"))
    )


@pytest.mark.parametrize("plan", ["stream_sales_with_users", "sale_detail_stream_job"])
def test_join_state_uses_disk_when_it_exceeds_heap_budget(
    spark, rough_shop, monkeypatch, plan
):
    shop = Shop(spark, rough_shop.folder)
    dfs = shop.order_messages(), shop.line_messages(), shop.user_messages()
    messages_per_core = (
        sum(df.count() for df in dfs) / spark.sparkContext.defaultParallelism
    )
    on_disk_flags = []
    for heap_budget in (2 * messages_per_core, 10 * messages_per_core):
        monkeypatch.setattr("tillflow.sources.replay.HEAP_ROWS_PER_CORE", heap_budget)
        on_disk_flags += [
            job.state_on_disk
            for job in capture_planned_jobs(spark, rough_shop, monkeypatch, plan)
        ]
    assert on_disk_flags == [True, False]


def test_resent_lines_are_detected_without_broadcasting_new_lines(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join
    broadcast_ids = []

    def spy_join(left, right, *args):
        joined_df = original_join(left, right, *args)
        joins = (
            []
            if joined_df.isStreaming
            else re.findall(r"\w+Join", get_physical_plan(joined_df))
        )
        if joins[:1] == ["BroadcastHashJoin"]:
            broadcast_ids.extend(rows(right, "order_detail_id"))
        return joined_df

    lines = [make_message(n, f"l{n}", order_id="o", sku_id="first") for n in range(6)]
    harness = StreamJobHarness(
        spark, tmp_path, SaleDetailJob, feeds.ORDERS.schema, feeds.LINES.schema
    )
    harness.feed([order(1, "o")], lines[:1])
    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    harness.feed([], [*lines[1:], make_message(9, "l0", order_id="o", sku_id="resent")])
    assert set(broadcast_ids) == {("l0",)}
    unchanged = [(f"l{n}", "first") for n in range(1, 6)]
    assert harness.stored("order_detail_id", "sku_id") == [("l0", "resent"), *unchanged]
