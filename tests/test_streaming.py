"""Micro-batch tests for streaming jobs on handwritten rows. All phone numbers and payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.feeds import (
    StreamJobHarness,
    make_change_entry,
    make_log,
    make_message,
    order,
)
from tests.support import timestamp_at, list_parquet_files, make_df, epoch_ms_at, rows
from tillflow.loads.devices import backfill_daily_active, update_first_seen_dates
from tillflow.loads.sales import repair_sales
from tillflow.operators.alerts import CouponRule
from tillflow.operators.sales import SLOTS_PER_ORDER
from tillflow.reports.dashboard import Dashboard
from tillflow.sources import schemas
from tillflow.sources.feeds import EVENTS, LINES, ORDERS, STARTUPS, USERS
from tillflow.sources.topics import RECORD_SCHEMA, FolderTopics
from tillflow.streaming.alerts import CouponAlertJob
from tillflow.streaming.database import MirrorJob, UnpaidOrdersJob
from tillflow.streaming.devices import DailyActiveJob
from tillflow.streaming.order_status import OrderStatusJob
from tillflow.streaming.orders import HourlyRevenueJob, OrderJob
from tillflow.streaming.sales import EnrichedSalesJob, SaleDetailJob
from tillflow.streaming.sessions import SessionJob
from tillflow.streaming.subscriptions import create_topic_monitors
from tillflow.streaming.timeouts import JoinTimeoutJob


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args, **kwargs: StreamJobHarness(spark, tmp_path, *args, **kwargs)


def test_daily_active_keeps_earliest_startup_per_day_including_late_arrivals(run):
    harness = run(DailyActiveJob, STARTUPS.schema)
    harness.feed([make_log(1, -1), make_log(2, 7200), make_log(3, 5, mid=None)])
    harness.feed([make_log(4, 1), make_log(5, 9000)])

    first_startups = harness.stored("log_date", "log_hour")
    assert first_startups == [(date(2019, 3, 3), "23"), (date(2019, 3, 4), "00")]
    assert rows(harness.job.quarantine.read(), "log_id", "batch_id") == [(3, 0)]


def test_startups_exceeding_max_delay_are_quarantined_for_backfill(run):
    harness = run(DailyActiveJob, STARTUPS.schema, max_delay_hours=2)
    harness.feed(
        [
            make_log(1, 0, arrived_at=timestamp_at(7201)),
            make_log(2, 1, arrived_at=timestamp_at(7201)),
        ]
    )
    assert harness.stored("log_id") == [(2,)]

    backfill_daily_active(
        harness.job.quarantine.read().filter("reason = 'late'"), harness.job.table
    )
    assert harness.stored("log_id") == [(1,)]


def test_job_runs_on_trigger_interval_and_rejects_different_checkpoint(
    spark, run, tmp_path
):
    harness = run(DailyActiveJob, STARTUPS.schema)
    harness.land([make_log(1, 0)])
    query = harness.job.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert harness.stored("mid") == [("m",)]

    harness.job.checkpoint = str(tmp_path / "another")
    with pytest.raises(ValueError, match="another checkpoint"):
        harness.job.start()


def test_first_order_flag_is_recomputed_for_late_and_resent_orders(run):
    harness = run(OrderJob, ORDERS.schema)
    malformed_order = order(9, "x", create_time="2019-03-04", consignee_tel="5550100")
    harness.feed([order(1, "b", 100), order(2, "c", 100), malformed_order])
    assert harness.stored("id", "order_flag") == [("b", 1), ("c", 0)]

    harness.feed([order(3, "a", -100)])
    assert harness.stored("id", "order_flag") == [("a", 1), ("b", 0), ("c", 0)]

    harness.feed([order(4, "a", 50, user_id="v"), order(0, "b", 999)])
    assert harness.stored("id", "order_flag") == [("a", 1), ("b", 1), ("c", 0)]
    assert rows(harness.job.table.read([date(2019, 3, 3)])) == []
    rejected = rows(harness.job.quarantine.read(), "reason", "consignee_tel")
    assert rejected == [("malformed create_time", "5550*******")]


def test_resent_order_retracts_previous_revenue(run):
    harness = run(HourlyRevenueJob, ORDERS.schema)
    harness.feed(
        [order(1, "a", 0, total_amount="5"), order(2, "b", 3600, total_amount="7")]
    )
    harness.feed(
        [order(3, "a", 7200, total_amount="-6"), order(4, "b", 3600, total_amount="?")]
    )
    hourly_totals = harness.stored("create_hour", "orders", "revenue")
    assert hourly_totals == [("01", 1, None), ("02", 1, Decimal(-6))]


def test_alerts_span_batches_and_are_retracted_by_late_clicks(run):
    harness = run(CouponAlertJob, EVENTS.schema)
    harness.feed(
        [make_log(1, 1, evid="coupon", uid="a"), make_log(2, 2, evid="coupon", uid="b")]
    )
    assert harness.stored() == []

    harness.feed(
        [make_log(3, 3, evid="coupon", uid="c"), make_log(1, 1, evid="coupon", uid="a")]
    )
    assert harness.stored("ts", "uids", "events") == [
        (epoch_ms_at(30), ["a", "b", "c"], ["coupon"] * 4)
    ]

    files_before = list_parquet_files(Path(harness.job.table.path))
    harness.feed([make_log(4, 45, evid="clickItem")])
    assert list_parquet_files(Path(harness.job.table.path)) == files_before

    harness.feed([make_log(5, 20, evid="clickItem")])
    assert harness.stored("ts") == [(epoch_ms_at(20),)]

    harness.feed([make_log(6, 2, evid="clickItem")])
    assert harness.stored() == []


def test_click_retracts_alerts_regardless_of_lateness(run):
    harness = run(CouponAlertJob, EVENTS.schema, rule=CouponRule(120, 60, 1))
    harness.feed(
        [make_log(1, 1, evid="coupon", uid="a"), make_log(2, 900_000, evid="addCart")]
    )
    assert harness.stored("ts") == [(epoch_ms_at(60),), (epoch_ms_at(120),)]

    harness.feed([make_log(3, 60, evid="clickItem", arrived_at=timestamp_at(900_000))])
    assert harness.stored("ts") == [(epoch_ms_at(60),)]


def test_late_event_merges_two_sessions(run):
    harness = run(SessionJob, EVENTS.schema)
    harness.feed(
        [
            make_log(1, -1800, uid="a"),
            make_log(2, 1800, uid="a"),
            make_log(3, 1801, uid="b"),
        ]
    )
    assert harness.stored("start_ts", "accounts") == [
        (epoch_ms_at(-1800), 1),
        (epoch_ms_at(1800), 2),
    ]

    harness.feed([make_log(4, 0), make_log(3, 1801, uid="b"), make_log(5, 3601.001)])
    sessions = harness.stored("end_ts", "events", "accounts")
    assert sessions == [(epoch_ms_at(1801), 4, 2), (epoch_ms_at(3601.001), 1, 0)]


def test_orders_and_lines_join_across_batches_and_expired_state_is_evicted(run, capsys):
    harness = run(SaleDetailJob, ORDERS.schema, LINES.schema, preview=True)
    early_lines = [
        make_message(1, "too early", -0.001, order_id="o"),
        make_message(2, "early", 0, order_id="o"),
    ]
    harness.feed([], early_lines)
    harness.feed(
        [order(1, "o", arrival=300), order(2, "bad", arrival=300, create_time="")], []
    )
    late_lines = [
        make_message(3, "late", 600, order_id="o"),
        make_message(4, "too late", 601, order_id="o"),
    ]
    harness.feed(
        [order(3, "p", arrival=9000)],
        [*late_lines, make_message(5, "q", 9000, order_id="q")],
    )
    harness.land([], [])
    query = harness.job.start(interval=None)
    query.awaitTermination()

    assert harness.stored("order_detail_id") == [("early",), ("late",)]
    assert rows(harness.job.quarantine.read(), "id") == [("bad",)]
    last_order_and_line_rows = SLOTS_PER_ORDER * harness.job.salts + 1
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts["symmetricHashJoin"] == last_order_and_line_rows
    assert "early" in capsys.readouterr().out


def test_unmatched_message_is_reported_only_after_join_timeout(run):
    harness = run(JoinTimeoutJob, ORDERS.schema, LINES.schema)
    lines = [
        make_message(1, "paired", 300, order_id="a"),
        make_message(2, "stray", 100),
    ]
    harness.feed([order(1, "a"), order(2, "b")], lines)
    assert harness.stored() == []

    harness.job.advance_to(epoch_ms_at(350))
    harness.job.catch_up()
    assert harness.stored("side", "msg_id") == [("order", 2)]

    harness.feed(
        [order(3, "c", arrival=1000)], [make_message(3, "next", 1000, order_id="c")]
    )
    assert harness.stored("side", "msg_id") == [("line", 2), ("order", 2)]


def test_lagging_user_feed_enriches_sales_with_point_in_time_profile(run):
    harness = run(EnrichedSalesJob, ORDERS.schema, LINES.schema, USERS.schema)
    harness.feed(
        [order(1, "o", arrival=10)], [make_message(1, "l", 20, order_id="o")], []
    )
    assert harness.stored("user_level") == [(None,)]

    harness.feed(
        [],
        [],
        [
            make_message(1, "u", 20, user_level="2"),
            make_message(2, "u", 21, user_level="3"),
        ],
    )
    assert harness.stored("user_level") == [("2",)]


def test_stale_update_does_not_restore_deleted_row(run):
    harness = run(MirrorJob, schemas.CHANGE_ENTRIES, compact_every=1)
    harness.feed(
        [
            make_change_entry(5, 0, "DELETE", id="a"),
            make_change_entry(3, 0, "INSERT", id="b"),
        ]
    )
    harness.feed(
        [
            make_change_entry(4, 0, "UPDATE", id="a"),
            make_change_entry(6, 0, "UPDATE", id="b", added="x"),
        ]
    )
    assert rows(harness.job.rows(), "col_names", "col_values") == [
        (["added", "id"], ["x", "b"])
    ]


def test_orders_become_overdue_as_event_time_advances_and_are_updated_by_payments(run):
    harness = run(UnpaidOrdersJob, schemas.CHANGE_ENTRIES)
    order_fields = {"order_status": "1", "expire_time": "2019-03-04 00:30:00"}
    inserts = [
        make_change_entry(1, 0, "INSERT", id="a", **order_fields),
        make_change_entry(2, 1800, "INSERT", id="b", **order_fields),
    ]
    harness.feed(inserts)
    assert harness.stored() == []

    harness.feed(
        [{"entry_id": 4, "executed_at": timestamp_at(1801), "entry_type": "HEARTBEAT"}]
    )
    assert harness.stored("order_id", "paid_at") == [("a", None), ("b", None)]

    on_time_payment = make_change_entry(3, 1800, "UPDATE", id="a", order_status="2")
    harness.feed(
        [
            on_time_payment,
            make_change_entry(5, 1900, "UPDATE", id="b", order_status="2"),
        ]
    )
    assert harness.stored("order_id", "paid_at") == [("b", timestamp_at(1900))]


def test_subscribers_track_independent_offsets_even_from_empty_topic(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    [early_subscriber], [late_subscriber] = (
        create_topic_monitors(spark, topics, ["t"], str(tmp_path), name)
        for name in "ab"
    )

    def publish(msg_id: int) -> None:
        record = ("t", msg_id, 1, timestamp_at(msg_id), json.dumps({"n": msg_id}))
        topics.publish(
            make_df(spark, f"topic string, {RECORD_SCHEMA}", [record]),
            f"delivery-{msg_id}",
        )

    early_subscriber.catch_up()
    publish(1)
    late_subscriber.catch_up()
    publish(2)
    publish(2)
    early_subscriber.catch_up()
    late_subscriber.catch_up()

    assert rows(early_subscriber.table.read(), "messages", "first_arrival") == [
        (2, timestamp_at(1))
    ]
    assert rows(late_subscriber.table.read(), "messages", "first_arrival") == [
        (1, timestamp_at(2))
    ]


def test_job_skips_backlog_only_on_first_start_and_limits_files_per_batch(run):
    harness = run(DailyActiveJob, STARTUPS.schema, from_newest=True, batch_limit=1)
    harness.land([make_log(1, 0)])
    harness.feed([make_log(2, 0, mid="old")])
    harness.land([make_log(3, 60)])
    harness.land([make_log(4, 60, mid="new")])
    query = harness.job.start(interval=None)
    query.awaitTermination()

    assert harness.stored("log_id") == [(3,), (4,)]
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]


def test_out_of_order_startup_corrects_new_device_counts_even_after_batch_load(
    spark, run
):
    harness = run(DailyActiveJob, STARTUPS.schema)
    startups_df = make_df(
        spark, STARTUPS.schema, [make_log(1, 0), make_log(2, -1, mid="regular")]
    )
    update_first_seen_dates(spark, harness.job.output, startups_df)

    def get_new_device_counts() -> list[int]:
        dashboard = Dashboard(spark, harness.job.output)
        return [
            dashboard.new_devices(f"2019-03-0{day}").first().value for day in (3, 4)
        ]

    harness.feed([make_log(3, 5, mid="regular"), make_log(4, 5, mid="fresh")])
    assert get_new_device_counts() == [1, 2]
    harness.feed([make_log(5, -5), make_log(6, -5, mid="fresh")])
    assert get_new_device_counts() == [3, 0]


def test_local_time_respects_dst_and_unknown_time_zone_is_rejected(spark, run):
    harness = run(DailyActiveJob, STARTUPS.schema, time_zone="America/New_York")
    dst_start = 6 * 86_400 + 7 * 3600
    harness.feed(
        [
            make_log(1, 0),
            make_log(2, dst_start - 1, mid="a"),
            make_log(3, dst_start, mid="b"),
        ]
    )
    expected = [
        (date(2019, 3, 3), "19"),
        (date(2019, 3, 10), "01"),
        (date(2019, 3, 10), "03"),
    ]
    assert harness.stored("log_date", "log_hour") == expected
    with pytest.raises(ValueError, match="unknown time zone"):
        DailyActiveJob(
            spark, "in", time_zone="Mars/Olympus", output="out", checkpoint="saved"
        )


def test_message_behind_watermark_is_recorded_and_repair_backfills_sale(spark, run):
    harness = run(SaleDetailJob, ORDERS.schema, LINES.schema)
    orders = [order(1, "o"), order(2, "p", -1, arrival=9000)]
    harness.feed(orders, [make_message(1, "timely", 9000, order_id="p")])
    harness.feed([], [])
    harness.feed(
        [],
        [
            make_message(2, "straggler", 10, order_id="o"),
            make_message(3, "stray", 8990),
        ],
    )
    assert harness.stored("order_detail_id") == [("timely",)]
    assert rows(harness.job.too_late.read(), "side", "id") == [("line", "straggler")]

    history_dfs = [
        feed.read(spark, str(input_dir))
        for feed, input_dir in zip((ORDERS, LINES), harness.inboxes)
    ]
    files_before = list_parquet_files(Path(harness.job.table.path))
    repairs_df = repair_sales(*history_dfs, harness.job.table)
    assert rows(repairs_df, "order_detail_id", "action") == [("straggler", "inserted")]
    assert files_before < list_parquet_files(Path(harness.job.table.path))
    assert rows(repair_sales(*history_dfs, harness.job.table)) == []

    harness.feed([], [make_message(4, "straggler", 9001, order_id="p")])
    assert harness.stored("order_detail_id", "order_id") == [
        ("straggler", "p"),
        ("timely", "p"),
    ]


def test_update_and_delete_are_buffered_until_order_insert_arrives(run):
    harness = run(OrderStatusJob, schemas.CHANGE_ENTRIES)
    harness.feed(
        [
            make_change_entry(2, 5, "UPDATE", id="a", order_status="2"),
            make_change_entry(3, 6, "DELETE", id="a"),
        ]
    )
    assert harness.stored() == []

    order_fields = {
        "user_id": "u",
        "create_time": "2019-03-04 00:00:00",
        "consignee_tel": "5550100",
    }
    harness.feed(
        [
            make_change_entry(1, 0, "INSERT", id="a", **order_fields),
            make_change_entry(4, 0, "INSERT", **order_fields),
        ]
    )
    columns = ["order_status", "updated_at", "deleted", "order_flag", "consignee_tel"]
    assert harness.stored(*columns) == [("2", timestamp_at(5), True, 1, "5550*******")]
    assert rows(harness.job.quarantine.read(), "reason") == [("missing id",)]

    harness.feed([make_change_entry(5, 9, "UPDATE", id="a")])
    assert harness.stored(*columns) == [
        (None, timestamp_at(9), False, 1, "5550*******")
    ]
