"""Test that the data read by a small micro-batch does not grow with table history."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.feeds import (
    StreamJobHarness,
    make_change_entry,
    make_log,
    make_message,
    order,
)
from tests.support import timestamp_at, make_df, epoch_ms_at, get_physical_plan, rows
from tillflow.session import changed_settings
from tillflow.sources import schemas
from tillflow.sources.feeds import EVENTS, LINES, ORDERS, STARTUPS, USERS
from tillflow.sources.tables import Table
from tillflow.streaming.alerts import CouponAlertJob
from tillflow.streaming.database import UnpaidOrdersJob
from tillflow.streaming.devices import DailyActiveJob
from tillflow.streaming.events import EventTableJob
from tillflow.streaming.orders import HourlyRevenueJob, OrderJob
from tillflow.streaming.sales import EnrichedSalesJob, SaleDetailJob

DAY_SECONDS = 86_400


def launch(n: int, second: int) -> dict:
    return make_log(n, second, mid=f"m{n % 3}")


def coupon(n: int, second: int) -> dict:
    return make_log(n, second, evid="coupon", uid=f"u{n % 3}")


def placed(n: int, second: int) -> dict:
    return order(n, f"o{n}", second, arrival=second, user_id=f"u{n % 3}")


def line(n: int, second: int) -> dict:
    return make_message(n, f"l{n}", second, order_id=f"o{n}")


def profile(n: int, second: int) -> dict:
    return make_message(n, f"u{n}", second)


def unpaid(n: int, second: int) -> dict:
    deadline = f"{timestamp_at(second + 1800):%F %T}"
    return make_change_entry(
        n, second, "INSERT", id=f"o{n}", order_status="1", expire_time=deadline
    )


JOBS: dict[type, dict[str, Callable[[int, int], dict]]] = {
    EnrichedSalesJob: {
        ORDERS.schema: placed,
        LINES.schema: line,
        USERS.schema: profile,
    },
    SaleDetailJob: {ORDERS.schema: placed, LINES.schema: line},
    CouponAlertJob: {EVENTS.schema: coupon},
    OrderJob: {ORDERS.schema: placed},
    HourlyRevenueJob: {ORDERS.schema: placed},
    UnpaidOrdersJob: {schemas.CHANGE_ENTRIES: unpaid},
    DailyActiveJob: {STARTUPS.schema: launch},
    EventTableJob: {EVENTS.schema: coupon},
}


@pytest.fixture(scope="module")
def rows_per_file_read(
    spark, tmp_path_factory
) -> Iterator[dict[tuple[type, int], Future]]:
    """Map (job, days of history) to a future of row counts for the files the next batch lists."""
    original_load, listed_files = Table._load, []

    def load_spy(table: Table, partitions: set[str]):
        df = original_load(table, partitions)
        listed_files.extend(urlparse(uri).path for uri in df.inputFiles())
        return df

    def measure_reads(job_type: type, days: int, root) -> list[int]:
        harness = StreamJobHarness(spark, root, job_type, *JOBS[job_type])
        factories = JOBS[job_type].values()
        history = [(n, -DAY_SECONDS * (1 + n // 5)) for n in range(5 * days)]
        harness.feed(*[[make_row(*args) for args in history] for make_row in factories])
        start_index = len(listed_files)
        harness.feed(
            *[[make_row(n, 0) for n in range(1000, 1005)] for make_row in factories]
        )
        job_files = {
            path for path in listed_files[start_index:] if path.startswith(f"{root}/")
        }
        assert len(harness.stored()) >= days
        return sorted(pq.read_metadata(path).num_rows for path in job_files)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(Table, "_load", load_spy)
        yield {
            (job, days): pool.submit(
                measure_reads, job, days, tmp_path_factory.mktemp("history")
            )
            for job in JOBS
            for days in (1, 20)
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.name)
def test_files_and_rows_read_do_not_grow_with_history(rows_per_file_read, job):
    assert rows_per_file_read[job, 20].result() == rows_per_file_read[job, 1].result()


def test_late_event_lookup_reads_only_affected_minutes(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, CouponAlertJob, EVENTS.schema)
    hourly_events = [
        make_log(10 + hour, -3600 * hour, evid="addCart") for hour in range(40)
    ]
    harness.feed([coupon(1, -40 * 3600), coupon(2, -40 * 3600), *hourly_events])
    # Corrupt the intervening date partition so that any attempt to read it fails.
    for path in (tmp_path / "out" / "alert_events" / "log_date=2019-03-03").glob(
        "*.parquet"
    ):
        path.write_bytes(b"not Parquet")
    harness.feed([coupon(3, -40 * 3600), *[coupon(n, 600) for n in (4, 5, 6)]])
    assert harness.stored("ts") == [(epoch_ms_at(30 - 40 * 3600),), (epoch_ms_at(630),)]

    lookup_keys = [
        (timestamp_at(second).date(), epoch_ms_at(second))
        for second in (-40 * 3600, 600)
    ]
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        events_df = harness.job.events.lookup(
            make_df(spark, "log_date date, minute bigint", lookup_keys)
        )
        assert "In(minute, [" in get_physical_plan(events_df)
    assert len(rows(events_df)) == 6
