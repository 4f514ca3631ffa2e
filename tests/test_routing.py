"""Tests for routers, checked against Python's JSON parser, and for topic round trips."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import timestamp_at, make_df, epoch_ms_at, rows
from tillflow.operators.changes import route_changes
from tillflow.operators.logs import stamp_logs
from tillflow.plans.shop import Shop
from tillflow.sources.feeds import EVENTS, LINES, ORDERS, STARTUPS, USERS
from tillflow.sources.folders import StreamReadOptions
from tillflow.sources.topics import (
    BROKER_MESSAGE_SCHEMA,
    FolderTopics,
    KafkaTopics,
    StandInTopics,
    from_broker_messages,
    to_broker_messages,
)
from tillflow.streaming.alerts import CouponAlertJob
from tillflow.streaming.application import Application
from tillflow.streaming.routers import ChangeRouter, LogRouter


def parse_json_object(body: str | None) -> dict | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_retried_batch_is_archived_published_and_quarantined_once(
    spark, rough_shop, tmp_path
):
    topics = FolderTopics(str(tmp_path / "topics"))
    locations = {"output": str(tmp_path), "checkpoint": str(tmp_path / "checkpoint")}
    router = LogRouter(spark, "unused", topics, **locations)
    for _ in range(2):
        router.run_batch(stamp_logs(Shop(spark, rough_shop.folder).requests()), 0)

    requests = rough_shop.rows("SELECT request_id, log_string FROM app_logs")
    valid_ids = [
        request_id
        for request_id, body in requests
        if parse_json_object(body) is not None
    ]
    files = Path(router.archive).glob("log_date=*/batch_id=0/part-*")
    archived = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert sorted(record["request_id"] for record in archived) == valid_ids
    assert rows(topics.read(spark, "startup", "event"), "msg_id") == [
        (n,) for n in valid_ids
    ]
    malformed_requests = [
        request for request in requests if request[0] not in valid_ids
    ]
    assert (
        rows(router.quarantine.read(), "request_id", "log_string") == malformed_requests
    )


def test_routers_for_different_shards_can_share_topics(spark, rough_shop, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    records_df = route_changes(Shop(spark, rough_shop.folder).change_entries())
    for shard_dir in (tmp_path / "a", tmp_path / "b"):
        locations = {
            "output": str(shard_dir),
            "checkpoint": str(shard_dir / "checkpoint"),
        }
        ChangeRouter(spark, "unused", topics, **locations).run_batch(records_df, 0)
    assert (
        topics.read(spark, "order", "order_detail", "user").count()
        == 2 * records_df.count()
    )


@pytest.mark.parametrize(
    ("feed", "read"),
    [
        (STARTUPS, Shop.startups),
        (EVENTS, Shop.events),
        (ORDERS, Shop.order_messages),
        (LINES, Shop.line_messages),
        (USERS, Shop.user_messages),
    ],
)
def test_rows_round_trip_through_kafka_messages(spark, rough_shop, feed, read):
    source_df = read(Shop(spark, rough_shop.folder))
    broker_metadata = {
        "partition": lit(0),
        "offset": lit(0),
        "timestamp": lit(timestamp_at(0)),
    }
    messages_df = to_broker_messages(feed.encode(source_df), "delivery").withColumns(
        broker_metadata
    )
    assert rows(
        feed.decode(from_broker_messages(messages_df)), *source_df.columns
    ) == rows(source_df)


def test_external_messages_are_ordered_by_timestamp_partition_and_offset(spark):
    positions = [
        (0, 0, 900),
        (86_400, 1, 5),
        (86_400, 1, 2**31),
        (86_400, 2, 0),
        (86_401, 0, 901),
    ]
    messages = [
        (
            None,
            json.dumps({"id": str(n), "mid": str(n)}).encode(),
            partition,
            offset,
            timestamp_at(second),
        )
        for n, (second, partition, offset) in enumerate(positions)
    ]
    records_df = from_broker_messages(make_df(spark, BROKER_MESSAGE_SCHEMA, messages))
    assert [
        row[2] for row in rows(USERS.decode(records_df), "msg_id", "row_no", "id")
    ] == [*"01234"]
    assert len(set(rows(EVENTS.decode(records_df), "log_id"))) == len(positions)


def test_redelivery_is_deduplicated_but_duplicates_within_delivery_are_kept(
    spark, tmp_path
):
    topics = StandInTopics(str(tmp_path / "broker"), {"event": "app.events"})
    coupon_events = [
        {
            "log_id": n,
            "mid": "m",
            "uid": str(n),
            "evid": "coupon",
            "ts": epoch_ms_at(1),
            "arrived_at": timestamp_at(1),
        }
        for n in (1, 2, 3, 3)
    ]
    alert_job = Application(spark, str(tmp_path), state_partitions=2).add(
        CouponAlertJob, topics
    )
    for _ in range(2):
        topics.publish(
            EVENTS.encode(make_df(spark, EVENTS.schema, coupon_events)), "router-0"
        )
        alert_job.catch_up()

    assert len(list((tmp_path / "broker" / "app.events").iterdir())) == 2
    assert rows(alert_job.table.read(), "events") == [(["coupon"] * 4,)]


def test_kafka_source_options_include_starting_offsets_rate_limit_and_user_options():
    topics = KafkaTopics("broker:9092", options={"kafka.security.protocol": "SSL"})
    assert (
        topics.source_options("t", StreamReadOptions(skip=True))["startingOffsets"]
        == "latest"
    )
    assert topics.source_options("t", StreamReadOptions(limit=500)) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "t",
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
