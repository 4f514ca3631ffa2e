"""JSON message topics backed by a message broker or a shared directory.

A record consists of the payload (`value`), its arrival time, and the producer's position:
`msg_id`, plus `row_no` when one position produced multiple messages. Consumers order messages by
that position, so their results are independent of partitioning and delivery order.
"""

from __future__ import annotations

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    unix_millis,
)

from tillflow.sources.folders import Folder, StreamReadOptions, read_parquet_stream

RECORD_SCHEMA = "msg_id bigint, row_no int, arrived_at timestamp, value string"
BROKER_MESSAGE_SCHEMA = """
    key binary, value binary, partition int, offset bigint, timestamp timestamp,
    headers array<struct<key: string, value: binary>>
"""

# Message header that stores the producer position, arrival time and delivery ID.
_HEADER_KEY = "tillflow"
_ENVELOPE_SCHEMA = (
    "msg_id bigint, row_no int, micros bigint, delivery string, copy bigint"
)

# ID layout for external producers' messages: 12 partition bits and 40 offset bits (high and low).
_PARTITION_BITS = 12
_HIGH_OFFSET_BITS = 9
_LOW_OFFSET_BITS = 31


class Topics(Protocol):
    """Interface for publishing to and streaming from named topics."""

    def publish(self, records: DataFrame, delivery_id: str) -> None:
        """Send each record to the topic in its `topic` column; `delivery_id` identifies the batch."""

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        read_options: StreamReadOptions = StreamReadOptions(),
    ) -> DataFrame:
        """Stream a topic's records, with a `serial` column shared only by duplicates."""


def _publish_atomically(df: DataFrame, root: str, delivery_id: str) -> None:
    """Publish `<root>/<topic>/<delivery_id>` with an atomic rename, unless it already exists.

    File modification times are set in partition order, so streams read the files in that order.
    """
    spark = df.sparkSession
    with (Folder(spark, root) / "_staging").staging() as staging_dir:
        df.write.mode("append").partitionBy("topic").parquet(staging_dir.path)
        for dir_name in staging_dir.names():
            topic_dir = Folder(spark, root) / dir_name.removeprefix("topic=")
            if (
                dir_name.startswith("topic=")
                and not (topic_dir.create() / delivery_id).exists()
            ):
                for mtime_ms, file_name in enumerate(
                    (staging_dir / dir_name).names(), time.time_ns() // 1_000_000
                ):
                    (staging_dir / dir_name / file_name).set_modified(mtime_ms)
                (staging_dir / dir_name).move_to(topic_dir / delivery_id)


def _ensure_topic_folder(spark: SparkSession, root: str, topic: str) -> str:
    return (Folder(spark, root) / topic).create().path


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files under `<root>/<topic>/<delivery_id>/`."""

    root: str

    def publish(self, records: DataFrame, delivery_id: str) -> None:
        """Publish the records exactly once per delivery ID."""
        output_df = records.select("topic", "msg_id", "row_no", "arrived_at", "value")
        _publish_atomically(output_df, self.root, delivery_id)

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        read_options: StreamReadOptions = StreamReadOptions(),
    ) -> DataFrame:
        """Stream records from a topic's directory, which may still be empty."""
        records = read_parquet_stream(
            spark,
            _ensure_topic_folder(spark, self.root, topic),
            RECORD_SCHEMA,
            read_options,
        )
        return records.withColumn("serial", col("msg_id"))

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Batch-read all records from the given topics, adding a `topic` column."""
        reader = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
        topic_dfs = [
            reader.parquet(_ensure_topic_folder(spark, self.root, topic)).withColumn(
                "topic", lit(topic)
            )
            for topic in topics
        ]
        return reduce(DataFrame.union, topic_dfs)


@dataclass(frozen=True)
class BrokerTopics(ABC):
    """Partitioned topics of unkeyed messages on a broker at `address`, delivered at least once.

    `names` maps the library's topic names to the broker's where they differ, and `options`
    configure the connection.
    """

    address: str
    names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, delivery_id: str) -> None:
        """Publish the records. Retrying a delivery resends them with the same headers."""
        mapped_records = (
            records.replace(dict(self.names), subset="topic") if self.names else records
        )
        self._send(to_broker_messages(mapped_records, delivery_id))

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        read_options: StreamReadOptions = StreamReadOptions(),
    ) -> DataFrame:
        """Subscribe to a topic, dropping redeliveries if `read_options.once` is set."""
        records = from_broker_messages(
            self._receive(spark, self.names.get(topic, topic), read_options)
        )
        return (
            records.dropDuplicates(["sent_as"]) if read_options.once else records
        ).drop("sent_as")

    @abstractmethod
    def _send(self, messages: DataFrame) -> None:
        """Write messages with `topic`, `value` and `headers` columns to the broker."""

    @abstractmethod
    def _receive(
        self, spark: SparkSession, topic: str, read_options: StreamReadOptions
    ) -> DataFrame:
        """Return a stream of messages matching `BROKER_MESSAGE_SCHEMA`."""


class KafkaTopics(BrokerTopics):
    """Topics on the Kafka servers at `address`. Requires Spark's Kafka connector on the classpath."""

    def source_options(
        self, topic: str, read_options: StreamReadOptions
    ) -> dict[str, str]:
        """Return the Kafka source options. Checkpointed offsets override `startingOffsets`."""
        return {
            "kafka.bootstrap.servers": self.address,
            "subscribe": topic,
            "includeHeaders": "true",
            "startingOffsets": "latest" if read_options.skip else "earliest",
            **(
                {"maxOffsetsPerTrigger": str(read_options.limit)}
                if read_options.limit
                else {}
            ),
            **self.options,
        }

    def _send(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.address, **self.options}
        messages.write.format("kafka").options(**options).save()

    def _receive(
        self, spark: SparkSession, topic: str, read_options: StreamReadOptions
    ) -> DataFrame:
        options = self.source_options(topic, read_options)
        return spark.readStream.format("kafka").options(**options).load()


class StandInTopics(BrokerTopics):
    """File-backed fake broker in the directory `address`, for running without a real broker.

    Messages are hash-partitioned; the `partitions` option sets the partition count (default 3).
    Offsets and timestamps are omitted because consumers need them only for external producers.
    """

    def _send(self, messages: DataFrame) -> None:
        partition = pmod(F.hash("value"), lit(int(self.options.get("partitions", 3))))
        partitioned_df = messages.withColumn("partition", partition).hint(
            "rebalance", "partition"
        )
        _publish_atomically(
            partitioned_df.sortWithinPartitions("topic", "partition"),
            self.address,
            uuid.uuid4().hex,
        )

    def _receive(
        self, spark: SparkSession, topic: str, read_options: StreamReadOptions
    ) -> DataFrame:
        topic_path = _ensure_topic_folder(spark, self.address, topic)
        return read_parquet_stream(
            spark, topic_path, BROKER_MESSAGE_SCHEMA, read_options
        )


def to_broker_messages(records: DataFrame, delivery_id: str) -> DataFrame:
    """Serialize records as broker messages.

    Duplicates within a delivery are numbered to distinguish them from redelivered messages.
    """
    record_counts = records.groupBy(
        "topic", "msg_id", "row_no", "arrived_at", "value"
    ).count()
    arrival_micros = unix_micros("arrived_at").alias("micros")
    delivery_col = lit(delivery_id).alias("delivery")
    envelope = to_json(
        struct("msg_id", "row_no", arrival_micros, delivery_col, "copy")
    ).cast("binary")
    headers = array(struct(lit(_HEADER_KEY).alias("key"), envelope.alias("value")))
    numbered_records = record_counts.withColumn(
        "copy", explode(sequence(lit(1), "count"))
    )
    return numbered_records.sortWithinPartitions("arrived_at").select(
        "topic", col("value").cast("binary"), headers.alias("headers")
    )


def from_broker_messages(messages: DataFrame) -> DataFrame:
    """Parse broker messages into records, adding `serial` and the deduplication key `sent_as`.

    Redeliveries share the same `sent_as`. Messages from external producers are ordered by
    timestamp, then partition and offset, because offsets are not comparable across partitions.
    """

    def pack_bits(high: Column, low: Column, low_bits: int) -> Column:
        return shiftleft(high, low_bits) + low

    envelope_header = get(
        F.filter("headers", lambda header: header["key"] == _HEADER_KEY), 0
    )["value"]
    offset = col("offset")
    partition = col("partition")
    position_prefix = pack_bits(unix_millis("timestamp"), partition, _PARTITION_BITS)
    position = pack_bits(
        position_prefix, shiftright(offset, _LOW_OFFSET_BITS), _HIGH_OFFSET_BITS
    )
    serial = coalesce("msg_id", pack_bits(offset, partition, _PARTITION_BITS)).alias(
        "serial"
    )
    # Filters cannot be pushed below a generator, so each header is parsed only once.
    envelope = from_json(
        coalesce(envelope_header.cast("string"), lit("{}")), _ENVELOPE_SCHEMA
    )
    return messages.select("*", inline(array(envelope))).select(
        coalesce("msg_id", position).alias("msg_id"),
        coalesce("row_no", (offset % (1 << _LOW_OFFSET_BITS)).cast("int")).alias(
            "row_no"
        ),
        coalesce(timestamp_micros("micros"), "timestamp").alias("arrived_at"),
        col("value").cast("string").alias("value"),
        serial,
        struct("delivery", serial, "row_no", "copy").alias("sent_as"),
    )
