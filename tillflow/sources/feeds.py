"""The five input feeds, with one interface for JSON topics and Parquet landing directories."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, to_json

from tillflow.sources import schemas
from tillflow.sources.folders import StreamReadOptions, read_parquet_stream
from tillflow.sources.schemas import build_string_schema
from tillflow.sources.topics import Topics

Source = str | Topics


@dataclass(frozen=True)
class Feed(ABC):
    """A feed defined by its topic and string message fields. Unknown fields are ignored."""

    topic: str
    fields: tuple[str, ...]

    @property
    @abstractmethod
    def schema(self) -> str:
        """The DDL schema of the feed's landed Parquet files."""

    @abstractmethod
    def decode(self, records: DataFrame) -> DataFrame:
        """Parse topic records into rows. JSON numbers in string fields are read as strings."""

    @abstractmethod
    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize rows as topic records so that historical data can be republished."""

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the landed Parquet files as a batch DataFrame."""
        return self._landed(spark.read.schema(self.schema).parquet(path))

    def stream(
        self,
        spark: SparkSession,
        source: Source,
        options: StreamReadOptions = StreamReadOptions(),
    ) -> DataFrame:
        """Read the feed as a stream from its topic or from a Parquet landing directory."""
        if isinstance(source, str):
            return self._landed(
                read_parquet_stream(spark, source, self.schema, options)
            )
        return self.decode(source.stream(spark, self.topic, options))

    def _landed(self, df: DataFrame) -> DataFrame:
        return df

    def _pack(self, df: DataFrame, *fields: str) -> DataFrame:
        value = to_json(struct(*fields)).alias("value")
        topic = lit(self.topic).alias("topic")
        return df.select(topic, "msg_id", "row_no", "arrived_at", value)


class LogFeed(Feed):
    """An app log feed. Rows sharing a `log_id` are duplicates; `ts` is the collector timestamp."""

    @property
    def schema(self) -> str:
        """The DDL schema of landed logs."""
        fields_ddl = build_string_schema(self.fields)
        return f"log_id bigint, log_type string, {fields_ddl}, ts bigint, arrived_at timestamp"

    def decode(self, records: DataFrame) -> DataFrame:
        """Parse timestamped logs, using the ID of the originating request as `log_id`."""
        if "serial" in records.columns:
            records = records.withColumn("msg_id", col("serial"))
        logs = _parse_records(
            records, f"type string, {build_string_schema(self.fields)}, ts bigint"
        )
        renamed = logs.withColumnsRenamed({"msg_id": "log_id", "type": "log_type"})
        return renamed.select("log_id", "log_type", *self.fields, "ts", "arrived_at")

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize logs as timestamped JSON messages."""
        renamed = df.withColumnsRenamed({"log_id": "msg_id", "log_type": "type"})
        return self._pack(
            renamed.withColumn("row_no", lit(1)), "type", *self.fields, "ts"
        )


class DatabaseFeed(Feed):
    """A feed of database rows. A higher (msg_id, row_no) indicates a later message."""

    @property
    def schema(self) -> str:
        """The DDL schema of landed messages."""
        return (
            f"msg_id bigint, {build_string_schema(self.fields)}, arrived_at timestamp"
        )

    def decode(self, records: DataFrame) -> DataFrame:
        """Parse row messages, leaving every source column as a string."""
        return _parse_records(records, build_string_schema(self.fields))

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize each row's source columns as a JSON message."""
        return self._pack(df, *self.fields)

    def _landed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("row_no", lit(1))


def _parse_records(records: DataFrame, schema: str) -> DataFrame:
    # Filters cannot be pushed below a generator, so each message is parsed only once.
    message = inline(array(from_json("value", schema)))
    return records.select("msg_id", "row_no", "arrived_at", message)


STARTUPS = LogFeed("startup", schemas.STARTUP_FIELDS)
EVENTS = LogFeed("event", schemas.EVENT_FIELDS)
ORDERS = DatabaseFeed("order", schemas.ORDER_COLUMNS)
LINES = DatabaseFeed("order_detail", schemas.ORDER_LINE_COLUMNS)
USERS = DatabaseFeed("user", schemas.USER_COLUMNS)
