"""Archive of timestamped logs, stored as JSON Lines and partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, from_json, inline, lit

from tillflow.sources.folders import Folder
from tillflow.sources.schemas import build_string_schema

LOG_FIELDS = (
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "ch",
    "vs",
    "evid",
    "pgid",
    "npgid",
    "itemid",
)

_RECORD_SCHEMA = f"request_id bigint, log struct<type string, {build_string_schema(LOG_FIELDS)}, ts bigint>"
_FILE_SCHEMA = "value string, log_date date, batch_id bigint"


def archive_logs(logs: DataFrame, path: str, batch_id: int) -> None:
    """Write logs partitioned by `log_date` and `batch_id`; a replay overwrites its partitions."""
    json_line = concat(
        lit('{"request_id":'),
        col("request_id").cast("string"),
        lit(',"log":'),
        col("payload"),
        lit("}"),
    )
    (
        logs.select(
            json_line.alias("value"), "log_date", lit(batch_id).alias("batch_id")
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date", "batch_id")
        .text(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived logs with `LOG_FIELDS` as strings. A `log_date` filter prunes partitions."""
    if any(name.startswith("log_date=") for name in Folder(spark, path).names()):
        lines = spark.read.schema(_FILE_SCHEMA).text(path)
    else:
        lines = spark.createDataFrame([], _FILE_SCHEMA)
    logs = lines.select(inline(array(from_json("value", _RECORD_SCHEMA))), "log_date")
    return logs.select("request_id", "log.*", "log_date").withColumnRenamed(
        "type", "log_type"
    )
