"""Current user profiles, point-in-time lookups and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from tillflow.functions.values import read_date
from tillflow.relational.ordered import (
    NUMBER_CHUNK,
    TIME_CHUNK_MS,
    as_of_join,
    with_running_aggregate,
    with_previous,
)
from tillflow.relational.ranking import get_latest_messages

PROFILE_FIELDS = ("login_name", "user_level", "birthday", "gender")


def parse_users(messages: DataFrame) -> DataFrame:
    """Drop messages with a null id, rename `id` to `user_id` and parse `birthday` as a date."""
    users = messages.filter(col("id").isNotNull()).withColumnRenamed("id", "user_id")
    return users.withColumn("birthday", read_date("birthday"))


def get_latest_users(messages: DataFrame) -> DataFrame:
    """Return the latest message for each user; every message is a full profile snapshot."""
    return get_latest_messages(parse_users(messages), "user_id")


def with_profile_as_of(
    df: DataFrame, profiles: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add a `profile` struct from the user's latest parsed message received by `timestamp_col`."""
    return as_of_join(
        df,
        profiles,
        "profile",
        keys=["user_id"],
        at=unix_micros(timestamp_col),
        since=unix_micros("arrived_at"),
        tie_break=["msg_id", "row_no"],
        columns=["user_level", "birthday", "gender"],
        chunk=TIME_CHUNK_MS * 1000,
    )


def detect_profile_changes(messages: DataFrame) -> DataFrame:
    """Keep each user's first message and any whose raw profile differs from the previous one."""
    with_previous_profile = with_previous(
        messages.withColumn("profile", struct(*PROFILE_FIELDS)),
        ["profile"],
        keys=["id"],
        order=["msg_id", "row_no"],
        chunk=NUMBER_CHUNK,
    )
    changed = with_previous_profile.filter(
        ~col("profile").eqNullSafe(col("previous.profile"))
    )
    return changed.select(messages.columns)


def build_profile_versions(changes: DataFrame) -> DataFrame:
    """Assign version numbers and validity intervals to the output of `detect_profile_changes`."""
    numbered = with_running_aggregate(
        changes,
        F.sum,
        lit(1),
        "version_no",
        keys=["id"],
        order=["msg_id", "row_no"],
        chunk=NUMBER_CHUNK,
    )
    versions = numbered.select(
        col("id").alias("user_id"),
        col("version_no").cast("int"),
        *PROFILE_FIELDS,
        col("arrived_at").alias("valid_from"),
    )
    end_times = versions.select(
        "user_id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    history = versions.join(end_times, ["user_id", "version_no"], "left")
    return history.withColumn("is_current", col("valid_to").isNull())
