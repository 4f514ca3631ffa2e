"""Top-N selection and deduplication by key.

Filtering on `row_number` lets Spark apply the per-group limit within each input partition before
the shuffle. Even a key with a third of all rows therefore shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_key(
    df: DataFrame, keys: Sequence[str], limit: int, *order: Column | str
) -> DataFrame:
    """Return the first `limit` rows per key in the given order, with a 1-based rank in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key in the given order."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def get_latest_messages(messages: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest write per database row, handling duplicate and out-of-order messages."""
    return first_per_key(messages, [key], desc("msg_id"), desc("row_no"))
