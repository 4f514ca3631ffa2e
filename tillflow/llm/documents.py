"""Column expressions and helpers shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

ROW_KEY_FIELD = "row_key struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return `doc_id` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return `text`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key() -> Column:
    """Build a composite join key that distinguishes documents with null or duplicate IDs."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("row_key")


def held_out(num_folds: int) -> Column:
    """Flag rows where `doc_id` is null or the CRC-32 of its string is divisible by `num_folds`."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def nest_with_row_key(docs: DataFrame) -> DataFrame:
    """Add `row_key` and nest the input columns in a `document` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("document"))
