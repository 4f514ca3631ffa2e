"""Checksums for validating formatted conversations against their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import slice_batches
from tillflow.llm.chat_layouts import get_chat_key_columns
from tillflow.llm.chat_template import parse_chats

_CHECKSUM_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1000


def _checksum_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                "{role}\n{text}\n".format(**turn) for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += len(part["formatted"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in slice_batches(batches, "formatted")
        for part in batch.to_pylist()
    )
    checksums = (
        _checksum_conversation(*chat)
        for chat in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(checksums, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), _CHECKSUM_SCHEMA)


def compute_chat_checksums(formatted_chats: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and compute checksums and counts per `conv_id`.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` hashes the `loss_chars` characters selected by the loss mask. Hashing is
    sequential, so a conversation's parts are processed in order, nulls last. Rows with null
    `formatted` text are dropped.
    """
    sort_keys = [
        asc_nulls_last(name)
        for name in (*get_chat_key_columns(formatted_chats), "formatted")
    ]
    parts = (
        formatted_chats.dropna(subset="formatted")
        .repartition("conv_id")
        .sortWithinPartitions(sort_keys)
    )
    return parse_chats(parts).mapInArrow(
        _checksum_batches, from_arrow_schema(_CHECKSUM_SCHEMA)
    )
