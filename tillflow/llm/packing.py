"""Pack documents into training sequences with a target mixture of sources.

Each source is a queue of its documents in pseudo-random order. A distributed prefix sum computes
each document's token offset in its queue, and `mixture.MixtureSchedule` maps offsets to sequences.
The result matches a sequential deficit round-robin over the whole corpus regardless of
partitioning, and a source of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    rpad,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from tillflow.llm import documents
from tillflow.llm.arrays import RaggedArray, lengths_to_bounds, slice_batches
from tillflow.llm.cluster import map_slices, store
from tillflow.llm.mixture import MixtureSchedule
from tillflow.llm.tokenizer import Encoder
from tillflow.relational.ordered import with_running_aggregate

# Default minimum share of a sequence per source, to avoid over-fragmenting its documents.
MIN_QUEUE_SHARE = 1 / 128

# Minimum number of prefix-sum chunks per queue, and approximate maximum tokens per chunk.
_QUEUE_CHUNKS, _CHUNK_TOKENS = 512, 4_000_000
_POSITION_BITS = 62

_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


def _tokenize_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = broadcast_encoder.value.encode(batch["text"])
        metadata = {"doc_id": batch["doc_id"], "source": batch["source"]}
        return {**metadata, "doc_tokens": ids.lengths, "ids": ids.to_binary()}

    texts = docs.select(
        documents.doc_id(), col("source").cast("string"), documents.text()
    )
    return map_slices(
        texts,
        encode_batch,
        "doc_id bigint, source string, doc_tokens bigint, ids binary",
    )


def _compute_queue_sizes(
    tokenized: DataFrame, weights: Mapping[str | None, float] | None, own_queues: int
) -> dict[str | None, int]:
    """Return token counts per queue: the shared queue under None, then each dedicated queue."""
    size = F.sum("doc_tokens").alias("size")
    sizes = tokenized.filter("source IS NOT NULL").groupBy("source").agg(size)
    if weights is None:
        sizes = sizes.orderBy(desc("size"), "source").limit(own_queues)
    else:
        sizes = sizes.filter(col("source").isin(list(weights)))
    dedicated = dict(sorted(sizes.collect()))
    return {
        None: (tokenized.agg(size).first()[0] or 0) - sum(dedicated.values()),
        **dedicated,
    }


def _split_into_pieces(
    queued: DataFrame, schedule: MixtureSchedule, dtype: np.dtype
) -> DataFrame:
    def split_queue(docs: pa.RecordBatch, queue: int) -> pa.RecordBatch:
        ids = RaggedArray.from_binary(docs["ids"], dtype)
        pieces = schedule.cut(
            queue, docs["queue_end"].to_numpy() - ids.lengths, ids.lengths
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(pieces.stretch),
                "source": docs["source"].take(pieces.stretch),
                "start": pieces.start,
                "length": pieces.length,
                "doc_tokens": ids.lengths[pieces.stretch],
                "sequence_id": pieces.window,
                "offset": pieces.offset,
                "ids": RaggedArray(
                    ids.values.astype("<u4"), lengths_to_bounds(pieces.length)
                ).to_binary(),
            }
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            queues = batch["queue"].to_numpy()
            for queue in np.unique(queues):
                yield split_queue(batch.filter(queues == queue), queue)

    return queued.select("doc_id", "source", "queue", "queue_end", "ids").mapInArrow(
        split_batches, _PIECE_SCHEMA
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    *,
    own_queues: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Split documents with a `source` column into pieces that fill sequences of `window` tokens.

    Returns one row per piece: `doc_id`, `source`, `start` in the document, `length`, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, and `ids` as little-endian unsigned 32-bit integers.
    Every token belongs to exactly one piece, and only the last sequence can be short.

    `weights` are the positive target proportions by source. They hold in every sequence until a
    source is exhausted, after which its share is redistributed. Unlisted sources, including null,
    share one queue with the weight under None, defaulting to the smallest weight. Without
    `weights`, the `own_queues` largest sources get dedicated queues, and each queue is weighted by
    its share of the corpus.

    Null or empty text encodes to just the end token. Duplicate rows and rows with a null id are
    all packed.
    """
    tokenized = store(_tokenize_documents(docs, encoder))
    sizes = _compute_queue_sizes(tokenized, weights, own_queues)
    total_tokens = sum(sizes.values())
    if weights is None:
        queue_weights = [
            max(size, total_tokens * MIN_QUEUE_SHARE, 1) for size in sizes.values()
        ]
    else:
        queue_weights = [
            weights.get(source, min(weights.values(), default=1)) for source in sizes
        ]

    dedicated_sources = lit(list(sizes)[1:]).cast("array<string>")
    assigned = tokenized.withColumns(
        {
            "queue": coalesce(array_position(dedicated_sources, col("source")), lit(0)),
            "place": shiftrightunsigned(
                xxhash64(lit(seed), "doc_id", "doc_tokens"), 64 - _POSITION_BITS
            ),
        }
    )
    queued = with_running_aggregate(
        assigned,
        F.sum,
        col("doc_tokens"),
        "queue_end",
        keys=["queue"],
        order=["place", "doc_id", "source", "ids"],
        chunk=(1 << _POSITION_BITS)
        // max(_QUEUE_CHUNKS, total_tokens // _CHUNK_TOKENS),
    )
    return _split_into_pieces(
        queued,
        MixtureSchedule(list(sizes.values()), queue_weights, window),
        encoder.dtype,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `piece_offsets` (for attention masks) and `ids`.
    A short sequence is padded to `window`, unless its length is a power of two.
    """
    sorted_offsets = sort_array(collect_list("offset"))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_offsets.alias("piece_offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded_ids = rpad(
        "ids", (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.withColumn("ids", padded_ids)
