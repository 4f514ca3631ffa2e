"""Exact corpus counts for the n-gram ending at each token, using one exchange per n-gram order.

Documents are stored as dictionary-encoded blocks. Each block pre-aggregates its n-grams and
partitions the distinct ones into buckets by 64-bit hash. Each bucket sums the counts and responds
in request order, so responses need neither positions nor keys. A block sends each n-gram once,
regardless of its frequency. No n-gram is pruned, and no count table is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from tillflow.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    from_varints,
    find_run_bounds,
    slice_batches,
    to_varints,
)
from tillflow.llm.cluster import ship_library, store, estimate_task_count
from tillflow.llm.words import extend_hashes, tokenize_lowercase
from tillflow.sources.folders import Folder

# Approximate maximum number of n-grams aggregated per bucket.
BUCKET_TOKENS = 1_000_000

# Sentinel hashes for the end-of-text token and start-of-text padding.
_END, _BEFORE_START = np.uint64(1), np.uint64(2)

_BLOCK_SCHEMA = (
    "tuning boolean, doc_ids array<bigint>, training array<boolean>, lengths binary,"
    " vocabulary binary, codes binary, n_tokens bigint, train_docs bigint, train_tokens bigint"
)
_COUNT_REQUEST_SCHEMA = (
    "bucket bigint, block bigint, tuning boolean, ngrams binary, counts binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "bucket bigint, block bigint, deleted boolean, counts binary, distinct bigint"
)


class DocumentBlock(NamedTuple):
    """A block of documents with their ids, training flags and dictionary-encoded tokens."""

    doc_ids: pa.Array
    training: np.ndarray
    vocabulary: np.ndarray
    codes: RaggedArray

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table) -> DocumentBlock:
        """Deserialize a block from a stored row."""
        return cls(
            row["doc_ids"][0].values,
            row["training"][0].values.to_numpy(zero_copy_only=False),
            RaggedArray.from_binary(row["vocabulary"], np.uint64).values,
            RaggedArray(
                from_varints(row["codes"]),
                lengths_to_bounds(from_varints(row["lengths"])),
            ),
        )

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.codes.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            unique_hashes, inverse = np.unique(self.vocabulary, return_inverse=True)
            return unique_hashes, inverse[self.codes.values]
        hashes = word_hashes = self.vocabulary[self.codes.values]
        for _ in range(order - 1):
            hashes = extend_hashes(self.preceding(hashes, _BEFORE_START), word_hashes)
        return np.unique(hashes, return_inverse=True)


def _as_single_row(values: np.ndarray) -> RaggedArray:
    return RaggedArray(values, lengths_to_bounds([len(values)]))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for is_tuning in batch["tuning"].unique():
            docs = batch.filter(pc.equal(batch["tuning"], is_tuning))
            tokens = tokenize_lowercase(docs["text"])
            codes = tokens.codes.ended_with(len(tokens.spellings))
            is_training = docs["training"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "tuning": [is_tuning],
                    "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                    "training": [is_training],
                    "lengths": to_varints(_as_single_row(codes.lengths)),
                    "vocabulary": _as_single_row(
                        np.append(tokens.spelling_hashes(), _END)
                    ).to_binary(),
                    "codes": to_varints(_as_single_row(codes.values)),
                    "n_tokens": [len(codes.values)],
                    "train_docs": [is_training.sum()],
                    "train_tokens": [codes.lengths[is_training].sum()],
                }
            )


def _build_count_requests(blocks: DataFrame, order: int, num_buckets: int) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in slice_batches(batches, "codes", limit=1):
            block = DocumentBlock.read(row)
            ngrams, ngram_idx = block.ngrams(order)
            train_ngram_idx = ngram_idx[np.repeat(block.training, block.codes.lengths)]
            counts = np.bincount(train_ngram_idx, minlength=len(ngrams))
            bucket = ((ngrams >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
            bounds = find_run_bounds(bucket)
            yield pa.record_batch(
                {
                    "bucket": bucket[bounds[:-1]],
                    "block": pa.repeat(row["block"][0], len(bounds) - 1),
                    "tuning": pa.repeat(row["tuning"][0], len(bounds) - 1),
                    "ngrams": RaggedArray(ngrams, bounds).to_binary(),
                    "counts": to_varints(RaggedArray(counts, bounds)),
                }
            )

    return blocks.mapInArrow(emit_requests, _COUNT_REQUEST_SCHEMA)


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Return totals for every block. Tuning blocks also get totals that exclude all tuning data."""
    ngrams = RaggedArray.from_binary(questions["ngrams"], np.uint64)
    counts = from_varints(questions["counts"])
    is_tuning = questions["tuning"].to_numpy()
    _, inverse = np.unique(ngrams.values, return_inverse=True)
    totals = np.bincount(inverse, counts)
    tuning_mask = np.repeat(is_tuning, ngrams.lengths)
    non_tuning_totals = totals - np.bincount(
        inverse[tuning_mask], counts[tuning_mask], len(totals)
    )
    row_idx = np.concatenate([np.arange(len(is_tuning)), np.flatnonzero(is_tuning)])
    values = np.concatenate([totals[inverse], non_tuning_totals[inverse[tuning_mask]]])
    return pa.table(
        {
            "bucket": questions["bucket"].take(row_idx),
            "block": questions["block"].take(row_idx),
            "deleted": np.arange(len(row_idx)) >= len(is_tuning),
            "counts": to_varints(
                RaggedArray(values, lengths_to_bounds(ngrams.lengths[row_idx]))
            ),
            "distinct": np.where(
                np.arange(len(row_idx)) == 0, np.count_nonzero(totals), 0
            ),
        }
    )


class NgramCounts(NamedTuple):
    """The n-gram count and context count for each token in a block."""

    ngram: np.ndarray
    context: np.ndarray


class CorpusCounts:
    """N-gram counts up to `order` for texts with `doc_id`, `text` and two non-null flags.

    Only `training` texts are counted. Those also flagged `tuning` can be held out of the counts.
    """

    def __init__(self, texts: DataFrame, order: int, scratch: Folder):
        spark = texts.sparkSession
        ship_library(spark)
        blocks = texts.mapInArrow(_to_blocks, _BLOCK_SCHEMA)
        self._blocks = store(
            blocks.withColumn("block", monotonically_increasing_id()), scratch
        )
        size_columns = ["n_tokens", "train_docs", "train_tokens"]
        sums = [F.sum(name) for name in size_columns]
        sums += [F.sum(when(~col("tuning"), col(name))) for name in size_columns[1:]]
        n_tokens, *train_sizes = (
            total or 0 for total in self._blocks.agg(*sums).first()
        )
        self._sizes = {False: train_sizes[:2], True: train_sizes[2:]}
        self.train_tokens = train_sizes[1]

        num_buckets = estimate_task_count(spark, n_tokens, BUCKET_TOKENS)
        self._answers = []
        for n in range(1, order + 1):
            requests = _build_count_requests(self._blocks, n, num_buckets).groupBy(
                "bucket"
            )
            responses = store(
                requests.applyInArrow(_resolve_count_requests, _COUNT_RESPONSE_SCHEMA),
                scratch,
            )
            self._answers.append(responses.withColumn("order", lit(n)))
        self.vocabulary_size = self._answers[0].agg(F.sum("distinct")).first()[0] or 0

    def map_blocks(
        self,
        transform: Callable[[DocumentBlock, list[NgramCounts]], pa.Table],
        schema: str,
        order: int,
        deleted: bool = False,
    ) -> DataFrame:
        """Apply `transform` to each block and its n-gram counts for orders 1 to `order`.

        If `deleted` is set, process only tuning texts, using counts that exclude all tuning data.
        """
        train_docs, train_tokens = self._sizes[deleted]

        def transform_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
            block = DocumentBlock.read(row)
            counts_by_order = []
            context_counts = np.full(len(block.codes.values), train_tokens)
            for n in range(1, order + 1):
                order_responses = block_responses.filter(
                    pc.equal(block_responses["order"], n)
                ).sort_by("bucket")
                _, ngram_idx = block.ngrams(n)
                counts_by_order.append(
                    NgramCounts(
                        from_varints(order_responses["counts"])[ngram_idx],
                        context_counts,
                    )
                )
                # Every word is followed by a token, so an n-gram's context count equals its count.
                context_counts = block.preceding(counts_by_order[-1].ngram, train_docs)
            return transform(block, counts_by_order)

        blocks = self._blocks.filter("tuning") if deleted else self._blocks
        responses = reduce(DataFrame.union, self._answers[:order]).filter(
            col("deleted") == deleted
        )
        grouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return grouped.applyInArrow(transform_block, schema)
