"""Detect documents that contain exact or approximate matches of benchmark test items.

Matching is word-level and ignores case, punctuation and whitespace. The benchmark is indexed in
size-bounded blocks, and each block is broadcast so documents can be scanned without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    octet_length,
    sort_array,
    struct,
)

from tillflow.llm import documents
from tillflow.llm.arrays import RaggedArray, ragged_arange
from tillflow.llm.cluster import broadcast_if_small, map_slices, store
from tillflow.llm.edit_matching import PieceIndex
from tillflow.llm.words import tokenize_normalized
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import with_running_aggregate
from tillflow.sources.folders import temporary_folder

_LEAK_COLUMNS = ["matched_words", "distance", "end_word", "item_words"]
_LEAK_SCHEMA = ", ".join(
    [
        documents.ROW_KEY_FIELD,
        *(f"{name} bigint" for name in ["item_id", *_LEAK_COLUMNS]),
    ]
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting benchmark leakage.

    An item leaks if it, or a passage of `passage_words` words from it, appears with at most
    `error_percent` of its words edited. The passage stride is a quarter of the passage length.
    Items shorter than `min_words` are treated as common phrases and never match. Each index block
    holds at most `block_bytes` of the benchmark, plus one item.
    """

    error_percent: int = 20
    passage_words: int = 20
    min_words: int = 5
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_percent < 100 and 1 <= self.min_words <= self.passage_words
        ):
            raise ValueError(
                "errors must stay below 100 percent, and passages reach min_words"
            )

    def stretches(self, num_words: int) -> list[tuple[int, int]]:
        """Return the `(start, length)` spans to use as search patterns for an item of this length."""
        if num_words <= self.passage_words:
            return [(0, num_words)] if num_words >= self.min_words else []
        last_start = num_words - self.passage_words
        starts = [*range(0, last_start, max(self.passage_words // 4, 1)), last_start]
        return [(0, num_words), *((start, self.passage_words) for start in starts)]


class _BenchmarkBlock:
    """Search index over a block of benchmark items and their passages."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        word_hashes = tokenize_normalized(items["text"].combine_chunks()).hashes()
        self._item_ids = items["item_id"].combine_chunks()
        self._item_words = word_hashes.lengths
        spans = [
            (item_idx, *span)
            for item_idx, length in enumerate(word_hashes.lengths.tolist())
            for span in rule.stretches(length)
        ]
        self._item, start, self._length = np.array(spans, np.int64).reshape(-1, 3).T
        positions = ragged_arange(word_hashes.bounds[self._item] + start, self._length)
        patterns = RaggedArray(word_hashes.values[positions.values], positions.bounds)
        self._index = PieceIndex(patterns, self._length * rule.error_percent // 100)

    def leaks(self, batch: pa.RecordBatch) -> dict:
        """Return the best match per document and item: longest, then fewest edits, then earliest."""
        best_ranks: dict[tuple[int, int], tuple[int, int, int]] = {}
        for match in self._index.matches(tokenize_normalized(batch["text"]).hashes()):
            pair = (match.text, self._item[match.pattern])
            rank = (-self._length[match.pattern], match.distance, match.end)
            best_ranks[pair] = min(best_ranks.get(pair, rank), rank)
        rows = np.array(
            [pair + rank for pair, rank in best_ranks.items()], np.int64
        ).reshape(-1, 5)
        text_idx, item_idx, neg_length, distance, end = rows.T
        return {
            "row_key": batch["row_key"].take(text_idx),
            "item_id": self._item_ids.take(item_idx),
            **dict(
                zip(
                    _LEAK_COLUMNS,
                    [-neg_length, distance, end, self._item_words[item_idx]],
                )
            ),
        }


def _materialize_block_leaks(texts: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)
    leaks = store(
        map_slices(
            texts, lambda batch: broadcast_block.value.leaks(batch), _LEAK_SCHEMA
        )
    )
    broadcast_block.destroy()
    return leaks


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    texts = docs.select(documents.row_key(), documents.text())
    items = benchmark.select(col("item_id").cast("bigint"), documents.text()).distinct()
    size_bytes = octet_length("text") + 8
    offsets_df = items.withColumn("place", F.hash("item_id", "text").cast("bigint"))
    offsets_df = with_running_aggregate(
        offsets_df, F.sum, size_bytes, "end", keys=[], order=["place"], chunk=1 << 26
    )
    with temporary_folder(docs.sparkSession) as scratch:
        block_col = floor((col("end") - size_bytes) / rule.block_bytes)
        items = store(offsets_df.withColumn("block", block_col), scratch)
        blocks = (
            _BenchmarkBlock(items.filter(col("block") == block_id).toArrow(), rule)
            for block_id in range((items.agg(F.max("block")).first()[0] or 0) + 1)
        )
        return reduce(
            DataFrame.union,
            [_materialize_block_leaks(texts, block) for block in blocks],
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the benchmark `leaks` for each document row.

    `benchmark` must have `item_id` and `text` columns. Each leak contains `item_id`, `matched_words`
    out of `item_words`, the edit `distance`, and `end_word`, the match's exclusive end offset in
    the document's words. Null or empty text on either side never matches. Benchmark items are
    deduplicated, duplicate documents each get the same result, and null IDs are preserved.
    """
    leaks_agg = sort_array(collect_set(struct("item_id", *_LEAK_COLUMNS))).alias(
        "leaks"
    )
    leaks_by_row = _find_leaks(docs, benchmark, rule).groupBy("row_key").agg(leaks_agg)
    return skew_join(
        docs.select(documents.row_key()), leaks_by_row, "row_key", "left"
    ).select(
        "row_key.doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag as contaminated."""
    contaminated_keys = broadcast_if_small(
        _find_leaks(docs, benchmark, rule).select("row_key").distinct()
    )
    return skew_join(
        documents.nest_with_row_key(docs), contaminated_keys, "row_key", "left_anti"
    ).select("document.*")
