"""Shingle sets, b-bit MinHash signatures, and multi-index hashing over Hamming distance.

Two signatures differ at a position with a probability of at most one minus the sets' Jaccard
similarity (Li and König, "b-Bit minwise hashing", 2010). If they differ at no more than `radius`
positions and are split into `radius // (errors + 1) + 1` chunks, some chunk has at most `errors`
mismatches (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). There is one hash table for each chunk and each choice of its positions that may mismatch,
keyed by the remaining positions, so every such pair collides in at least one table.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import RaggedArray, lengths_to_bounds, mix64, find_run_bounds
from tillflow.llm.words import tokenize_lowercase, hash_ngrams


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer than `shingle_size` words is a single shingle; one with no words has none.
    """
    word_hashes = tokenize_lowercase(texts).hashes()
    shingles = hash_ngrams(word_hashes.values, shingle_size)
    shingle_sets = [shingles[:0]]
    for start, length in zip(word_hashes.bounds.tolist(), word_hashes.lengths.tolist()):
        if length >= shingle_size:
            sorted_hashes = np.sort(shingles[start : start + length - shingle_size + 1])
            shingle_sets.append(sorted_hashes[find_run_bounds(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                hash_ngrams(word_hashes.values[start : start + length], length)
            )
    return RaggedArray(
        np.concatenate(shingle_sets),
        lengths_to_bounds([len(hashes) for hashes in shingle_sets[1:]]),
    )


class HammingIndex:
    """Multi-index hashing for MinHash signatures of `length` positions with `bits` bits each.

    `radius` is the Hamming distance that a pair exactly at `similarity` exceeds with probability
    at most `false_negative_rate`.
    """

    def __init__(
        self,
        similarity: float,
        length: int = 128,
        bits: int = 16,
        chunk_errors: int = 1,
        false_negative_rate: float = 1e-5,
    ):
        if not (0 < similarity <= 1 and 1 <= bits <= 16):
            raise ValueError(
                "the similarity must be above 0 and at most 1, and bits from 1 to 16"
            )
        self.length, self.bits = length, bits
        distance_cdf = accumulate(
            comb(length, errors)
            * (1 - similarity) ** errors
            * similarity ** (length - errors)
            for errors in range(length)
        )
        self.radius = sum(
            probability < 1 - false_negative_rate for probability in distance_cdf
        )
        chunks = np.array_split(
            np.arange(length), self.radius // (chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= chunk_errors:
            raise ValueError("the similarity is too low for chunks with so many errors")
        self.tables = [
            list(positions)
            for chunk in chunks
            for positions in combinations(chunk.tolist(), len(chunk) - chunk_errors)
        ]
        self._used = np.zeros((length, len(self.tables)), np.float32)
        for table_index, table in enumerate(self.tables):
            self._used[table, table_index] = 1

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute one signature per set. Empty sets get a meaningless all-zero signature."""
        hashes = (mix64(shingle_sets.values) >> 32).astype(np.uint32)
        non_empty = shingle_sets.lengths > 0
        starts = shingle_sets.bounds[:-1][non_empty]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((self.length, len(non_empty)), np.uint64)
        multipliers = (
            mix64(np.arange(1, self.length + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        for position, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[position, non_empty] = np.minimum.reduceat(permuted, starts)
        return (mix64(min_hashes.T) >> (64 - self.bits)).astype("<u2", order="C")

    def pack(self, signatures: np.ndarray) -> pa.Array:
        """Serialize signatures to a binary column."""
        return RaggedArray(
            signatures.ravel(), np.arange(len(signatures) + 1) * self.length
        ).to_binary()

    def unpack(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Deserialize signatures from a binary column."""
        return RaggedArray.from_binary(column, "<u2").values.reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket key per table; `key % len(tables)` is the table index."""
        by_position = signatures.T.astype(np.uint64, order="C")
        mixed = mix64(
            by_position
            + (np.arange(1, self.length + 1, dtype=np.uint64)[:, None] << 16)
        )
        hashes = np.stack([mixed[table].sum(axis=0) for table in self.tables], axis=1)
        n_tables = len(self.tables)
        return (hashes >> 2).astype(np.int64) // n_tables * n_tables + np.arange(
            n_tables
        )

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures is within the Hamming radius."""
        return (left != right).sum(axis=1, dtype=np.int16) <= self.radius

    def first_meeting(
        self, left: np.ndarray, right: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's shared key is from the first table where the pair collides."""
        mismatches = (left != right).astype(np.float32) @ self._used
        return mismatches.argmin(axis=1) == keys % len(self.tables)
