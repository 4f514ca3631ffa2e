"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

The order-n probability interpolates that order's maximum-likelihood estimate with the probability
of order n - 1, down to a uniform distribution over the vocabulary plus one unknown token. The
interpolation weight depends on the context count, bucketed by powers of two.

Weights are fitted from the lowest order up, by expectation-maximisation (EM) on a tuning split
that is held out of the counts during fitting. EM only needs the ratio of each token's two
probabilities, so the executors return a fine-grained histogram of these ratios.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from tillflow.llm import documents
from tillflow.llm.arrays import RaggedArray
from tillflow.llm.cluster import store
from tillflow.llm.ngram_counts import DocumentBlock, CorpusCounts, NgramCounts
from tillflow.sources.folders import temporary_folder

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_NUM_CONTEXT_BUCKETS = 65
_BINS_PER_DOUBLING = 16
_MOST_EM_STEPS, _EM_TOLERANCE = 2000, 1e-9
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


class ScoredCorpus(NamedTuple):
    """Per-document `scores` and interpolation `weights` by n-gram order and context bucket."""

    scores: DataFrame
    weights: list[np.ndarray]


def _context_bucket(context_counts: np.ndarray) -> np.ndarray:
    """Bucket context counts by bit length, with 0 for unseen contexts."""
    return np.frexp(context_counts)[1]


def _mle_probability(counts: NgramCounts) -> np.ndarray:
    return counts.ngram / np.maximum(counts.context, 1)


def _interpolate_probabilities(
    counts_by_order: list[NgramCounts], weights: list[np.ndarray], vocab_size: int
) -> np.ndarray:
    probability = np.full(len(counts_by_order[0].ngram), 1 / (vocab_size + 1))
    for counts, bucket_weights in zip(counts_by_order, weights):
        probability += bucket_weights[_context_bucket(counts.context)] * (
            _mle_probability(counts) - probability
        )
    return probability


def _build_held_out_histogram(
    counts: CorpusCounts, lower_weights: list[np.ndarray]
) -> pa.Table:
    """Count `tokens` and sum their probability `ratios` by `bucket` and `bin` for the next order."""
    vocab_size = counts.vocabulary_size

    def build_block_histogram(
        _: DocumentBlock, counts_by_order: list[NgramCounts]
    ) -> pa.Table:
        ratio = _mle_probability(counts_by_order[-1]) / _interpolate_probabilities(
            counts_by_order, lower_weights, vocab_size
        )
        bins = np.floor(_BINS_PER_DOUBLING * np.log2(np.maximum(ratio, 1e-30))).astype(
            np.int32
        )
        tokens = pa.table(
            {
                "bucket": _context_bucket(counts_by_order[-1].context),
                "bin": bins,
                "ratio": ratio,
            }
        )
        grouped = tokens.group_by(["bucket", "bin"], use_threads=False)
        return grouped.aggregate([("ratio", "count"), ("ratio", "sum")])

    schema = "bucket int, bin int, ratio_count bigint, ratio_sum double"
    return (
        counts.map_blocks(
            build_block_histogram, schema, len(lower_weights) + 1, deleted=True
        )
        .groupBy("bucket", "bin")
        .agg(F.sum("ratio_count").alias("tokens"), F.sum("ratio_sum").alias("ratios"))
        .toArrow()
    )


def _fit_weights(histogram: pa.Table) -> np.ndarray:
    """Fit each bucket's weight with EM. Add-one smoothing keeps estimates strictly within (0, 1)."""
    bucket = histogram["bucket"].to_numpy()
    token_counts = histogram["tokens"].to_numpy()
    mean_ratio = histogram["ratios"].to_numpy() / token_counts
    bucket_totals = np.bincount(bucket, token_counts, _NUM_CONTEXT_BUCKETS)
    weights = np.full(_NUM_CONTEXT_BUCKETS, 0.5)
    for _ in range(_MOST_EM_STEPS):
        odds = (weights / (1 - weights))[bucket] * mean_ratio
        expected_counts = np.bincount(
            bucket, token_counts * odds / (1 + odds), _NUM_CONTEXT_BUCKETS
        )
        weights, prev_weights = (expected_counts + 1) / (bucket_totals + 2), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    # Forward-fill empty buckets. Unseen contexts have no estimate, so their weight is zero.
    for empty_bucket in np.flatnonzero(bucket_totals[2:] == 0) + 2:
        weights[empty_bucket] = weights[empty_bucket - 1]
    weights[0] = 0
    return weights


def score_language(
    docs: DataFrame, train_filter: Column, order: int = 3, tuning_folds: int = 10
) -> ScoredCorpus:
    """Train an n-gram model on the rows matching `train_filter` and score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended. Null or empty
    text yields only the end token. One in `tuning_folds` training texts is used to tune the weights.
    The split is by text hash, so exact duplicates cannot leak across it.

    The scores contain `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and two log10 probabilities: `base_score` from an additively smoothed unigram
    model and `score` from the interpolated model. Training rows are scored in-sample, so only
    compare scores within the same split. Rows are not deduplicated. If there is no training data,
    all scores are 0.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    is_training = coalesce(train_filter, lit(False))
    is_tuning = is_training & (xxhash64(documents.text()) % tuning_folds == 0)
    flags = [is_training.alias("training"), is_tuning.alias("tuning")]
    with temporary_folder(docs.sparkSession) as scratch:
        texts = docs.select(documents.doc_id(), documents.text(), *flags)
        counts = CorpusCounts(texts, order, scratch)
        train_tokens = counts.train_tokens
        vocab_size = counts.vocabulary_size
        weights: list[np.ndarray] = []
        for _ in range(order):
            weights.append(_fit_weights(_build_held_out_histogram(counts, weights)))

        def score_block(
            block: DocumentBlock, counts_by_order: list[NgramCounts]
        ) -> pa.Table:
            unigram_counts = counts_by_order[0].ngram
            bounds = block.codes.bounds
            base_probs = (unigram_counts + BASE_SMOOTHING) / (
                train_tokens + BASE_SMOOTHING * (vocab_size + 1)
            )
            interpolated_probs = _interpolate_probabilities(
                counts_by_order, weights, vocab_size
            )
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": ~block.training,
                    "n_tokens": block.codes.lengths,
                    "n_known": RaggedArray(unigram_counts > 0, bounds).sums(),
                    "train_tokens": np.full(len(block.training), train_tokens),
                    "base_score": RaggedArray(np.log10(base_probs), bounds).sums(),
                    "score": RaggedArray(np.log10(interpolated_probs), bounds).sums(),
                }
            )

        return ScoredCorpus(
            store(counts.map_blocks(score_block, _SCORES_SCHEMA, order)), weights
        )
