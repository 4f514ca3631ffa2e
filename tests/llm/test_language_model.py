"""Test the interpolated n-gram model against a pure Python reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_lowercase_words,
    random_text,
)
from tests.support import assert_same_rows, rows
from tillflow.llm import ngram_counts
from tillflow.llm.language_model import score_language
from tillflow.llm.plans import language_scores

START, END = "", None


class ReferenceNgramModel:
    """Counts n-grams up to `order` and computes interpolated probabilities from given weights."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(order)
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_lowercase_words(text), END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple, weights: list[np.ndarray]) -> float:
        prob = 1 / (len(self.vocabulary) + 1)
        for length, bucket_weights in enumerate(weights, 1):
            if context_count := self.contexts[ngram[-length:][:-1]]:
                estimate = self.counts[ngram[-length:]] / context_count
                prob += bucket_weights[context_count.bit_length()] * (estimate - prob)
        return prob

    def score(self, text: str | None, weights: list[np.ndarray]) -> float:
        return sum(
            math.log10(self.probability(ngram, weights)) for ngram in self.ngrams(text)
        )

    def base(self, text: str | None) -> tuple[int, int, int, float]:
        counts = [self.counts[ngram[-1:]] for ngram in self.ngrams(text)]
        total = self.contexts[()]
        smoothed_total = total + 0.1 * (len(self.vocabulary) + 1)
        baseline_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        return len(counts), np.count_nonzero(counts), total, baseline_score


def test_edge_case_scores_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BUCKET_TOKENS", 3000)
    records = [
        *EDGE_CASE_ROWS,
        *(
            (n, f"{random_text(n % 7, 20)} {random_text(n, 20)}")
            for n in range(20, 120)
        ),
    ]
    scores, weights = score_language(
        make_documents_df(spark, records), col("doc_id") % 4 != 3
    )

    def is_training_doc(doc_id: int | None) -> bool:
        return doc_id is not None and doc_id % 4 != 3

    reference = ReferenceNgramModel(
        [record[1] for record in records if is_training_doc(record[0])], 3
    )
    expected = [
        (
            doc_id,
            not is_training_doc(doc_id),
            *reference.base(text),
            reference.score(text, weights),
        )
        for doc_id, text, *_ in records
    ]
    assert_same_rows(rows(scores), expected)
    for context in [(START, START), ("ka", "lo"), ("never", "seen")]:
        outcomes = [(*context, word) for word in [*reference.vocabulary, "unknown"]]
        assert sum(
            reference.probability(ngram, weights) for ngram in outcomes
        ) == pytest.approx(1)


def test_fitted_weights_beat_perturbed_weights_on_tuning_fold(spark):
    docs = make_documents_df(
        spark,
        [(n, f"{random_text(n % 9, 25)} {random_text(n, 25)}") for n in range(20, 320)],
    )
    weights = score_language(docs, lit(True), order=2, tuning_folds=3).weights
    split = rows(docs.select("text", xxhash64("text") % 3 == 0))
    reference = ReferenceNgramModel(
        [text for text, is_tuning in split if not is_tuning], 2
    )

    def log_likelihood(trial_weights: list[np.ndarray]) -> float:
        return sum(
            reference.score(text, trial_weights)
            for text, is_tuning in split
            if is_tuning
        )

    for order in (1, 2):
        *lower, highest = weights[:order]
        for power in (0.7, 1.4):
            assert log_likelihood([*lower, highest]) > log_likelihood(
                [*lower, highest**power]
            )


def test_model_beats_baseline_on_held_out_documents(spark, sample_shop):
    records = sample_shop.rows("SELECT doc_id, text FROM documents")
    held_out_ids = {
        doc_id for doc_id, _ in records if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceNgramModel(
        [text for doc_id, text in records if doc_id not in held_out_ids], 1
    )
    scores = rows(language_scores(spark, sample_shop.folder))

    expected = [
        (doc_id, doc_id in held_out_ids, *reference.base(text))
        for doc_id, text in records
    ]
    assert_same_rows([row[:6] for row in scores], expected)
    assert sum(row[6] - row[5] for row in scores if row[1]) > 0


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [(1, "two words")])
    assert rows(score_language(docs, lit(None), order=2).scores) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert rows(score_language(docs.limit(0), lit(True), order=1).scores) == []
