"""A noisy-OR model that learns sentence-level toxicity scores from document-level labels.

A sentence's toxicity probability is the sigmoid of a bias plus its feature weights. Features
(`cues`) are whole words and their byte prefixes, which generalize to other inflections. A sentence
with no features has probability zero, so length alone never raises a score. A document is toxic if
any sentence is toxic or if the `leak` term, which covers causes that no feature captures, fires.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    RaggedArray,
    find_sorted,
    mix64,
    find_run_bounds,
    slice_batches,
)
from tillflow.llm.words import TokenizedTexts, build_byte_mask, tokenize_normalized

PREFIX_BYTES = (4, 5, 6, 7, 8)

# Feature selection thresholds: the toxicity odds ratio relative to the base rate, and the
# log-likelihood ratio against chance.
SCREENING_ODDS, SCREENING_EVIDENCE = 3.0, 9.0

# L1 regularization strength, in log-likelihood per unit of weight. Keeps most weights at zero.
L1_PENALTY = 0.3

# Fraction of sentences dropped at each step. Insults co-occur, so without dropout the most
# frequent ones would explain all labels and the others would never be learned.
DROPOUT = 0.6
BIAS = -9.0
TRAINING_STEPS = 400
UNTRAINED_LEAK = 0.1

_CANDIDATE_SCALES = np.linspace(1 - DROPOUT, 1, 13)

_SENTENCE_TERMINATORS = build_byte_mask(".!?")
_FULLWIDTH_TERMINATORS = [
    np.frombuffer(terminator.encode(), np.uint8) for terminator in "。！？"
]


class Sentences(NamedTuple):
    """Sentences from a batch of texts; those of text i are `texts[bounds[i]:bounds[i + 1]]`."""

    texts: pa.Array
    bounds: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split losslessly after a newline, a terminator plus a space, or a full-width terminator."""
    data, bounds = RaggedArray.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= _SENTENCE_TERMINATORS[data[:-1]] & (data[1:] == ord(" "))
    for terminator in _FULLWIDTH_TERMINATORS:
        starts = np.flatnonzero(data[:-2] == terminator[0])
        is_boundary[
            starts[
                (data[starts + 1] == terminator[1])
                & (data[starts + 2] == terminator[2])
            ]
            + 3
        ] = True
    is_boundary[bounds] = True
    sentence_bounds = np.flatnonzero(is_boundary)
    sentences = RaggedArray(data, sentence_bounds).to_binary().view(pa.string())
    return Sentences(sentences, np.searchsorted(sentence_bounds, bounds))


def _hash_features(tokens: TokenizedTexts) -> np.ndarray:
    """Hash each vocabulary word and its prefixes, using 0 for prefixes longer than the word."""
    leading_bytes = tokens.spellings.astype("S8").view("<u8")
    prefixes = [leading_bytes & np.uint64((1 << 8 * size) - 1) for size in PREFIX_BYTES]
    hashes = [
        mix64(prefix) * (prefix >> 8 * size - 8 > 0)
        for prefix, size in zip(prefixes, PREFIX_BYTES)
    ]
    return np.column_stack([tokens.spelling_hashes(), *hashes])


class NoisyOr(NamedTuple):
    """Model parameters: sorted feature hashes (`cues`), their `weights` and the `leak` hazard.

    The hazard of an event with probability p is -log(1 - p), so hazards are additive. Sentence
    hazards are multiplied by `scale`.
    """

    cues: np.ndarray
    weights: np.ndarray
    leak: float
    scale: float = 1.0

    def hazards(self, sentences: Sentences) -> RaggedArray:
        """Return the hazard of each sentence, with one row per text."""
        tokens = tokenize_normalized(sentences.texts)
        word_weights = np.append(self.weights, 0)[
            find_sorted(self.cues, _hash_features(tokens))
        ].sum(axis=1)
        weight_sums = RaggedArray(
            word_weights[tokens.codes.values], tokens.codes.bounds
        ).sums()
        hazards = self.scale * np.logaddexp(0, BIAS + weight_sums)
        return RaggedArray(hazards * (weight_sums > 0), sentences.bounds)

    def scores(self, hazards: RaggedArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return -np.expm1(-self.leak - hazards.sums())


class _TrainingBatch(NamedTuple):
    """Feature hashes per vocabulary word, plus token codes and a text index per sentence."""

    cues: np.ndarray
    codes: RaggedArray
    text_of: np.ndarray


def _build_training_batches(texts: pa.ChunkedArray) -> list[_TrainingBatch]:
    batches, offset = [], 0
    for batch in slice_batches(
        pa.table({"text": texts}).combine_chunks().to_batches(), limit=1 << 20
    ):
        sentences = split_sentences(batch["text"])
        tokens = tokenize_normalized(sentences.texts)
        text_idx = np.repeat(
            np.arange(offset, offset + len(batch)), np.diff(sentences.bounds)
        )
        batches.append(_TrainingBatch(_hash_features(tokens), tokens.codes, text_idx))
        offset += len(batch)
    return batches


def _count_document_frequencies(
    batch: _TrainingBatch, text_mask: np.ndarray
) -> np.ndarray:
    """Count how many of the texts selected by `text_mask` contain each vocabulary word."""
    text_idx = np.repeat(batch.text_of, batch.codes.lengths)
    pairs = np.sort(
        (text_idx * len(batch.cues) + batch.codes.values)[text_mask[text_idx]]
    )
    return np.bincount(
        pairs[find_run_bounds(pairs)[:-1]] % len(batch.cues), minlength=len(batch.cues)
    )


def _select_features(batches: list[_TrainingBatch], is_toxic: np.ndarray) -> np.ndarray:
    """Select the features whose association with toxic texts passes the screening thresholds.

    A text counts once per distinct word with the feature, so prefixes qualify more easily than
    whole words, and repeating a word has no effect.
    """
    features = np.unique(
        np.concatenate(
            [
                batch.cues[_count_document_frequencies(batch, is_toxic) > 0]
                for batch in batches
            ]
        )
    )
    counts = np.zeros((2, len(features) + 1))
    totals = np.ones(2)
    for batch in batches:
        feature_idx = find_sorted(features, batch.cues)
        for label, text_mask in enumerate([~is_toxic, is_toxic]):
            doc_freqs = _count_document_frequencies(batch, text_mask)
            np.add.at(
                counts[label],
                feature_idx.ravel(),
                np.repeat(1.0 * doc_freqs, feature_idx.shape[1]),
            )
            totals[label] += doc_freqs.sum()
    (clean_counts, toxic_counts), base_rate = counts[:, :-1], totals[1] / totals.sum()
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    log_likelihood_ratio = toxic_counts * np.log(toxic_rate / base_rate)
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate)
    )
    has_high_odds = (
        toxic_counts * (1 - base_rate) > SCREENING_ODDS * clean_counts * base_rate
    )
    return features[
        has_high_odds & (log_likelihood_ratio > SCREENING_EVIDENCE) & (features > 0)
    ]


def _find_words_with_features(
    batches: list[_TrainingBatch], features: np.ndarray
) -> np.ndarray:
    """Return the whole-word hashes of all words that have any of the given features."""
    word_hashes = [
        batch.cues[(find_sorted(features, batch.cues) >= 0).any(axis=1), 0]
        for batch in batches
    ]
    return np.concatenate(word_hashes)


def _find_feature_occurrences(
    batches: list[_TrainingBatch], features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return feature and sentence indices per occurrence, and a text index per matched sentence."""
    occurrences, offset = [], 0
    for batch in batches:
        token_features = find_sorted(features, batch.cues)[batch.codes.values]
        token_idx, column = np.nonzero(token_features >= 0)
        sentence_idx = batch.codes.owners[token_idx]
        occurrences.append(
            (
                token_features[token_idx, column],
                offset + sentence_idx,
                batch.text_of[sentence_idx],
            )
        )
        offset += len(batch.text_of)
    feature_idx, sentence_idx, text_idx = map(np.concatenate, zip(*occurrences))
    _, first_idx, sentence_idx = np.unique(
        sentence_idx, return_index=True, return_inverse=True
    )
    return feature_idx, sentence_idx, text_idx[first_idx]


def _fit_hazard_scale(
    hazards: np.ndarray, leak: float, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return the scale for text-level hazards that maximizes the weighted log-likelihood.

    Training inflates hazards to compensate for dropout. Without rescaling, a single ambiguous word
    could flag a text as toxic.
    """
    totals = leak + np.outer(_CANDIDATE_SCALES, hazards)
    log_likelihoods = (
        np.where(is_toxic, np.log(-np.expm1(-totals)), -totals) @ sample_weights
    )
    return float(_CANDIDATE_SCALES[log_likelihoods.argmax()])


def fit_noisy_or(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> NoisyOr:
    """Fit the model by maximizing the L1-penalized weighted log-likelihood with projected Adam.

    Unless both classes are present, only the leak is fitted.
    """
    if is_toxic.all() or not is_toxic.any():
        rate = (is_toxic.sum() + UNTRAINED_LEAK) / (len(is_toxic) + 1)
        return NoisyOr(np.empty(0, np.uint64), np.empty(0), -np.log1p(-rate))
    batches = _build_training_batches(texts)
    selected = _select_features(batches, is_toxic)
    # A harmless word that shares a prefix with an insult needs its own negative weight.
    features = np.union1d(selected, _find_words_with_features(batches, selected))
    sign = np.where(np.isin(features, selected), 1, -1)
    feature_idx, sentence_idx, text_idx = _find_feature_occurrences(batches, features)

    def compute_gradient_and_leak(
        hazards: np.ndarray, leak: float
    ) -> tuple[np.ndarray, float]:
        """Return the log-likelihood gradient per text hazard, and the leak after one EM step."""
        total = leak + np.bincount(text_idx, hazards, len(is_toxic))
        hazard_gradient = sample_weights * np.where(
            is_toxic, 1 / np.expm1(np.minimum(total, 50)), -1
        )
        return (
            hazard_gradient,
            (leak * (hazard_gradient + sample_weights).sum() + 0.1)
            / sample_weights.sum(),
        )

    weights, first_moment, second_moment = np.zeros((3, len(features)))
    leak = dropout_leak = np.average(is_toxic, weights=sample_weights)
    rng = np.random.default_rng(0)
    for step in range(1, TRAINING_STEPS + 1):
        hazards = np.logaddexp(
            0, BIAS + np.bincount(sentence_idx, weights[feature_idx], len(text_idx))
        )
        leak = compute_gradient_and_leak(hazards, leak)[1]
        hazards *= rng.random(len(text_idx)) >= DROPOUT
        hazard_gradient, dropout_leak = compute_gradient_and_leak(hazards, dropout_leak)
        gradient = np.bincount(
            feature_idx,
            (hazard_gradient[text_idx] * -np.expm1(-hazards))[sentence_idx],
            len(features),
        )
        # Warm up the L1 penalty so weights grow freely at first and redundant ones shrink later.
        gradient = gradient - sign * L1_PENALTY * np.clip(
            4 * step / TRAINING_STEPS - 0.5, 0, 1
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = (
            0.4
            * (1 - step / TRAINING_STEPS)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        weights = sign * np.maximum(sign * (weights + step_size * first_moment), 0)
    weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(text_idx))
    text_hazards = np.bincount(
        text_idx, np.logaddexp(0, BIAS + weight_sums) * (weight_sums > 0), len(is_toxic)
    )
    scale = _fit_hazard_scale(text_hazards, leak, is_toxic, sample_weights)
    return NoisyOr(features[weights != 0], weights[weights != 0], float(leak), scale)
