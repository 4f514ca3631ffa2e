"""Detect toxic documents and their offending sentences using document-level labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tillflow.llm import documents
from tillflow.llm.arrays import lengths_to_bounds, slice_batches
from tillflow.llm.cluster import map_slices, ship_library, store
from tillflow.llm.noisy_or import UNTRAINED_LEAK, NoisyOr, fit_noisy_or, split_sentences
from tillflow.relational.joins import skew_join
from tillflow.sources.folders import temporary_folder

_EXAMPLES_SCHEMA = pa.schema(
    {"text": pa.string(), "doc_id": pa.int64(), "toxic": pa.bool_()}
)
_MODEL_SCHEMA = "cues binary, weights binary, leak double, scale double"
_SCORES_SCHEMA = (
    "doc_id bigint, score double, n_sentences bigint,"
    " offending array<struct<start: bigint, end: bigint, score: double>>"
)


def _fit_on_executor(examples: DataFrame, label_counts: dict[bool, int]) -> NoisyOr:
    """Fit a bounded sample on an executor, so the driver collects only the model and no text."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(
            (batch.cast(_EXAMPLES_SCHEMA) for batch in batches), _EXAMPLES_SCHEMA
        )
        sample = sample.sort_by(
            [(name, "ascending") for name in _EXAMPLES_SCHEMA.names]
        )
        is_toxic = sample["toxic"].to_numpy().astype(bool)
        sample_weights = np.ones(len(sample))
        for label, total in label_counts.items():
            sample_weights[is_toxic == label] = total / max(
                (is_toxic == label).sum(), 1
            )
        model = fit_noisy_or(
            sample["text"],
            is_toxic,
            sample_weights / sample_weights.min(initial=np.inf),
        )
        columns = [
            [model.cues.tobytes()],
            [model.weights.tobytes()],
            [model.leak],
            [model.scale],
        ]
        yield pa.record_batch(dict(zip(NoisyOr._fields, columns)))

    ship_library(examples.sparkSession)
    fitted = examples.repartition(1).mapInArrow(fit_partition, _MODEL_SCHEMA)
    [(cues, weights, leak, scale)] = fitted.collect() or [
        (b"", b"", UNTRAINED_LEAK, 1.0)
    ]
    return NoisyOr(np.frombuffer(cues, np.uint64), np.frombuffer(weights), leak, scale)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 10_000,
    sample_bytes: int = 12 << 20,
) -> NoisyOr:
    """Train the model on a stratified sample of the documents in `labels` (`doc_id`, `toxic`).

    Per label, up to `sample_docs` documents totalling at most `sample_bytes` of text are sampled
    by hash and weighted by inverse sampling rate. Texts are never truncated, so any text larger
    than `sample_bytes` is skipped. Null labels and ids are ignored, conflicting labels resolve to
    toxic, and duplicate rows count once. Without labels, every text gets the same low score.
    """
    doc_labels = labels.select(
        documents.doc_id(), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    size = octet_length(documents.text()).alias("size")
    doc_sizes = docs.select(documents.doc_id(), documents.row_key(), size)
    sample_order = [xxhash64("row_key"), "row_key"]
    with temporary_folder(docs.sparkSession) as temp_dir:
        labelled = store(
            skew_join(doc_sizes, doc_labels, "doc_id").distinct(), temp_dir
        )
        label_counts = dict(labelled.groupBy("toxic").count().collect())
        eligible = labelled.filter(col("size") <= sample_bytes)
        non_toxic, toxic = (
            eligible.filter(col("toxic") == label)
            .orderBy(sample_order)
            .limit(sample_docs)
            for label in (False, True)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy(sample_order)
        )
        sampled = (
            non_toxic.union(toxic)
            .withColumn("fits", cumulative_bytes <= sample_bytes)
            .filter("fits")
        )
        texts = docs.select(documents.row_key(), documents.text())
        examples = texts.join(broadcast(sampled), "row_key").select(
            "text", "doc_id", "toxic"
        )
        return _fit_on_executor(examples.distinct(), label_counts)


def score_toxicity(
    docs: DataFrame, model: NoisyOr, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_sentences` and the `offending` sentences per row.

    Offending sentences score at least `threshold`. If a document reaches it but no single sentence
    does, its highest-scoring sentences are returned. Each has a `score`, and a `start` and
    exclusive `end` in code points. Null or empty texts have no sentences and get the minimum score.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        sentences = split_sentences(batch["text"])
        hazards = model.hazards(sentences)
        doc_scores = model.scores(hazards)
        doc_indices = hazards.owners
        sentence_scores = -np.expm1(-hazards.values)
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        flagged = np.flatnonzero(
            (sentence_scores >= cutoffs[doc_indices]) & (sentence_scores > 0)
        )
        offsets = lengths_to_bounds(pc.utf8_length(sentences.texts).to_numpy())
        doc_starts = offsets[sentences.bounds[doc_indices[flagged]]]
        spans = pa.StructArray.from_arrays(
            [
                offsets[flagged] - doc_starts,
                offsets[flagged + 1] - doc_starts,
                sentence_scores[flagged],
            ],
            ["start", "end", "score"],
        )
        return {
            "doc_id": batch["doc_id"],
            "score": doc_scores,
            "n_sentences": hazards.lengths,
            "offending": pa.ListArray.from_arrays(
                np.searchsorted(flagged, sentences.bounds), spans
            ),
        }

    return map_slices(
        docs.select(documents.doc_id(), documents.text()), score_batch, _SCORES_SCHEMA
    )


def drop_toxic(docs: DataFrame, model: NoisyOr, threshold: float = 0.5) -> DataFrame:
    """Keep the rows whose text scores below `threshold`, without a shuffle."""
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        hazards = (model.hazards(split_sentences(batch["text"])) for batch in slices)
        return pa.array(np.concatenate([np.empty(0), *map(model.scores, hazards)]))

    return docs.filter(score_texts(documents.text()) < threshold)
