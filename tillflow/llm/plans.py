"""Predefined pipelines over a data directory, each a function of (spark, data_dir).

The directory contains `documents`, `labels`, `benchmark` and `embeddings` as `<table>.parquet`.
Vocabularies are loaded from the directory set in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillflow.llm.decontamination import find_contamination
from tillflow.llm.documents import held_out
from tillflow.llm.language_model import score_language
from tillflow.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from tillflow.llm.neighbours import build_index, search
from tillflow.llm.noisy_or import NoisyOr
from tillflow.llm.packing import pack_documents
from tillflow.llm.secret_scan import find_secrets
from tillflow.llm.token_counts import count_tokens, read_word_pieces
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.tokenizer import Encoder, get_tokenizer_path
from tillflow.llm.toxicity import score_toxicity, train_toxicity
from tillflow.sources.folders import create_scratch_folder, repartition_small_input

END_ID = 1
TOXICITY_FOLDS, LANGUAGE_FOLDS = 5, 10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, greedy WordPiece tokens and unknown words per document (32k vocabulary)."""
    vocabulary = read_word_pieces(get_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0))


def toxicity_model(spark: SparkSession, data_dir: str) -> NoisyOr:
    """Train the toxicity model on the `labels` table, holding out 20% of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out(TOXICITY_FOLDS)
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_sentences",
        "offending",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and read back each one's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), path, encoder)
    tokenized = read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, and list the pieces with their checksums."""
    pieces = pack_documents(
        docs, Encoder(get_tokenizer_path("byte_bpe_50k.json"), END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, counts by kind and a regex-match digest."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ["assign", "access", "hex"]),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model.

    The model is trained on 90% of the documents.
    """
    scores = score_language(
        _read_documents(spark, data_dir), ~held_out(LANGUAGE_FOLDS)
    ).scores
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% similarity and flag the document to keep in each group."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilaritySettings(percent=85)
    )
