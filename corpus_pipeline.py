"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes all rows of `docs`; the `sf_dir` directory
supplies the labelled examples and the benchmark. All stages except the last preserve their input
columns. Null and empty texts pass every filter, and empty input produces empty output. See each
operator's docstring for how it handles duplicate rows and null ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.cluster import store
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from tillflow.llm.plans import build_packing_manifest, read_table, toxicity_model
from tillflow.llm.secret_scan import redact_secrets
from tillflow.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping the lowest id per group."""
    return drop_near_duplicates(docs, SimilaritySettings(percent=80, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage of one, even if lightly edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`, keeping every document."""
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences with the corpus's source mixture."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
