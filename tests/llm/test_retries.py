"""Test that results are unchanged when tasks crash partway through and Spark retries them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.corpus import make_documents_df, random_text
from tests.support import rows
from tillflow.llm.arrays import RaggedArray
from tillflow.llm.packing import pack_documents
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.tokenizer import Encoder, get_tokenizer_path
from tillflow.session import get_session

RECORDS = [(n, random_text(n, 40), f"source {n % 3}") for n in range(60)]


def crash_on_first_attempt() -> None:
    if TaskContext.get().attemptNumber() == 0:
        os._exit(1)


def dying_at_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from batches
    crash_on_first_attempt()


class CrashingEncoder(Encoder):
    """Kills its worker on a task's first attempt, without cleaning up open files."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        crash_on_first_attempt()
        return super().encode(texts)


def write_and_pack_tokens(
    docs: DataFrame, encoder_class: type[Encoder], folder: Path
) -> tuple:
    encoder = encoder_class(get_tokenizer_path("byte_bpe_50k.json"), 1)
    write_token_files(docs, str(folder), encoder)
    tokens_df = read_token_files(docs.sparkSession, str(folder))
    return rows(tokens_df), rows(pack_documents(docs, encoder, window=256))


def run_with_dying_tasks(folder: Path) -> tuple:
    spark_conf = {
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[2]),
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "2",
    }
    with get_session("local[2,2]", spark_conf) as spark:
        docs = make_documents_df(spark, RECORDS)
        failing_df = docs.mapInArrow(dying_at_the_end, docs.schema)
        return write_and_pack_tokens(failing_df, CrashingEncoder, folder)


def test_task_retries_do_not_change_stored_tokens_or_packed_sequences(spark, tmp_path):
    folder = tmp_path / "retried"
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(run_with_dying_tasks, folder)
        expected = write_and_pack_tokens(
            make_documents_df(spark, RECORDS), Encoder, tmp_path / "once"
        )
        assert retry_future.result() == expected
    assert len(list(folder.glob("*.ids"))) == 2 * len(
        pq.read_table(folder / "manifest")
    )
