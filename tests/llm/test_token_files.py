"""Test that Spark and NumPy both read the reference token IDs, in order, from token files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, rows
from tillflow.llm.plans import token_file_checksums
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.tokenizer import Encoder, get_tokenizer_path

VOCABULARY_FILE = "word_bpe_49k.json"


def reference_encode(texts: list[str | None], end_id: int = 1) -> list[bytes]:
    reference = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def test_document_offsets_lengths_and_checksums_match_reference(spark, sample_shop):
    doc_ids, texts = zip(*sample_shop.rows("SELECT doc_id, text FROM documents"))
    encoded_docs = reference_encode(texts)
    lengths = [len(encoded) // 4 for encoded in encoded_docs]
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, encoded_docs)
    )
    assert rows(token_file_checksums(spark, sample_shop.folder)) == list(expected)


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_through_spark_and_numpy_memmap(
    spark, tmp_path, end_id, dtype
):
    out_dir = tmp_path / "with space"
    encoder = Encoder(get_tokenizer_path(VOCABULARY_FILE), end_id)
    write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS),
        str(out_dir),
        encoder,
        shard_bytes=40_000,
    )
    (out_dir / "shard-000001-of-a-lost-executor.ids").write_bytes(b"half written")
    actual = rows(read_token_files(spark, str(out_dir)), "start", "doc_id", "ids")

    doc_ids, texts, _ = zip(*EDGE_CASE_ROWS)
    assert_same_rows(
        [row[1:] for row in actual], zip(doc_ids, reference_encode(texts, end_id))
    )
    assert [row[1] for row in actual] == [*sorted(filter(None, doc_ids)), None, None]

    token_ids, offsets = [], []
    for shard in pq.read_table(out_dir / "manifest").sort_by("shard").to_pylist():
        assert (shard["base"], shard["dtype"]) == (len(token_ids), dtype)
        offsets += (
            len(token_ids) + np.memmap(out_dir / f"{shard['name']}.offsets", "<u8")[:-1]
        ).tolist()
        token_ids += np.memmap(out_dir / f"{shard['name']}.ids", dtype).tolist()
    assert offsets == [row[0] for row in actual]
    assert np.array(token_ids, "<u4").tobytes() == b"".join(row[2] for row in actual)


def test_empty_input_writes_empty_corpus_and_overwrite_raises(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    encoder = Encoder(get_tokenizer_path(VOCABULARY_FILE), 1)
    write_token_files(empty_df, str(tmp_path), encoder)
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, str(tmp_path), encoder)
