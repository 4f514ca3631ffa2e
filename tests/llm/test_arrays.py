"""Test the batch helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_lowercase_words
from tillflow.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    from_varints,
    slice_batches,
    to_varints,
)
from tillflow.llm.words import TokenizedTexts, tokenize_normalized, tokenize_lowercase


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    rows = map(tokenized.codes.row, range(len(tokenized.codes.lengths)))
    return [[tokenized.spellings[code].decode() for code in row] for row in rows]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip_for_full_and_sliced_columns(rows):
    values = np.array(sum(rows, []), np.int64)
    column = to_varints(
        RaggedArray(values, lengths_to_bounds([len(row) for row in rows]))
    )
    assert from_varints(column).tolist() == values.tolist()
    assert from_varints(column[1:]).tolist() == sum(rows[1:], [])


@settings(deadline=None)
@given(st.lists(st.text("aBÉ \t\n\v\f\r\x1c 😀\x00")))
def test_tokenization_splits_on_ascii_whitespace_and_row_boundaries(texts):
    sliced_column = pa.array(["before", *texts], pa.string())[1:]
    assert decode_words(tokenize_lowercase(sliced_column)) == [
        split_lowercase_words(text) for text in texts
    ]


def test_normalization_ignores_case_punctuation_and_unicode_form():
    texts = ["“Straße”—café, ＡＢ1!", "STRASSE CAFÉ ab1", "漢字x"]
    assert decode_words(tokenize_normalized(pa.array(texts))) == [
        ["strasse", "café", "ab1"],
        ["strasse", "café", "ab1"],
        ["漢", "字", "x"],
    ]


def test_slice_batches_preserves_rows_and_splits_once_limit_is_reached():
    batch = pa.record_batch({"text": ["aaa", None, "bbb", "c" * 20, "", "d"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([batch, batch[:0]], limit=5)
    ]
    assert chunks == [["aaa", None, "bbb"], ["c" * 20], ["", "d"]]
