"""Test that encoding with the segment cache produces the same IDs as the tokenizers library."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import random_text
from tillflow.llm import tokenizer
from tillflow.llm.tokenizer import Encoder, get_tokenizer_path

FRAGMENTS = [*"aZ9 .,!?;:'-\n\t\r\x1c\x85  　éàΣİ́漢😀", "'s", "'ll", "  ", "\n\n"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", " the", "ing"]


@cache
def loaded(path: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(path, end_id=1), Tokenizer.from_file(path)


def assert_same_ids(path: str, texts: list[str]) -> None:
    encoder, reference = loaded(path)
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert [token_ids.row(i).tolist() for i in range(len(texts))] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_segmentation_preserves_token_ids(name, texts):
    assert_same_ids(get_tokenizer_path(name), texts)


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 2000)
    for seed in range(6):
        assert_same_ids(
            get_tokenizer_path("byte_bpe_50k.json"), [random_text(seed, 500)]
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    custom_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    custom_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    custom_tokenizer.save(str(tmp_path / "other.json"))
    assert_same_ids(str(tmp_path / "other.json"), ["One, two.\nThree", ""])
