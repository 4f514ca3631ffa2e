"""Encode text with a `tokenizers` file, caching token ids per distinct word on each worker.

Tokenizers that pre-tokenize on a known pattern never merge across certain boundaries, such as
between a word and the following space. Texts are split there, and each segment's ids are looked
up in a cache. The result matches encoding the whole text, which other tokenizers fall back to.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillflow.llm.arrays import RaggedArray
from tillflow.llm.words import build_byte_mask

CACHE_BYTES = 64 << 20
_SEGMENTS_PER_CALL = 4096

# Normalizers and pre-tokenizers for which splitting is safe: byte-level and word-level BPE.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SAFE_PRE_TOKENIZERS = [
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
]
_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_BLANKS, _MARKS = " \n", ".,!?;:"
_DELIMITER = build_byte_mask(_BLANKS + _MARKS)
_WHITESPACE = build_byte_mask(_BLANKS)
_ALPHANUMERIC = build_byte_mask(string.ascii_letters + string.digits)
_VISIBLE = _ALPHANUMERIC | build_byte_mask(string.punctuation)
# UTF-8 lead bytes of the two-byte characters from U+00C0 up, none of which is whitespace.
_VISIBLE_UTF8_LEAD = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _supports_splitting(settings: dict) -> bool:
    normalizer = settings["normalizer"] or {"normalizers": []}
    return (
        settings["pre_tokenizer"] in _SAFE_PRE_TOKENIZERS
        and all(
            step in _SAFE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not settings["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(_BLANKS + _MARKS)
            for token in settings["added_tokens"]
        )
    )


def _max_token_id(settings: dict) -> int:
    vocabulary = settings["model"]["vocab"]
    max_vocab_id = (
        max(vocabulary.values())
        if isinstance(vocabulary, dict)
        else len(vocabulary) - 1
    )
    return max([max_vocab_id, *(token["id"] for token in settings["added_tokens"])])


def _find_safe_split_points(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets at text boundaries, after words and after single newlines."""
    data = np.append(texts.values, np.zeros(2, np.uint8))
    delimiter_offsets = np.flatnonzero(_DELIMITER[data])
    delimiters = data[delimiter_offsets]
    prev_bytes = data[delimiter_offsets - 1]
    after_visible = (
        _VISIBLE[prev_bytes] | _VISIBLE_UTF8_LEAD[data[delimiter_offsets - 2]]
    )
    line_starts = delimiter_offsets[after_visible & (delimiters == ord("\n"))] + 1
    split_mask = np.zeros(len(data), bool)
    split_mask[delimiter_offsets] = _ALPHANUMERIC[prev_bytes] | (
        after_visible & _WHITESPACE[delimiters]
    )
    split_mask[line_starts] = (_VISIBLE | _VISIBLE_UTF8_LEAD)[data[line_starts]]
    split_mask[texts.bounds] = True
    return np.flatnonzero(split_mask)


class Encoder:
    """Encodes texts and appends `end_id` to each; the tokenizer adds no special tokens itself.

    As in `tokenizers`, a special token that appears literally in a text is encoded as its id.
    The tokenizer file is read at construction. Broadcast the encoder so that each Python worker
    reuses its copy, with up to `CACHE_BYTES` of cached segments, across tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(self._definition)
        self._cuts = _supports_splitting(settings)
        self._segments = pa.array([], pa.binary())
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, _max_token_id(settings)) < 1 << 16 else "<u4"
        )
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        chunks = [self._ids[:0]]
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            texts = segments.slice(start, _SEGMENTS_PER_CALL).cast(pa.string())
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        """Return token ids for distinct segments, encoding and caching any cache misses."""
        if self._segments.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent segments tend to be cached early.
            half = len(self._segments) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        input_indices = pc.index_in(self._segments, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(distinct.take(misses))]
        )
        self._segments = pa.concat_arrays([self._segments, distinct.take(misses)])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text. Texts must not be null."""
        if self._cuts:
            utf8 = RaggedArray.from_binary(texts)
            split_points = _find_safe_split_points(utf8)
            segments = (
                RaggedArray(utf8.values, split_points).to_binary().dictionary_encode()
            )
            ids = self._look_up(segments.dictionary).take(segments.indices)
            bounds = ids.offsets.to_numpy()[np.searchsorted(split_points, utf8.bounds)]
        else:
            ids = self._encode_each(texts)
            bounds = ids.offsets.to_numpy()
        return RaggedArray(ids.values.to_numpy(), bounds.astype(np.int64)).ended_with(
            self.end_id
        )
