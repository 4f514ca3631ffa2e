"""Tokenize batches of text into dictionary-encoded words, processing each distinct word once."""

from __future__ import annotations

import string
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillflow.llm.arrays import RaggedArray, lengths_to_bounds, mix64


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a lookup table, indexed by byte value, that is True for the ASCII `characters`."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


_NOT_SPACE = ~build_byte_mask(string.whitespace)
_LETTER_OR_DIGIT = build_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)

# Texts with only ASCII and Latin-1 letters are already normalized and have no non-ASCII separators.
_NON_LATIN = r"[^\x00-\x7F\xC0-\xD6\xD8-\xF6\xF8-\xFF]"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPT = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


class TokenizedTexts(NamedTuple):
    """Distinct UTF-8 words (`spellings`) and one row of indices into them per text (`codes`)."""

    spellings: np.ndarray
    codes: RaggedArray

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.spellings), np.uint64, len(self.spellings)
        )

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text, in order."""
        return RaggedArray(self.spelling_hashes()[self.codes.values], self.codes.bounds)


def _tokenize(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    data, bounds = RaggedArray.from_binary(texts)
    in_word = word_byte_mask[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = (
        RaggedArray(data[in_word], lengths_to_bounds(ends + 1 - starts))
        .to_binary()
        .dictionary_encode()
    )
    codes = RaggedArray(words.indices.to_numpy(), np.searchsorted(starts, bounds))
    return TokenizedTexts(words.dictionary.to_numpy(zero_copy_only=False), codes)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization."""
    return _tokenize(texts, _NOT_SPACE)


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    return _tokenize(pc.ascii_lower(texts), _NOT_SPACE)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric tokens after Unicode normalization and case folding.

    Each Chinese or Japanese character is a separate token.
    """
    has_non_latin = pc.match_substring_regex(texts, _NON_LATIN)
    if has_non_latin.true_count:
        normalized = [
            normalize("NFKC", text).casefold()
            for text in texts.filter(has_non_latin).to_pylist()
        ]
        cleaned = pc.replace_substring_regex(
            pa.array(normalized, texts.type), _NON_ASCII_SEPARATOR, " "
        )
        cleaned = pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT, r" \1 ")
        texts = pc.replace_with_mask(texts, has_non_latin, cleaned)
    return _tokenize(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), _LETTER_OR_DIGIT
    )


def extend_hashes(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix64(ngram_hashes) + word_hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete window of `n` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = extend_hashes(
            ngram_hashes, word_hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes
