"""Tokenize product names and keywords for search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)

_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
_WORD_OR_HAN_CHARACTER = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
_OVERLAPPING_HAN_PAIR = r"(?=(\p{IsHan}{2}))"


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens (maximal runs of Unicode letters or decimal digits)."""
    return transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lambda token: lower(token)
    )


def has_all_tokens(text: Column | str, keyword: str) -> Column:
    """Return true if the text contains every keyword token, or if the keyword has no tokens."""
    text_tokens = tokens(coalesce(text, lit("")))
    return size(array_except(tokens(lit(keyword)), text_tokens)) == 0


def search_terms(text: Column | str) -> Column:
    """Extract terms for relevance ranking: lowercase words plus Chinese unigrams and bigrams.

    Chinese has no spaces between words. Overlapping bigrams match words without a dictionary,
    and unigrams allow partial matches.
    """
    lowered = lower(text)
    return concat(
        regexp_extract_all(lowered, lit(_WORD_OR_HAN_CHARACTER), 0),
        regexp_extract_all(lowered, lit(_OVERLAPPING_HAN_PAIR), 1),
    )
