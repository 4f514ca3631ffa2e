"""Helpers for building small document tables. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import make_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    row_key document score size node key block ids start end spans leaks kept tail place queue
    n_tokens training tuning toxic count first digest
""".split()

_SYLLABLES = "ka lo mi ru te sa no vi pe du zo ha é ün".split()


def words(seed: int, num_words: int) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    """Generate random text in eight-word sentences."""
    tokens = words(seed, num_words)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


# Nulls in every column, empty and very long texts, a duplicate row, and an id with two texts.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \n\t ", "web"),
    (4, "one", "books"),
    (5, random_text(5, 60_000), "web"),
    (6, "x" * 50_000, "web"),
    (7, "Ünï çode 😀 漢字。 İ ß\x00 <|endoftext|> it's\r\n\n end ", ""),
    (8, random_text(8, 40), "books"),
    (8, random_text(8, 40), "books"),
    (9, random_text(9, 30), "web"),
    (9, random_text(10, 30), "web"),
    (None, random_text(11, 30), None),
    (None, None, None),
    (-(2**63), random_text(12, 30), "web"),
    (2**63 - 1, random_text(13, 30), "web"),
]


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]), adding `n_chars` and conflicting columns."""
    docs = make_df(spark, "doc_id bigint, text string, source string", records)
    conflicting_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        {"n_chars": length("text").cast("bigint"), **conflicting_columns}
    )
