"""Tokenize mixed Chinese and Latin text using a dictionary of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substr,
    when,
)

from tillflow.relational.joins import skew_join

_TOKEN_RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def _forward_maximum_match(run: Column, vocabulary: Column) -> Column:
    """Segment `run` by repeatedly taking the longest prefix in `vocabulary`, or one character."""

    def make_state(remaining: Column, words: Column) -> Column:
        return struct(remaining.alias("rest"), words.alias("words"))

    def consume_word(acc: Column, _: Column) -> Column:
        remaining = acc["rest"]
        # Among prefixes of the same string, the longest is the lexicographic maximum.
        longest_match = array_max(
            F.filter(vocabulary, lambda word: remaining.startswith(word))
        )
        word = coalesce(longest_match, left(remaining, lit(1)))
        next_state = make_state(
            substr(remaining, length(word) + 1), array_append(acc["words"], word)
        )
        return when(remaining == "", acc).otherwise(next_state)

    initial_state = make_state(run, array().cast("array<string>"))
    return aggregate(split(run, ""), initial_state, consume_word)["words"]


def split_words(df: DataFrame, text: Column, dictionary: DataFrame) -> DataFrame:
    """Tokenize `text` and explode each row into one row per lowercase `word`.

    Chinese is segmented by forward maximum matching against the dictionary's `word` column, so a
    compound such as "phone case" does not match "phone". Each distinct character run is segmented
    once. Its candidate words are joined to the dictionary, which therefore need not fit in memory.
    """
    run = col("run")
    runs = df.withColumn(
        "run", explode(regexp_extract_all(lower(text), lit(_TOKEN_RUN_PATTERN), 0))
    )
    max_word_length = dictionary.agg(F.max(length("word"))).first()[0] or 1
    candidates = (
        runs.select("run")
        .filter(run.rlike(r"\p{IsHan}"))
        .distinct()
        .withColumn("start", explode(sequence(lit(1), length(run))))
        .withColumn("length", explode(sequence(lit(1), lit(max_word_length))))
        .withColumn("word", substr(run, "start", "length"))
    )
    joined = skew_join(
        candidates, dictionary.selectExpr("word", "word AS entry"), "word", "left"
    )
    run_words = joined.groupBy("run").agg(collect_set("entry").alias("known"))
    run_words = run_words.select(
        "run", _forward_maximum_match(run, col("known")).alias("words")
    )
    words = explode(coalesce("words", array("run"))).alias("word")
    return skew_join(runs, run_words, "run", "left").select(*df.columns, words)
