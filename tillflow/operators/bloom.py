"""A Bloom filter stored as a table of 64-bit words, so it can scale beyond a single machine.

Each value sets a few bits in a single word (a blocked Bloom filter), so a lookup takes one join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tillflow.relational.joins import skew_join

# Three bytes per value give a false positive rate of about 0.1%.
BITS_PER_VALUE = 24
_NUM_HASHES = 7
_WORD_BITS = 64


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), lit(num_words))


def _bit_mask(column: str) -> Column:
    positions = [
        pmod(xxhash64(column, lit(n)), lit(_WORD_BITS)) for n in range(_NUM_HASHES)
    ]
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of a column's non-null values: `word` index, `bits`, `words` count."""
    values = df.select(column).dropna().distinct()
    num_words = values.count() * BITS_PER_VALUE // _WORD_BITS + 1
    bits = bit_or(_bit_mask(column)).alias("bits")
    bloom_filter = values.groupBy(_word_index(column, num_words).alias("word")).agg(
        bits
    )
    return bloom_filter.withColumn("words", lit(num_words).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a membership flag as `output_col`, with rare false positives and no false negatives."""
    first_row = bloom_filter.select("words").first()
    indexed_df = df.withColumn(
        "word", _word_index(column, first_row.words if first_row else 1)
    )
    mask = _bit_mask(column)
    might_contain = isnotnull(column) & col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return skew_join(indexed_df, bloom_filter, "word", "left").select(
        *df.columns, might_contain.alias(output_col)
    )
