"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

_KEY_HASH = "_key_hash"


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join where `skewed_df` may have hot keys.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle. If one side was just grouped by the join key, Spark reuses its
    partitioning and the hot key stays in one task. Adding the key's hash to the join condition
    forces a shuffle on both sides without changing the result. Spark still broadcasts
    `lookup_df` when runtime statistics show it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Cast both sides to the same types, since equal numbers of different widths hash differently.
    dtypes = dict(skewed_df.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(dtypes[key]) for key in join_keys])
    left, right = (df.withColumn(_KEY_HASH, key_hash) for df in (skewed_df, lookup_df))
    return left.join(right, [*join_keys, _KEY_HASH], how).drop(_KEY_HASH)
