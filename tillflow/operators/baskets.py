"""Exact market-basket mining over distinct (`basket`, `item`) rows, for baskets of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import top_per_key
from tillflow.sources.folders import Folder, materialize, temporary_folder

# Approximate number of items per chunk when self-joining a basket.
BASKET_CHUNK_SIZE = 32
MIN_SHARED_BASKETS = 2


def count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each `item`."""
    return basket_items.groupBy("item").agg(count("*").alias("baskets"))


def _filter_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    frequent_items = count_baskets_per_item(basket_items).filter(
        col("baskets") >= min_baskets
    )
    return skew_join(basket_items, frequent_items, "item", "left_semi")


def pair_basket_chunks(
    basket_items: DataFrame, slab_items: int = BASKET_CHUNK_SIZE
) -> DataFrame:
    """Split each `basket` into chunks and return every chunk pair as `items` and `partners`.

    Their cross products cover all ordered item pairs without a row or task holding a whole basket.
    """
    chunk_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / slab_items).alias("slabs")
    )
    chunks = (
        skew_join(basket_items, chunk_counts, "basket")
        .groupBy("basket", "slabs", pmod(xxhash64("item"), "slabs").alias("slab"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    replicated_chunks = chunks.withColumn(
        "slab", explode(sequence(lit(0), col("slabs") - 1))
    )
    partner_chunks = chunks.select("basket", "slab", col("items").alias("partners"))
    return replicated_chunks.join(partner_chunks, ["basket", "slab"]).select(
        "basket", "items", "partners"
    )


def _extend_itemsets(
    extensions: DataFrame, min_baskets: int, slab_items: int, temp_dir: Folder
) -> Iterator[DataFrame]:
    """Yield frequent itemsets level by level, as a `prefix`, last `item` and `baskets` count.

    In `extensions`, `basket` is a struct of the basket `id` and a `prefix` it contains. `item` is
    an item in that basket that sorts after the prefix and forms a frequent itemset with it.
    """
    while True:
        chunk_pairs = pair_basket_chunks(extensions, slab_items).filter(
            "array_min(items) < array_max(partners)"
        )
        candidates = (
            materialize(chunk_pairs, temp_dir)
            .withColumn("earlier", explode("items"))
            .withColumn("item", explode("partners"))
            .filter("earlier < item")
            .withColumn("prefix", array_append("basket.prefix", col("earlier")))
            .select("basket.id", "prefix", "item")
        )
        support_counts = candidates.groupBy("prefix", "item").agg(
            count("*").alias("baskets")
        )
        frequent_itemsets = materialize(
            support_counts.filter(col("baskets") >= min_baskets), temp_dir
        )
        yield frequent_itemsets
        if frequent_itemsets.isEmpty():
            return
        frequent_candidates = skew_join(
            candidates, frequent_itemsets, ["prefix", "item"], "left_semi"
        )
        extensions = frequent_candidates.select(
            struct("id", "prefix").alias("basket"), "item"
        )


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, slab_items: int = BASKET_CHUNK_SIZE
) -> DataFrame:
    """Find all sets of two or more `items` with support (`baskets`) of at least `min_baskets`.

    Each iteration grows itemsets by one item, joining frequent ones that differ only in their last
    item. Cost therefore scales with the frequent itemsets rather than all subsets of a basket.
    Pairs are generated in chunks, so no row or task holds a whole basket.
    """
    empty_prefix = F.slice(array("item"), 1, 0).alias("prefix")
    basket_key = struct(col("basket").alias("id"), empty_prefix).alias("basket")
    extensions = _filter_frequent_items(basket_items, min_baskets).select(
        basket_key, "item"
    )
    with temporary_folder(basket_items.sparkSession) as temp_dir:
        itemsets = reduce(
            DataFrame.union,
            _extend_itemsets(extensions, min_baskets, slab_items, temp_dir),
        )
        items = array_append("prefix", col("item")).alias("items")
        return materialize(itemsets.select(items, "baskets"))


def rank_cooccurring_items(
    basket_items: DataFrame, top_n: int, slab_items: int = BASKET_CHUNK_SIZE
) -> DataFrame:
    """Rank each `item`'s `partner` items by number of shared `baskets`, requiring at least two.

    `place` is the rank from 1 to `top_n`, with ties broken by lowest partner. Identical chunk pairs
    are merged first and counts are aggregated map-side, so catalogue size bounds the shuffle.
    """
    pair_counts = (
        pair_basket_chunks(
            _filter_frequent_items(basket_items, MIN_SHARED_BASKETS), slab_items
        )
        .groupBy("items", "partners")
        .count()
        .withColumn("a", explode("items"))
        .withColumn("b", explode("partners"))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("baskets"))
        .filter(col("baskets") >= MIN_SHARED_BASKETS)
    )
    cooccurrences = pair_counts.select(
        stack(lit(2), "a", "b", "b", "a").alias("item", "partner"), "baskets"
    )
    return top_per_key(cooccurrences, ["item"], top_n, desc("baskets"), "partner")
