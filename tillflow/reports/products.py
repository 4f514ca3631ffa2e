"""Product sales reports. `sales` has one row per order line matched to its order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    size,
    trunc,
)

from tillflow.functions.people import UNKNOWN, age_group, to_gender_group
from tillflow.functions.values import count_sum_or_zero, money_sum_or_zero
from tillflow.operators.baskets import (
    find_frequent_itemsets,
    count_baskets_per_item,
    rank_cooccurring_items,
)
from tillflow.operators.sales import with_buyer_attributes
from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import top_per_key
from tillflow.sources.folders import materialize

CATEGORY_PATH = ("sku_category1_id", "sku_category2_id", "sku_category3_id")


def demographic_shares(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Return daily sales counts, shares and amounts by buyer age group, gender and level."""
    dimensions = {
        "age": age_group(col("user_age")),
        "gender": to_gender_group(col("user_gender")),
        "level": coalesce("user_level", lit(UNKNOWN)),
    }
    share = col("sales") / F.sum("sales").over(Window.partitionBy("dt", "dimension"))
    return (
        with_buyer_attributes(sales, users)
        .withColumns(dimensions)
        .unpivot(["dt", "line_amount"], list(dimensions), "dimension", "bucket")
        .groupBy("dt", "dimension", "bucket")
        .agg(
            count("*").alias("sales"), money_sum_or_zero("line_amount").alias("amount")
        )
        .select("dt", "dimension", "bucket", "sales", share.alias("share"), "amount")
    )


def daily_purchases(sales: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate purchases by date, user and SKU, enriched with buyer and catalogue attributes."""
    group_keys = ["dt", "user_id", "sku_id"]
    purchases = (
        sales.filter(isnotnull("user_id") & isnotnull("sku_id"))
        .groupBy(group_keys)
        .agg(
            count_sum_or_zero("sku_num").alias("sku_num"),
            count_distinct("order_id").alias("order_count"),
            money_sum_or_zero("line_amount").alias("order_amount"),
        )
    )
    buyer_cols = ["user_gender", "user_age", "user_level"]
    category_cols = [name for name in skus.columns if name.startswith("sku_category")]
    sku_cols = ["sku_name", "spu_id", "sku_tm_id", *category_cols]
    enriched = skew_join(
        with_buyer_attributes(purchases, users), skus, "sku_id", "left"
    )
    return enriched.select(
        *group_keys, *buyer_cols, *sku_cols, "sku_num", "order_count", "order_amount"
    )


def category_rollup(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Roll up sales, units, amount and distinct buyers at every `depth` of the category tree."""
    per_buyer = (
        skew_join(sales, skus.select("sku_id", *CATEGORY_PATH), "sku_id", "left")
        .groupBy(*CATEGORY_PATH, "user_id")
        .agg(
            count("*").alias("sales"),
            F.sum("sku_num").alias("units"),
            F.sum("line_amount").alias("amount"),
        )
    )
    totals = per_buyer.rollup(*CATEGORY_PATH).agg(
        (len(CATEGORY_PATH) - bit_count(grouping_id())).alias("depth"),
        F.sum("sales").alias("sales"),
        count_sum_or_zero("units").alias("units"),
        money_sum_or_zero("amount").alias("amount"),
        count_distinct("user_id").alias("buyers"),
    )
    return totals.select("depth", *CATEGORY_PATH, "sales", "units", "amount", "buyers")


def province_best_sellers(
    sales: DataFrame, provinces: DataFrame, skus: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` SKUs by units in each known province, breaking ties by amount, then id."""
    totals = (
        sales.filter(isnotnull("sku_id"))
        .groupBy("province_id", "sku_id")
        .agg(
            count_sum_or_zero("sku_num").alias("units"),
            money_sum_or_zero("line_amount").alias("amount"),
        )
    )
    top_skus = top_per_key(
        totals, ["province_id"], top_n, desc("units"), desc("amount"), "sku_id"
    )
    return (
        top_skus.join(provinces, "province_id")
        .join(skus, "sku_id", "left")
        .select(
            "province_id",
            "place",
            "province_name",
            "sku_id",
            "sku_name",
            "units",
            "amount",
        )
    )


def repurchase_rates(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the share of buyers with multiple orders per month, top-level category and brand."""
    brands = skus.select("sku_id", "sku_category1_id", "sku_tm_id").dropna()
    group_keys = ["month_start", "sku_category1_id", "sku_tm_id"]
    return (
        skew_join(sales.filter(isnotnull("user_id")), brands, "sku_id")
        .withColumn("month_start", trunc("dt", "month"))
        .groupBy(*group_keys, "user_id")
        .agg((F.min("order_id") != F.max("order_id")).alias("came_back"))
        .groupBy(group_keys)
        .agg(count("*").alias("buyers"), count_if("came_back").alias("repeat_buyers"))
        .withColumn("rate", col("repeat_buyers") / col("buyers"))
    )


def _build_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct order-SKU pairs as (`basket`, `item`) rows, and the basket count."""
    pairs = lines.select(col("order_id").alias("basket"), col("sku_id").alias("item"))
    basket_items = materialize(pairs.dropna().distinct())
    return basket_items, basket_items.select("basket").distinct().count()


def find_bundle_candidates(
    lines: DataFrame, min_baskets: int = 3, support_denominator: int = 1000
) -> DataFrame:
    """Find SKU itemsets in at least `min_baskets` orders with support >= 1 / `support_denominator`."""
    basket_items, basket_count = _build_baskets(lines)
    itemsets = find_frequent_itemsets(
        basket_items,
        max(
            min_baskets, (basket_count + support_denominator - 1) // support_denominator
        ),
    )
    return itemsets.select(
        col("items").alias("sku_ids"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def find_copurchased_skus(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` SKUs most often ordered with each SKU, with confidence and lift."""
    basket_items, basket_count = _build_baskets(lines)
    counts = count_baskets_per_item(basket_items)
    top_pairs = rank_cooccurring_items(basket_items, top_n).join(
        counts.toDF("item", "own_baskets"), "item"
    )
    pair_stats = skew_join(
        top_pairs, counts.toDF("partner", "partner_baskets"), "partner"
    )
    confidence = col("baskets") / col("own_baskets")
    return pair_stats.select(
        col("item").alias("sku_id"),
        "place",
        col("partner").alias("other_sku_id"),
        "baskets",
        confidence.alias("confidence"),
        (confidence * basket_count / col("partner_baskets")).alias("lift"),
    )
