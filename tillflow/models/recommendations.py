"""Recommend SKUs using collaborative filtering on purchase history."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    greatest,
    inline,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    xxhash64,
)

from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import with_global_row_number
from tillflow.relational.ranking import top_per_key
from tillflow.sources.folders import materialize, create_scratch_folder

# Most buyers purchase only a few SKUs, so use a low rank and strong regularization.
FACTORS = 16
PENALTY = 3.0
CONFIDENCE = 20.0
PASSES = 6

# Factors are single precision, and their least significant bits can differ between runs.
_SCORE_DIGITS = 4
_BAND_RATIO = 16


class PreferenceModel(NamedTuple):
    """An ALS `model` that scores a SKU for a buyer, given their `item` and `user` indices.

    `buyers` and `skus` map ids to those indices and include a purchase `count`. `owned` holds
    the purchased (`user`, `item`) pairs.
    """

    model: ALSModel
    buyers: DataFrame
    skus: DataFrame
    owned: DataFrame


def _build_id_index(purchases: DataFrame, key: str, index_column: str) -> DataFrame:
    """Return each distinct `key` with a unique index in `index_column` and its purchase `count`."""
    hash_bucket = pmod(xxhash64(key), lit(997))
    return materialize(
        with_global_row_number(
            purchases.groupBy(key).count(), hash_bucket, key, index_column
        )
    )


def _scale_item_factors(model: ALSModel, weights: DataFrame) -> ALSModel:
    """Return a saved copy of the model with the factors of each item `id` scaled by `weight`."""
    scaled = transform(
        "features", lambda factor: (factor * col("weight")).cast("float")
    )
    factors = model.itemFactors.join(weights, "id").select(
        "id", scaled.alias("features")
    )
    path = f"{create_scratch_folder(weights.sparkSession, 'preferences')}/model"
    model.save(path)
    factors.write.mode("overwrite").parquet(f"{path}/itemFactors")
    return ALSModel.load(path)


def fit_preferences(purchases: DataFrame, seed: int = 7) -> PreferenceModel:
    """Fit a preference model on a non-empty set of distinct (`user_id`, `sku_id`) pairs.

    The purchase matrix is factorized with implicit-feedback alternating least squares
    (Hu, Koren and Volinsky, 2008), which avoids enumerating SKU pairs. A score is the fitted
    preference times the square root of the share of buyers who purchased the SKU. That weight is
    applied to the item factors, so the model's top-k search ranks the catalogue by final score.
    """
    buyers = _build_id_index(purchases, "user_id", "user")
    skus = _build_id_index(purchases, "sku_id", "item")
    indexed_purchases = skew_join(
        skew_join(purchases, buyers, "user_id"), skus, "sku_id"
    )
    ratings = materialize(
        indexed_purchases.select("user", "item", lit(1.0).alias("rating"))
    )
    als = ALS(
        rank=FACTORS,
        regParam=PENALTY,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        maxIter=PASSES,
        seed=seed,
    )
    model = als.setNumBlocks(
        purchases.sparkSession.sparkContext.defaultParallelism
    ).fit(ratings)
    popularity = skus.select("item", sqrt(col("count") / buyers.count())).toDF(
        "id", "weight"
    )
    return PreferenceModel(
        _scale_item_factors(model, popularity), buyers, skus, ratings
    )


def rank_unpurchased_skus(preferences: PreferenceModel, top_k: int) -> DataFrame:
    """Return the `top_k` unpurchased SKUs by `score` for each `user_id`.

    Candidates are over-fetched to allow for filtering out purchased SKUs. Buyers are bucketed by
    purchase count, so one reseller does not inflate the candidate count for everyone else.
    """
    model, buyers, skus, purchased = preferences
    num_skus = skus.count()
    banded_buyers = buyers.withColumn(
        "band", ceil(log(float(_BAND_RATIO), col("count") + 0.5))
    )
    band_recommendations = [
        model.recommendForUserSubset(
            banded_buyers.filter(col("band") == band),
            min(_BAND_RATIO**band + top_k, num_skus),
        )
        for band in banded_buyers.agg(collect_set("band")).first()[0]
    ]
    candidates = reduce(DataFrame.union, band_recommendations).select(
        "user", inline("recommendations")
    )
    unpurchased = skew_join(
        candidates.join(purchased, ["user", "item"], "left_anti"), skus, "item"
    )
    scored = unpurchased.withColumn(
        "score", F.round(greatest("rating", lit(0.0)), _SCORE_DIGITS)
    )
    top_skus = top_per_key(scored, ["user"], top_k, desc("score"), "sku_id").join(
        buyers, "user"
    )
    return top_skus.select("user_id", "place", "sku_id", "score")


def recommend_skus(sales: DataFrame, top_k: int = 10, seed: int = 7) -> DataFrame:
    """Recommend up to `top_k` unpurchased SKUs for each buyer."""
    purchases = materialize(sales.select("user_id", "sku_id").dropna().distinct())
    if purchases.isEmpty():
        return purchases.selectExpr("user_id", "1 AS place", "sku_id", "0D AS score")
    return rank_unpurchased_skus(fit_preferences(purchases, seed), top_k)
