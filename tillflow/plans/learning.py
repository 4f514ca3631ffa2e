"""Plans that train machine learning models on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.times import start_of_day
from tillflow.models.abuse import (
    aggregate_device_behaviour,
    score_abuse,
    score_anomalies,
)
from tillflow.models.forecast import forecast_week, build_hourly_history
from tillflow.models.recommendations import recommend_skus
from tillflow.models.retention import predict_churn, predict_repeat_orders
from tillflow.models.segments import cluster_buyers
from tillflow.plans.shop import REPORT_DAY, Shop
from tillflow.reports.buyers import buyer_summary
from tillflow.sources.folders import create_scratch_folder


def coupon_abuse_model(
    spark: SparkSession, data_dir: str, test_from: str = "2019-03-18", report: str = ""
) -> DataFrame:
    """Predict each device's coupon abuse probability, training on earlier manual review labels.

    Test set metrics are appended to the Parquet table at `report` (scratch space by default).
    The test AUC is also attached to the result as metadata on the `score` column.
    """
    shop = Shop(spark, data_dir)
    features = aggregate_device_behaviour(shop.startups(), shop.events())
    model = score_abuse(features, shop.device_reviews(), start_of_day(test_from))
    model.quality().write.mode("append").parquet(
        report or create_scratch_folder(spark, "model-quality")
    )
    return model.scores.withMetadata("score", {"test_auc": model.test_auc})


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each device's behaviour."""
    return score_anomalies(Shop(spark, data_dir).events())


def device_churn_model(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY
) -> DataFrame:
    """Predict each device's probability of not launching the app in the week from `cutoff`."""
    return predict_churn(Shop(spark, data_dir).startups(), cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY
) -> DataFrame:
    """Predict each buyer's probability of ordering again in the week from `cutoff`."""
    shop = Shop(spark, data_dir)
    return predict_repeat_orders(shop.orders(), shop.events(), cutoff)


def sku_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY, places: int = 10
) -> DataFrame:
    """Recommend SKUs each buyer has not yet bought, based on all purchases before `cutoff`."""
    history = (
        Shop(spark, data_dir).sales().filter(col("create_time") < start_of_day(cutoff))
    )
    return recommend_skus(history, places)


def buyer_clusters(spark: SparkSession, data_dir: str, clusters: int = 5) -> DataFrame:
    """Cluster buyers into segments by recency, order count and spend."""
    return cluster_buyers(buyer_summary(Shop(spark, data_dir).orders()), clusters)


def hourly_kpi_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = REPORT_DAY
) -> DataFrame:
    """Forecast hourly active devices and order amount for the week from `cutoff`."""
    shop = Shop(spark, data_dir)
    return forecast_week(
        build_hourly_history(shop.startups(), shop.orders(), cutoff), cutoff
    )
