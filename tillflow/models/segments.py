"""Buyer segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tillflow.models.training import standardize_features

RFM_COLUMNS = ("recency_days", "orders", "amount")


def cluster_buyers(
    buyers: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add `cluster_id` to a buyer summary using log-transformed, standardized `RFM_COLUMNS`."""
    if buyers.count() < 2:
        return buyers.withColumn("cluster_id", lit(0))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(array(standardize_features(buyers, log_features)))
    )
    # Initial centroids are sampled per partition, so fix partitioning and order for reproducibility.
    partitioned_df = features_df.repartition(
        buyers.sparkSession.sparkContext.defaultParallelism, "user_id"
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=1e-2, predictionCol="cluster_id"
    )
    return (
        k_means.fit(partitioned_df.sortWithinPartitions("user_id"))
        .transform(features_df)
        .drop("features")
    )
