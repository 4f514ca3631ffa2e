"""Supervised and unsupervised scoring of devices for coupon abuse."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from tillflow.functions.times import HOUR_MS, floor_div
from tillflow.models.training import (
    SCORE_DIGITS,
    area_under_roc,
    fit_logistic_scorer,
    standardize_features,
)
from tillflow.operators.logs import CART, CLICK, COUPON, deduplicate_logs
from tillflow.sources.folders import materialize

logger = logging.getLogger(__name__)

# Pseudo-count of events used to smooth each device's shares towards the mean across devices.
PRIOR_EVENTS = 10


@dataclass(frozen=True)
class AbuseScores:
    """Each device's `score` and `split_name`, and the model's ROC AUC on the test split."""

    scores: DataFrame
    test_auc: float | None

    def quality(self) -> DataFrame:
        """Return one row with the `train_devices` and `test_devices` counts and `test_auc`."""
        split_counts = [
            count_if(col("split_name") == split).alias(f"{split}_devices")
            for split in ("train", "test")
        ]
        return self.scores.agg(*split_counts).withColumn(
            "test_auc", lit(self.test_auc).cast("double")
        )


def aggregate_device_behaviour(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Count activity per device, pre-aggregating by account and hour to keep groups small."""
    evid = col("evid")
    columns = ["mid", "uid", floor_div("ts", HOUR_MS).alias("hour")]
    logs = deduplicate_logs(
        events, *columns, "evid", lit(False).alias("is_launch")
    ).union(deduplicate_logs(startups, *columns, lit(None), lit(True)))
    count_conditions = {
        "launches": col("is_launch"),
        "events": ~col("is_launch"),
        "coupons": evid == COUPON,
        "clicks": evid == CLICK,
        "carts": evid == CART,
    }
    visits = materialize(
        logs.filter(isnotnull("mid"))
        .groupBy("mid", "uid", "hour")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn("claims", isnotnull("uid") & (col("coupons") > 0))
    )
    totals = visits.groupBy("mid").agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        count("*").alias("visits"),
        count_if(col("claims") & (col("clicks") == 0)).alias("blind_visits"),
        count_distinct("uid").alias("accounts"),
    )
    hourly_peaks = (
        visits.groupBy("mid", "hour")
        .agg(count("uid").alias("accounts"), count_if("claims").alias("claimants"))
        .groupBy("mid")
        .agg(
            F.max("accounts").alias("peak_accounts"),
            F.max("claimants").alias("peak_claimants"),
        )
    )
    return totals.join(hourly_peaks, "mid")


def _abuse_features() -> list[Column]:
    count_columns = [
        "launches",
        "events",
        "coupons",
        "accounts",
        "peak_accounts",
        "peak_claimants",
    ]
    return [
        *[log1p(name) for name in count_columns],
        *[col(name) / (col("events") + 2) for name in ("coupons", "clicks", "carts")],
        col("blind_visits") / (col("visits") + 1),
        log1p("blind_visits"),
    ]


def score_abuse(
    behaviour: DataFrame, reviews: DataFrame, test_start: datetime
) -> AbuseScores:
    """Train on reviews before `test_start`, score all devices and evaluate on the other reviews."""
    reviewed_at = col("reviewed_at")
    split = col("split_name")
    split_name = (
        when(reviewed_at.isNull(), "unreviewed")
        .when(reviewed_at < test_start, "train")
        .otherwise("test")
    )
    labelled = behaviour.join(reviews, "mid", "left")
    devices = materialize(labelled.withColumn("split_name", split_name))
    score = fit_logistic_scorer(
        devices.filter(split == "train"), _abuse_features(), col("is_abuse")
    )
    scored = devices.withColumn("score", score)
    test_auc = area_under_roc(scored.filter(split == "test"), "score", "is_abuse")
    logger.info("area under the ROC curve on the test devices: %s", test_auc)
    return AbuseScores(scored.select("mid", "split_name", "score"), test_auc)


def score_anomalies(events: DataFrame) -> DataFrame:
    """Score each device by the Euclidean norm of its standardized features.

    The features are its event count, account count, and coupon and click shares. Shares are
    smoothed so that a device does not look anomalous just because it has few events.
    """
    event_count = col("events")
    devices = materialize(
        deduplicate_logs(events.filter(isnotnull("mid")), "mid", "uid", "evid")
        .groupBy("mid")
        .agg(
            count("*").alias("events"),
            count_distinct("uid").alias("accounts"),
            count_if(col("evid") == COUPON).alias("coupons"),
            count_if(col("evid") == CLICK).alias("clicks"),
        )
    )
    shares = {
        "coupon_share": col("coupons") / event_count,
        "click_share": col("clicks") / event_count,
    }
    mean_shares = devices.agg(*[avg(share) for share in shares.values()]).first()
    smoothed = [
        (share * event_count + PRIOR_EVENTS * (mean_share or 0.0))
        / (event_count + PRIOR_EVENTS)
        for share, mean_share in zip(shares.values(), mean_shares, strict=True)
    ]
    z_scores = standardize_features(
        devices, [log1p(event_count), log1p("accounts"), *smoothed]
    )
    distance = sqrt(sum((z_score**2 for z_score in z_scores), lit(0.0)))
    scored = devices.withColumns({**shares, "score": F.round(distance, SCORE_DIGITS)})
    return scored.drop("coupons", "clicks")
