"""Tests that evaluate the ML jobs on held-out data and check for temporal data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    SALE_DAY,
    assert_same_rows,
    timestamp_at,
    make_df,
    epoch_ms_at,
    rows,
)
from tillflow.models.abuse import aggregate_device_behaviour, score_abuse
from tillflow.models.forecast import forecast_week, build_hourly_history
from tillflow.models.recommendations import rank_unpurchased_skus, fit_preferences
from tillflow.models.retention import predict_churn, predict_repeat_orders
from tillflow.plans import learning
from tillflow.plans.shop import Shop

WEEK_END_MS = epoch_ms_at(7 * 86_400)


def auc(score_labels: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    positive = np.array([score for score, label in score_labels if label])[:, None]
    negative = np.array([score for score, label in score_labels if not label])
    return float(np.mean((positive > negative) + 0.5 * (positive == negative)))


def calibration_bias(score_labels: list[tuple[float, bool]]) -> float:
    """Return the absolute difference between mean predicted probability and the positive rate."""
    return abs(float(np.mean([score - label for score, label in score_labels])))


def test_abuse_model_meets_auc_threshold_on_test_split(spark, large_shop, tmp_path):
    scores = rows(
        learning.coupon_abuse_model(spark, large_shop.folder, report=str(tmp_path))
    )
    labels = dict(large_shop.rows("SELECT mid, is_abuse FROM device_reviews"))
    devices = large_shop.rows(
        "SELECT mid FROM startup_logs UNION SELECT mid FROM event_logs"
    )

    assert [mid for mid, _, _ in scores] == [
        mid for (mid,) in devices if mid is not None
    ]
    assert all(0 <= score <= 1 for _, _, score in scores)
    assert all(
        (split == "unreviewed") == (mid not in labels) for mid, split, _ in scores
    )
    score_labels = [
        (score, labels[mid]) for mid, split, score in scores if split == "test"
    ]
    assert auc(score_labels) >= 0.85
    reported_metrics = rows(
        spark.read.parquet(str(tmp_path)), "test_devices", "test_auc"
    )
    assert reported_metrics == [
        (len(score_labels), pytest.approx(auc(score_labels), abs=1e-3))
    ]


def test_abuse_scores_are_independent_of_test_labels(spark, sample_shop):
    shop = Shop(spark, sample_shop.folder)
    test_start = timestamp_at(14 * 86_400)
    features_df = aggregate_device_behaviour(shop.startups(), shop.events())
    reviews_df = shop.device_reviews()
    is_test = (col("reviewed_at") >= test_start).cast("int")
    flipped_df = reviews_df.withColumn("is_abuse", F.abs(col("is_abuse") - is_test))

    original, flipped = (
        score_abuse(features_df, df, test_start) for df in (reviews_df, flipped_df)
    )

    assert rows(original.scores) == rows(flipped.scores)
    assert original.test_auc + flipped.test_auc == pytest.approx(1)


def test_abuse_scores_are_constant_with_single_class_labels(spark, rough_shop):
    shop = Shop(spark, rough_shop.folder)
    negatives_df = shop.device_reviews().filter("is_abuse = 0")
    result = score_abuse(
        aggregate_device_behaviour(shop.startups(), shop.events()),
        negatives_df,
        timestamp_at(10**7),
    )
    assert len(set(rows(result.scores, "score"))) == 1
    assert result.test_auc is None


def test_anomaly_scores_detect_abusers_without_labels(spark, large_shop):
    scores = rows(learning.device_anomaly_scores(spark, large_shop.folder))
    labels = dict(large_shop.rows("SELECT mid, is_abuse FROM device_reviews"))
    expected_features = large_shop.rows("""
        -- uses: distinct_events
        SELECT mid, count(*), count(DISTINCT uid), count(*) FILTER (evid = 'coupon') / count(*),
               count(*) FILTER (evid = 'clickItem') / count(*)
        FROM distinct_events WHERE mid IS NOT NULL GROUP BY mid""")

    assert_same_rows([row[:-1] for row in scores], expected_features)
    assert (
        auc([(row[-1], labels[row[0]]) for row in scores if row[0] in labels]) >= 0.75
    )


def test_repeat_purchase_model_predicts_the_following_week(spark, large_shop):
    predictions = rows(learning.repeat_purchase_model(spark, large_shop.folder))
    buyers = large_shop.rows(
        """
        -- uses: current_orders
        SELECT user_id, count(*) FILTER (create_date < '2019-03-04') AS past,
               bool_or(create_date BETWEEN '2019-03-04' AND '2019-03-10')
        FROM current_orders WHERE user_id IS NOT NULL GROUP BY user_id HAVING past > 0"""
    )
    score_labels = [
        (row[-1], buyer[-1]) for row, buyer in zip(predictions, buyers, strict=True)
    ]

    assert [row[:-1] for row in predictions] == [buyer[:-1] for buyer in buyers]
    assert auc(score_labels) >= 0.62
    assert calibration_bias(score_labels) <= 0.1


@pytest.mark.parametrize(
    "predict",
    [
        lambda startups, events, orders: predict_churn(startups, "2019-03-04"),
        lambda startups, events, orders: predict_repeat_orders(
            orders, events, "2019-03-04"
        ),
        lambda startups, events, orders: forecast_week(
            build_hourly_history(startups, orders, "2019-03-04"), "2019-03-04"
        ),
    ],
    ids=["churn", "repeat_orders", "forecast"],
)
def test_predictions_use_only_data_before_cutoff(spark, sample_shop, predict):
    shop = Shop(spark, sample_shop.folder)
    before_cutoff = col("ts") < epoch_ms_at(0)
    past_orders_df = shop.orders().filter(col("create_time") < SALE_DAY)

    with_future_df = predict(shop.startups(), shop.events(), shop.orders())
    past_only_df = predict(
        shop.startups().filter(before_cutoff),
        shop.events().filter(before_cutoff),
        past_orders_df,
    )

    assert rows(with_future_df) == rows(past_only_df)


def get_purchases_by_buyer(shop, condition: str) -> dict[str, set[str]]:
    purchases = defaultdict(set)
    for user, sku in shop.rows(f"""
            -- uses: sold_lines
            SELECT user_id, sku_id FROM sold_lines
            WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND {condition}"""):
        purchases[user].add(sku)
    return purchases


def get_validated_recommendations(spark, shop) -> dict[str, list[str]]:
    """Return each buyer's ranked SKUs, checking count, order and that none is already purchased."""
    history = get_purchases_by_buyer(shop, "dt < '2019-03-04'")
    catalogue = set().union(*history.values())
    recs = defaultdict(list)
    for user, *entry in rows(learning.sku_recommendations(spark, shop.folder)):
        recs[user].append(entry)
    assert set(recs) <= set(history)
    for user, purchased in history.items():
        ranks, skus, scores = zip(*recs[user]) if recs[user] else ((), (), ())
        assert list(ranks) == list(
            range(1, min(10, len(catalogue) - len(purchased)) + 1)
        )
        assert len(catalogue.intersection(skus) - purchased) == len(skus)
        assert list(scores) == sorted(scores, reverse=True)
    return {user: [sku for _, sku, _ in entries] for user, entries in recs.items()}


def test_recommendations_meet_hit_rate_and_coverage_thresholds(spark, large_shop):
    recommended = get_validated_recommendations(spark, large_shop)
    history = get_purchases_by_buyer(large_shop, "dt < '2019-03-04'")
    holdout = get_purchases_by_buyer(large_shop, "dt >= '2019-03-04'")
    buyer_counts = Counter(sku for purchased in history.values() for sku in purchased)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        u: [s for s in best_sellers if s not in purchased][:10]
        for u, purchased in history.items()
    }

    def count_hits(recs: dict[str, list[str]]) -> int:
        return sum(
            bool(holdout[user].intersection(skus)) for user, skus in recs.items()
        )

    assert count_hits(recommended) >= 0.8 * count_hits(baseline)
    assert len(set().union(*recommended.values())) >= 100


def test_recommendation_scores_match_brute_force_top_k(spark):
    rng = np.random.default_rng(0)
    purchases = {
        (f"u{n % 200}", f"s{sku % 400}") for n, sku in enumerate(rng.zipf(1.2, 3000))
    }
    purchases |= {("reseller", f"s{sku}") for sku in range(300)}
    fitted = fit_preferences(
        make_df(spark, "user_id string, sku_id string", sorted(purchases))
    )
    pairs_df = fitted.buyers.drop("count").crossJoin(fitted.skus)
    predictions = rows(
        fitted.model.transform(pairs_df), "user_id", "sku_id", "prediction"
    )
    candidate_scores = defaultdict(list)
    recommended_scores = defaultdict(list)
    for user, sku, score in predictions:
        if (user, sku) not in purchases:
            candidate_scores[user].append(max(score, 0))
    for user, _, _, score in rows(rank_unpurchased_skus(fitted, 3)):
        recommended_scores[user].append(score)

    assert len(candidate_scores) == 201
    for user, scores in candidate_scores.items():
        assert recommended_scores[user] == pytest.approx(
            sorted(scores, reverse=True)[:3], abs=1e-4
        )


def test_buyers_with_few_unpurchased_skus_get_fewer_recommendations(spark, rough_shop):
    assert min(map(len, get_validated_recommendations(spark, rough_shop).values())) < 10


def test_clusters_are_compact_and_deterministic(spark, large_shop):
    clustered = rows(learning.buyer_clusters(spark, large_shop.folder))
    summary = large_shop.rows("-- uses: buyer_summary\nSELECT * FROM buyer_summary")
    points = np.log1p(
        np.maximum(np.array([row[1:4] for row in clustered], dtype=float), 0)
    )
    points /= points.std(axis=0)
    labels = np.array([row[4] for row in clustered])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert [row[:4] for row in clustered] == summary
    assert set(labels) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * points.var(
        axis=0
    ).sum() * len(points)
    assert rows(learning.buyer_clusters(spark, large_shop.folder)) == clustered


def test_forecast_uses_full_history(spark, rough_shop):
    shop = Shop(spark, rough_shop.folder)
    cutoff = "2019-06-03"
    full_history_forecast, recent_history_forecast = (
        rows(
            forecast_week(build_hourly_history(startups, shop.orders(), cutoff), cutoff)
        )
        for startups in (
            shop.startups(),
            shop.startups().filter(col("ts") > epoch_ms_at(-30 * 86_400)),
        )
    )
    assert full_history_forecast != recent_history_forecast
    assert {metric for metric, _, value in full_history_forecast if value > 0} == {
        "dau",
        "order_amount",
    }
