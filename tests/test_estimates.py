"""Tests that compare sketch-based approximate plans with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from tests.support import ShopData, rows
from tillflow.operators.bloom import build_bloom_filter, probe_bloom_filter
from tillflow.plans import estimates
from tillflow.plans.streams import approx_hourly_active_devices
from tillflow.reports.estimates import estimate_heavy_hitters


@pytest.fixture(params=["large_shop", "rough_shop"])
def shop(request) -> ShopData:
    return request.getfixturevalue(request.param)


def close_to(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_hourly_device_and_account_counts_are_within_tolerance(spark, shop):
    exact = shop.rows("""
        SELECT epoch_ms(ts)::DATE, strftime(epoch_ms(ts), '%H'), count(*),
               count(DISTINCT mid), count(DISTINCT uid)
        FROM event_logs GROUP BY ALL""")
    expected = [(*row[:3], *map(close_to, row[3:])) for row in exact]
    assert rows(approx_hourly_active_devices(spark, shop.folder)) == expected


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, shop):
    daily_amounts = shop.rows("""
        -- uses: current_orders
        SELECT create_date, list(total_amount ORDER BY total_amount)
        FROM current_orders WHERE total_amount IS NOT NULL GROUP BY ALL""")
    actual = rows(estimates.approx_order_amount_quantiles(spark, shop.folder))

    for (day, amounts), (actual_day, count, *quantiles) in zip(
        daily_amounts, actual, strict=True
    ):
        assert (actual_day, count) == (day, len(amounts))
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_heavy_event_sources_are_within_error_bounds(spark, shop):
    exact = shop.rows("""
        SELECT dimension, value, count(*), sum(count(*)) OVER (PARTITION BY dimension)
        FROM (UNPIVOT event_logs ON mid, uid, itemid INTO NAME dimension VALUE value)
        GROUP BY dimension, value""")
    counts = {row[:2]: row[2:] for row in exact}
    heavy_hitters_df = estimates.approx_heavy_event_sources(spark, shop.folder)
    actual = {row[:2]: row[2:] for row in rows(heavy_hitters_df)}

    assert {
        key for key, (count, total) in counts.items() if count >= 0.005 * total
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert counts[key] == (pytest.approx(estimate, abs=0.001 * total), total)
        assert counts[key][0] >= 0.004 * total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    remainder = col("id") % 1000
    value = when(remainder < 5, "heavy").when(remainder < 8, "light")
    df = spark.range(400_000).select(
        value.otherwise(col("id").cast("string")).alias("key")
    )
    actual = rows(estimate_heavy_hitters(df, ["key"], min_share=0.0045))
    assert actual == [("key", "heavy", pytest.approx(2000, abs=400), 400_000)]


def test_category_audience_overlap_is_within_tolerance(spark, shop):
    audiences = shop.rows("""
        SELECT sku_category2_id, list(DISTINCT uid) FROM event_logs JOIN sku_info ON sku_id = itemid
        WHERE uid IS NOT NULL AND sku_category2_id IS NOT NULL GROUP BY ALL""")

    expected = []
    for (category_a, a), (category_b, b) in combinations(audiences, 2):
        union_size = len({*a, *b})
        overlap = pytest.approx(
            len(a) + len(b) - union_size, abs=max(2, 0.05 * union_size)
        )
        expected.append(
            (
                category_a,
                category_b,
                *map(close_to, (len(a), len(b), union_size)),
                overlap,
            )
        )
    assert (
        rows(estimates.approx_category_audience_overlap(spark, shop.folder)) == expected
    )


def test_known_buyer_filter_has_no_false_negatives(spark, shop):
    exact = shop.rows(
        """
        -- uses: order_messages
        SELECT user_id, count(DISTINCT id) FILTER (arrived_at >= '2019-03-04') AS incoming,
               bool_or(arrived_at < '2019-03-04')
        FROM order_messages WHERE user_id IS NOT NULL GROUP BY user_id HAVING incoming > 0"""
    )
    actual = rows(estimates.approx_known_buyer_filter(spark, shop.folder))
    flags = [
        (exact_row[2], row[2]) for exact_row, row in zip(exact, actual, strict=True)
    ]
    new_buyer_matches = [maybe_known for is_known, maybe_known in flags if not is_known]

    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(maybe_known for is_known, maybe_known in flags if is_known)
    assert sum(new_buyer_matches) <= max(3, 0.01 * len(new_buyer_matches))


def test_large_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    ids_df = spark.range(200_000).select("id", col("id").cast("string").alias("user"))
    bloom_filter = build_bloom_filter(ids_df.filter("id < 100000"), "user")
    matched_df = probe_bloom_filter(ids_df, "user", bloom_filter, "maybe").filter(
        "maybe"
    )

    assert bloom_filter.count() <= 100_000 * 3 / 8 + 1
    assert matched_df.filter("id < 100000").count() == 100_000
    assert matched_df.filter("id >= 100000").count() < 300
