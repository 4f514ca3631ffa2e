"""Tests that compare generic operators with brute force, using small chunks to cover boundaries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_df, rows
from tillflow.operators.alerts import CouponRule
from tillflow.operators.baskets import find_frequent_itemsets, rank_cooccurring_items
from tillflow.plans.sales import frequent_sku_sets
from tillflow.relational.joins import skew_join
from tillflow.relational.ordered import (
    as_of_join,
    with_global_row_number,
    with_running_aggregate,
    with_previous,
)
from tillflow.relational.percentiles import exact_percentiles
from tillflow.reports.abuse import backtest_rule
from tillflow.sources.feeds import EVENTS

READINGS_SCHEMA = "key string, time bigint, id bigint, value int"


def random_readings(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot", "hot", "a", "", None]
    return [
        (rng.choice(keys), rng.randint(-40, 40), n, rng.choice([1, 5, None]))
        for n in range(count)
    ]


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_df = make_df(spark, "key int", [(1,), (2,), (None,)])
    bigint_df = make_df(spark, "key bigint", [(1,), (2**40,), (None,)])
    assert (
        rows(skew_join(int_df, bigint_df, "key"))
        == rows(skew_join(bigint_df, int_df, "key"))
        == [(1,)]
    )


def test_running_sum_and_lag_span_chunk_boundaries(spark):
    data = random_readings(1, 200)
    window_args = {"keys": ["key"], "order": ["time", "id"], "chunk": 7}
    summed_df = with_running_aggregate(
        make_df(spark, READINGS_SCHEMA, data), F.sum, col("id"), "sum", **window_args
    )
    result_df = with_previous(summed_df, ["value"], **window_args)

    expected = []
    for row in data:
        same_key = [other[1:] for other in data if other[0] == row[0]]
        preceding = sorted(other for other in same_key if other[:2] < row[1:3])
        previous = preceding[-1][1:] if preceding else (None, None)
        expected.append(
            (row[2], row[2] + sum(other[1] for other in preceding), *previous)
        )
    actual_df = result_df.select(
        "id", "sum", col("previous.id").alias("before"), "previous.value"
    )
    assert_same_rows(rows(actual_df), expected)


def test_as_of_join_takes_all_fields_from_latest_record(spark):
    probes = random_readings(2, 150)
    history = random_readings(3, 60)
    joined_df = as_of_join(
        make_df(spark, READINGS_SCHEMA, probes),
        make_df(spark, READINGS_SCHEMA, history + history[:9]),
        "entry",
        keys=["key"],
        at=col("time"),
        since=col("time"),
        tie_break=["id"],
        columns=["value"],
        chunk=5,
    )

    def get_latest(key, time):
        same_key = [row[1:] for row in history if key is not None and row[0] == key]
        return max(
            (entry for entry in same_key if entry[0] <= time),
            default=(None, None, None),
        )

    actual_df = joined_df.select(col("id").alias("probe"), "entry.*")
    assert_same_rows(
        rows(actual_df), [(n, *get_latest(key, time)) for key, time, n, _ in probes]
    )


def test_global_row_numbers_are_consecutive_and_follow_sort_order(spark):
    result_df = with_global_row_number(
        make_df(spark, READINGS_SCHEMA, random_readings(4, 300)),
        -col("time"),
        "id",
        "number",
    )
    row_numbers, times = zip(*rows(result_df, "number", "time"))
    assert list(row_numbers) == list(range(1, 301))
    assert list(times) == sorted(times, reverse=True)


def test_percentiles_are_exact(spark):
    data = [*random_readings(5, 400), ("single", 3, 0, None)]
    percentiles = {"low": 0, "median": 50, "p99": 99, "high": 100}
    result_df = exact_percentiles(
        make_df(spark, READINGS_SCHEMA, data), ["key"], "time", percentiles, chunk=6
    )

    expected = []
    for key in {row[0] for row in data}:
        values = sorted(row[1] for row in data if row[0] == key)
        ranks = [
            max(1, -(-percent * len(values) // 100)) for percent in percentiles.values()
        ]
        expected.append((key, len(values), *[values[rank - 1] for rank in ranks]))
    assert_same_rows(rows(result_df), expected)


def random_baskets(seed: int, sizes: list[int], items: int) -> list[list[str]]:
    rng = random.Random(seed)
    return [sorted(map(str, rng.sample(range(items), size))) for size in sizes]


def make_basket_items_df(spark, baskets):
    pairs = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return make_df(spark, "basket string, item string", pairs)


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets(6, [1, 2, 3, 4, 5, 6] * 4 + [11, 11], items=11)
    itemset_counts = Counter(
        s for b in baskets for n in range(2, 12) for s in combinations(b, n)
    )
    expected = [
        (list(items), count) for items, count in itemset_counts.items() if count >= 4
    ]
    assert_same_rows(
        rows(find_frequent_itemsets(make_basket_items_df(spark, baskets), 4)), expected
    )
    assert_same_rows(
        rows(
            find_frequent_itemsets(
                make_basket_items_df(spark, baskets), 4, slab_items=2
            )
        ),
        expected,
    )


def test_frequent_sku_sets_match_depth_first_search(spark, large_shop):
    orders_by_sku = defaultdict(set)
    for order, sku in large_shop.rows(
        "-- uses: basket_contents\nSELECT * FROM basket_contents"
    ):
        orders_by_sku[sku].add(order)
    orders = set().union(*orders_by_sku.values())

    def mine_itemsets(prefix, prefix_orders, candidates):
        frequent = [
            s
            for s in candidates
            if len(prefix_orders & orders_by_sku[s]) >= max(3, len(orders) / 1000)
        ]
        for index, sku in enumerate(frequent):
            matches = prefix_orders & orders_by_sku[sku]
            if prefix:
                yield [*prefix, sku], len(prefix) + 1, len(matches), len(matches) / len(
                    orders
                )
            yield from mine_itemsets([*prefix, sku], matches, frequent[index + 1 :])

    actual = rows(frequent_sku_sets(spark, large_shop.folder))
    assert actual
    assert_same_rows(actual, mine_itemsets([], orders, sorted(orders_by_sku)))


@pytest.mark.parametrize("slab_items", [1, 4, 100])
def test_top_cooccurring_items_are_independent_of_chunk_size(spark, slab_items):
    baskets = random_baskets(7, [1, 2, 3, 4] * 25 + [25, 30, 38], items=40)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    expected = []
    for item in map(str, range(40)):
        ranked = sorted(
            (-n, right)
            for (left, right), n in pair_counts.items()
            if left == item and n >= 2
        )
        expected += [
            (item, right, -n, rank) for rank, (n, right) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        rows(
            rank_cooccurring_items(make_basket_items_df(spark, baskets), 3, slab_items)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rule", [CouponRule(5, 5, 3), CouponRule(7, 3, 2), CouponRule(30, 4, 4)]
)
def test_coupon_rule_backtest_matches_brute_force_window_scan(spark, rule):
    rng = random.Random(8)
    events = [
        {
            "log_id": n,
            "mid": "device",
            "uid": rng.choice(["a", "b", "c", "d", "", None]),
            "evid": rng.choice(["coupon"] * 20 + ["clickItem", "Coupon", None]),
            "ts": 500 * rng.randint(-200, 200),
        }
        for n in range(110)
    ]

    expected = []
    for start in range(-50 * rule.slide_ms, 50 * rule.slide_ms, rule.slide_ms):
        window_events = [e for e in events if start <= e["ts"] < start + rule.window_ms]
        uids = sorted(
            {e["uid"] for e in window_events if e["evid"] == "coupon"} - {None}
        )
        if len(uids) >= rule.min_accounts and all(
            e["evid"] != "clickItem" for e in window_events
        ):
            expected.append((start, uids, len(window_events)))
    windows_df = backtest_rule(
        make_df(spark, EVENTS.schema, events + events[:20]), rule
    )
    assert expected
    assert_same_rows(rows(windows_df, "window_start", "uids", "event_count"), expected)


@pytest.mark.parametrize("values", [(30, 0, 3), (5, 30, 3), (30, 5, 0)])
def test_coupon_rule_rejects_invalid_parameters(values):
    with pytest.raises(ValueError):
        CouponRule(*values)
