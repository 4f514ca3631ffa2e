"""Tests that run plans on small synthetic inputs and compare against hand-computed results."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.feeds import make_change_entry, make_log, make_message, order
from tests.rough_shop import write_shop_tables
from tests.support import assert_same_rows, timestamp_at, epoch_ms_at, rows
from tillflow.plans.catalog import PLANS

TODAY = date(2019, 3, 4)
YESTERDAY = date(2019, 3, 3)
DAY = 86_400


@pytest.fixture
def result(spark, tmp_path):
    return lambda plan, **tables: rows(
        PLANS[plan](spark, str(write_shop_tables(tmp_path, tables)))
    )


def update(entry_id: int, before: dict, after: dict) -> dict:
    row_images = {
        "before_cols": list(before.items()),
        "after_cols": list(after.items()),
    }
    return {**make_change_entry(entry_id, 0, "UPDATE"), "row_changes": [row_images]}


def test_order_line_match_returns_each_line_once_and_each_valid_order_at_least_once(
    result,
):
    orders = [
        order(1, "a", total_amount="1"),
        order(2, "a", 5, total_amount="9.5"),
        order(3, "b"),
    ]
    orders.append(order(4, "broken", create_time="today"))
    lines = [
        make_message(1, "1", 9 * DAY, order_id="a", sku_id="s", order_price="2"),
        make_message(2, "2", order_id="broken", order_price="2,5"),
        make_message(3, "3", order_id="b"),
        make_message(4, "3"),
    ]
    assert result("order_line_match", order_info=orders, order_detail=lines) == [
        (None, "3", "line_only", None, None, None, None, None),
        ("a", "1", "matched", "u", timestamp_at(5), Decimal("9.5"), "s", Decimal(2)),
        ("b", None, "order_only", "u", timestamp_at(0), None, None, None),
        ("broken", "2", "line_only", None, None, None, None, None),
    ]


def test_sales_by_province_zero_fills_empty_provinces_and_groups_unknown_ones(result):
    provinces = [{"province_id": "1", "province_name": "North"}, {"province_id": "2"}]
    orders = [
        order(1, "a", province_id="1", total_amount="3"),
        order(2, "b", province_id="1", total_amount="?"),
        order(3, "c", province_id="9", total_amount="-1", user_id=None),
        order(4, "d", total_amount="5"),
    ]
    assert result("sales_by_province", order_info=orders, province_info=provinces) == [
        (None, None, 2, 1, Decimal(4)),
        ("1", "North", 2, 1, Decimal(3)),
        ("2", None, 0, 0, Decimal(0)),
    ]


def test_hourly_trend_computes_day_over_day_change(result):
    yesterday_logs = [make_log(1, -DAY), make_log(2, 60 - DAY)]
    today_logs = [
        make_log(3, 0),
        make_log(3, 0),
        make_log(4, 9, mid="n"),
        make_log(5, 10, mid="n"),
        make_log(6, 3600, mid="o"),
    ]
    trend = {
        row[:2]: row[2:]
        for row in result("hourly_kpi_trend", startup_logs=yesterday_logs + today_logs)
    }
    assert len(trend) == 48
    assert trend[YESTERDAY, "00"] == (2, 1, 1, 1, None, None, None, None)
    assert trend[TODAY, "00"] == (3, 2, 2, 1, 0.5, 1.0, 1.0, 0.0)
    assert trend[TODAY, "01"] == (1, 1, 3, 1, None, None, 2.0, None)
    assert trend[TODAY, "23"] == (0, 0, 3, 0, None, None, 2.0, None)


def test_three_coupon_claims_without_clicks_within_five_minutes_of_login_trigger_alert(
    result,
):
    logins = []
    events = [make_log(99, 10, mid="clicks", uid="b", evid="clickItem")]
    for mid, last_claim_time in (
        ("just in time", 300),
        ("too slow", 301),
        ("clicks", 30),
    ):
        for uid, login_time, claim_time in (
            ("a", 0, 1),
            ("b", 10, 11),
            ("c", 20, last_claim_time),
        ):
            logins.append(make_log(len(logins), login_time, mid=mid, uid=uid))
            events.append(
                make_log(len(logins), claim_time, mid=mid, uid=uid, evid="coupon")
            )
    assert result(
        "coupon_login_rule_alerts", startup_logs=logins, event_logs=events
    ) == [
        (
            f"just in time_{epoch_ms_at(300) // 60_000}",
            "just in time",
            epoch_ms_at(300),
            ["a", "b", "c"],
            epoch_ms_at(0),
        )
    ]


def test_funnel_requires_steps_in_order_on_same_day(result):
    step_times = {
        "buys": (0, 5, 5),
        "orders early": (0, 5, 4),
        "carts early": (5, 0, 9),
    }
    step_times["next day"] = (0, 0, DAY)
    events, orders, lines = [], [], []
    for n, (uid, (click_time, cart_time, order_time)) in enumerate(step_times.items()):
        events.append(
            make_log(2 * n, click_time, uid=uid, itemid="s", evid="clickItem")
        )
        events.append(
            make_log(2 * n + 1, cart_time, uid=uid, itemid="s", evid="addCart")
        )
        orders.append(order(n, uid, order_time, user_id=uid))
        lines.append(make_message(n, uid, order_id=uid, sku_id="s"))
    funnel = result(
        "shopping_funnel", event_logs=events, order_info=orders, order_detail=lines
    )
    assert funnel == [("s", 4, 3, 1, 0.25)]


def test_rfm_score_is_based_on_count_of_strictly_lower_ranked_buyers(result):
    purchases = [
        ("a", -2, "10"),
        ("b", 0, "10"),
        ("c", -1, "30"),
        ("c", 0, "?"),
        (None, 5, "1"),
    ]
    orders = [
        order(n, str(n), day_offset * DAY, user_id=user_id, total_amount=amount)
        for n, (user_id, day_offset, amount) in enumerate(purchases)
    ]
    assert result("buyer_rfm_scores", order_info=orders) == [
        ("a", 2, 1, Decimal(10), 1, 1, 1),
        ("b", 0, 1, Decimal(10), 2, 1, 1),
        ("c", 0, 2, Decimal(30), 2, 4, 4),
    ]


def test_trending_items_counts_each_click_in_four_sliding_windows(result):
    clicks = [(1, 0, "9"), (1, 0, "9"), (2, 899, "10"), (3, 900, "9"), (4, 0, None)]
    events = [
        make_log(n, second, evid="clickItem", itemid=item) for n, second, item in clicks
    ]
    overlap_rows = [
        (timestamp_at(start), *row)
        for start in (-1800, -900, 0)
        for row in [(1, "9", 2), (2, "10", 1)]
    ]
    assert result("stream_trending_items", event_logs=events) == [
        (timestamp_at(-2700), 1, "10", 1),
        (timestamp_at(-2700), 2, "9", 1),
        *overlap_rows,
        (timestamp_at(900), 1, "9", 1),
    ]


def test_longer_windows_flag_more_devices_with_lower_precision(result):
    claim_intervals = {"burst": 1, "unreviewed": 1, "steady": 10, "family": 100}
    events = [
        make_log(10 * device_index + n, n * seconds, mid=mid, uid=str(n), evid="coupon")
        for device_index, (mid, seconds) in enumerate(claim_intervals.items())
        for n in range(3)
    ]
    labels = {"burst": 1, "steady": 1, "family": 0, "elsewhere": 1}
    reviews = [{"mid": mid, "is_abuse": label} for mid, label in labels.items()]
    assert_same_rows(
        result("coupon_rule_scorecard", event_logs=events, device_reviews=reviews),
        [
            ("5s", 2, 1, 1, 1.0, 1 / 3),
            ("30s", 3, 2, 2, 1.0, 2 / 3),
            ("300s", 4, 3, 2, 2 / 3, 2 / 3),
        ],
    )


def test_keyword_trend_requires_whole_word_match_on_all_terms(result):
    sku_names = {
        "a": "PHONE, smart phone",
        "b": "smartphone",
        "c": "smart-phone",
        "d": "smart lamp",
    }
    lines = [
        make_message(ord(key), key, order_id=key, sku_name=name)
        for key, name in sku_names.items()
    ]
    orders = [order(ord(key), key, -1 if key == "c" else 0) for key in sku_names]
    trend = result("sale_keyword_trend", order_info=orders, order_detail=lines)
    assert trend == [(YESTERDAY, 1), (TODAY, 1)]


def test_logged_searches_match_whole_dictionary_terms_in_sales_for_requested_date(
    result,
):
    search_results = result(
        "logged_search_results",
        search_words=[("手机",), ("手机壳",), ("黑色",)],
        sku_info=[{"sku_id": "phone", "sku_name": "X1"}],
        sku_titles=[
            ("phone", "黑色手机"),
            ("case", "黑色软手机壳"),
            ("unsold", "红手机, 新"),
        ],
        order_info=[order(1, "o")],
        order_detail=[
            make_message(n, str(n), order_id="o", sku_id=sku)
            for n, sku in enumerate(["phone", "case", "case"])
        ],
        sale_searches=[
            (1, "2019-03-04", "手机"),
            (2, "2019-03-04", "黑色x1 黑色"),
            (3, "2019-03-05", "手机"),
            (4, "4 March", "手机"),
            (5, "2019-03-04", None),
        ],
    )
    # All three documents have three tokens, so a term's score reduces to its IDF.
    idf_two_docs = math.log(1 + 1.5 / 2.5)
    idf_one_doc = math.log(1 + 2.5 / 1.5)
    assert search_results == [
        (1, 1, "phone", 1, ["手机"], round(idf_two_docs, 6)),
        (2, 1, "phone", 1, ["x1", "黑色"], round(idf_one_doc + idf_two_docs, 6)),
        (2, 2, "case", 2, ["黑色"], round(idf_two_docs, 6)),
    ]


def test_continuity_audit_flags_missing_update_but_not_added_column(result):
    first_image, second_image, third_image = (
        {"id": "a", "status": status, "gift": None} for status in "123"
    )
    entries = [
        make_change_entry(1, 0, "INSERT", id="a", status="1"),
        update(2, first_image, second_image),
    ]
    entries += [
        update(3, second_image, third_image),
        update(4, third_image, third_image),
    ]
    audit_without_gap = result("binlog_continuity_audit", binlog_entries=entries)
    assert audit_without_gap == [(TODAY, "order_info", 4, 0, 0, 0, 1)]
    audit_with_gap = result(
        "binlog_continuity_audit", binlog_entries=entries[:2] + entries[3:]
    )
    assert audit_with_gap == [(TODAY, "order_info", 3, 0, 0, 1, 1)]


def test_continuity_audit_passes_on_complete_binlog(spark, large_shop):
    audit_df = PLANS["binlog_continuity_audit"](spark, large_shop.folder)
    assert set(rows(audit_df, "unknown_rows", "repeated_inserts", "stale_images")) == {
        (0, 0, 0)
    }


def test_revenue_is_grouped_by_order_outcome(result):
    order_fields = {"create_time": "2019-03-04 10:00:00", "order_status": "1"}
    entries = [
        make_change_entry(int(n), 0, "INSERT", id=n, total_amount=n, **order_fields)
        for n in "12345"
    ]
    entries += [
        make_change_entry(n + 10, DAY, "UPDATE", id=str(n), order_status=str(n))
        for n in (2, 3, 5)
    ]
    entries.append(make_change_entry(20, DAY, "DELETE", id="4"))
    assert result("revenue_by_order_outcome", binlog_entries=entries) == [
        (TODAY, "cancelled", 1, Decimal(5)),
        (TODAY, "deleted", 1, Decimal(4)),
        (TODAY, "paid", 2, Decimal(5)),
        (TODAY, "unpaid", 1, Decimal(1)),
    ]


def test_net_payment_must_equal_order_amount_if_paid_and_zero_otherwise(result):
    # Every order totals 10. Each case is (status, amount paid, amount charged, amount refunded).
    cases = {
        "in instalments": ("2", 4, 6, 0),
        "refunded": ("5", 10, 0, 10),
        "charged twice": ("3", 10, 10, 0),
        "partly refunded": ("4", 10, 0, 3),
        "never paid": ("2", 0, 0, 0),
        "cancelled": ("5", 0, 10, 0),
        "still unpaid": ("1", 10, 0, 0),
        "refunded twice": ("5", 10, 0, 20),
        "unknown": (None, 0, 10, 0),
    }
    entries, adjustments = [], []
    for n, (name, (status, paid_amount, *adjustment_amounts)) in enumerate(
        cases.items()
    ):
        if status:
            entries.append(
                make_change_entry(
                    n, 0, "INSERT", id=name, order_status=status, total_amount="10"
                )
            )
        if paid_amount:
            payment = make_change_entry(
                n + 50,
                0,
                "INSERT",
                id=name,
                order_id=name,
                total_amount=str(paid_amount),
            )
            entries.append({**payment, "table_name": "payment_info"})
        for adjustment_type, amount in zip(("charge", "refund"), adjustment_amounts):
            adjustments += (
                [
                    (
                        len(adjustments),
                        name,
                        adjustment_type,
                        str(amount),
                        timestamp_at(0),
                    )
                ]
                * 2
                * bool(amount)
            )
    adjustments.append((99, "illegible", "Charge", "1", timestamp_at(0)))

    discrepancies = result(
        "payment_reconciliation",
        binlog_entries=entries,
        payment_adjustments=adjustments,
    )
    assert [(row[0], *row[-2:]) for row in discrepancies] == [
        ("cancelled", 10, "refund_due"),
        ("charged twice", 20, "overpaid"),
        ("illegible", 0, "unreadable"),
        ("never paid", 0, "no_payment"),
        ("partly refunded", 7, "underpaid"),
        ("refunded twice", -10, "over_refunded"),
        ("still unpaid", 10, "not_marked_paid"),
        ("unknown", 10, "no_order"),
    ]
