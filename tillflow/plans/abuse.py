"""Plans that detect coupon abuse in historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.alerts import (
    RULE_COLUMNS,
    CouponRule,
    find_alert_windows,
    filter_coupons_and_clicks,
    detect_login_alerts,
)
from tillflow.operators.orders import parse_orders
from tillflow.plans.shop import Shop
from tillflow.relational.ranking import get_latest_messages
from tillflow.reports import abuse
from tillflow.sources.folders import materialize


def coupon_alert_windows(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 300,
    slide_seconds: int = 5,
    min_accounts: int = 3,
) -> DataFrame:
    """Backtest the coupon rule and return every sliding window that would trigger an alert."""
    rule = CouponRule(window_seconds, slide_seconds, min_accounts)
    return abuse.backtest_rule(Shop(spark, data_dir).events(), rule)


def coupon_login_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices where three accounts log in and go straight to coupons within five minutes."""
    shop = Shop(spark, data_dir)
    return detect_login_alerts(shop.startups(), shop.events())


def coupon_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the coupon rule against manual review labels for 5, 30 and 300 second windows."""
    shop = Shop(spark, data_dir)
    rule_events = materialize(
        filter_coupons_and_clicks(shop.events()).select(RULE_COLUMNS)
    )
    alerts = {
        f"{seconds}s": find_alert_windows(
            rule_events, CouponRule(window_seconds=seconds)
        )
        for seconds in (5, 30, 300)
    }
    return abuse.evaluate_rules(alerts, shop.device_reviews())


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount at risk from orders that accounts placed after a coupon alert."""
    shop = Shop(spark, data_dir)
    return abuse.orders_after_alerts(shop.events(), shop.orders())


def shared_phone_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of three or more accounts whose orders share a phone number (masked in output)."""
    messages = Shop(spark, data_dir).order_messages()
    return abuse.find_shared_phones(get_latest_messages(parse_orders(messages)))


def device_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential fraud rings of devices and accounts connected by coupon claims."""
    return abuse.find_coupon_rings(Shop(spark, data_dir).events())


def abuse_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's distance to the nearest confirmed abuser, in shared-account hops."""
    shop = Shop(spark, data_dir)
    return abuse.distance_to_abusers(shop.startups(), shop.device_reviews())
