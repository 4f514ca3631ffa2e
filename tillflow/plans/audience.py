"""Plans for device activity and in-app behaviour analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.devices import (
    get_daily_first_startups,
    get_distinct_device_days,
)
from tillflow.plans.shop import Shop
from tillflow.reports import activity, behaviour


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active devices, new devices, orders, buyers and revenue per day."""
    shop = Shop(spark, data_dir)
    return activity.daily_metrics(
        get_distinct_device_days(shop.startups()), shop.orders()
    )


def hourly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly launches and active, cumulative and new devices with the previous day."""
    return activity.hourly_trend(Shop(spark, data_dir).startups())


def dau_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily active and new devices over area, OS, channel and version."""
    return activity.segment_cube(
        get_daily_first_startups(Shop(spark, data_dir).startups())
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active devices and stickiness for each day."""
    return activity.rolling_actives(
        get_distinct_device_days(Shop(spark, data_dir).startups())
    )


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new devices, by install channel."""
    return activity.retention_cohorts(
        get_daily_first_startups(Shop(spark, data_dir).startups())
    )


def app_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily device transitions between app versions."""
    return activity.version_changes(Shop(spark, data_dir).startups())


def events_with_launch_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the channel and app version of its device's latest launch."""
    shop = Shop(spark, data_dir)
    return behaviour.with_launch_context(shop.events(), shop.startups())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of next-page transitions for each page."""
    return behaviour.next_page_shares(Shop(spark, data_dir).events())


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's steady-state share of visits from the observed page transitions."""
    return behaviour.page_scores(Shop(spark, data_dir).events())


def shopping_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day conversion funnel from click to cart to order for each item."""
    shop = Shop(spark, data_dir)
    return behaviour.item_funnel(shop.events(), shop.sales())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that users added to the cart at least a day ago and have not ordered since."""
    shop = Shop(spark, data_dir)
    return behaviour.find_abandoned_cart_items(shop.events(), shop.sales())
