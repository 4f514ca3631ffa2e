"""Reports that quantify coupon abuse and identify linked devices and accounts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    try_divide,
    unix_millis,
    when,
)

from tillflow.functions.people import mask_phone
from tillflow.functions.values import money_sum_or_zero
from tillflow.operators.alerts import LIVE_RULE, CouponRule, find_alert_windows
from tillflow.operators.graphs import connected_components, find_nearest_sources
from tillflow.operators.logs import COUPON
from tillflow.relational.joins import skew_join
from tillflow.sources.folders import materialize

MIN_PHONE_DIGITS = 7


def backtest_rule(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Return each window that would have triggered the rule, with its distinct event count."""
    return find_alert_windows(events, rule, count("*").alias("event_count"))


def evaluate_rules(
    alerts_by_rule: Mapping[str, DataFrame], reviews: DataFrame
) -> DataFrame:
    """Count each rule's flagged devices and compute precision and recall on reviewed devices."""
    is_flagged = isnotnull("flagged")
    is_abuse = col("is_abuse") == 1

    def score_rule(rule_name: str, alerts: DataFrame) -> DataFrame:
        flagged_devices = alerts.select("mid", lit(True).alias("flagged")).distinct()
        reviewed_count = count_if(is_flagged & is_abuse.isNotNull())
        true_positives = count_if(is_flagged & is_abuse)
        return flagged_devices.join(reviews, "mid", "full_outer").agg(
            lit(rule_name).alias("rule"),
            count_if(is_flagged).alias("flagged_devices"),
            reviewed_count.alias("reviewed"),
            true_positives.alias("confirmed"),
            try_divide(true_positives, reviewed_count).alias("precision"),
            try_divide(true_positives, count_if(is_abuse)).alias("recall"),
        )

    return reduce(
        DataFrame.union, [score_rule(*entry) for entry in alerts_by_rule.items()]
    )


def orders_after_alerts(
    events: DataFrame, orders: DataFrame, rule: CouponRule = LIVE_RULE
) -> DataFrame:
    """Return each flagged account's order count and spend since its first alert."""
    flagged_accounts = materialize(
        find_alert_windows(events, rule)
        .withColumn("uid", explode("uids"))
        .groupBy("uid")
        .agg(
            F.min("window_end").alias("first_alert_ts"),
            count_distinct("mid").alias("devices"),
        )
    )
    spending = (
        skew_join(orders.withColumnRenamed("user_id", "uid"), flagged_accounts, "uid")
        .filter(unix_millis("create_time") >= col("first_alert_ts"))
        .groupBy("uid")
        .agg(
            count("*").alias("orders_after"),
            money_sum_or_zero("total_amount").alias("amount_after"),
        )
    )
    return flagged_accounts.join(spending, "uid", "left").fillna(
        0, ["orders_after", "amount_after"]
    )


def find_shared_phones(unmasked_orders: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Return masked consignee phone numbers shared across accounts, matching on digits only."""
    phone_digits = regexp_replace("consignee_tel", "[^0-9]", "")
    account_totals = (
        unmasked_orders.filter(
            isnotnull("user_id") & (length(phone_digits) >= MIN_PHONE_DIGITS)
        )
        .groupBy(phone_digits.alias("phone"), "user_id")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    )
    phone_totals = account_totals.groupBy("phone").agg(
        mask_phone("phone").alias("masked_tel"),
        sort_array(collect_list("user_id")).alias("user_ids"),
        count("*").alias("accounts"),
        F.sum("orders").alias("orders"),
        money_sum_or_zero("amount").alias("amount"),
    )
    return phone_totals.filter(col("accounts") >= min_accounts).drop("phone")


def find_coupon_rings(events: DataFrame) -> DataFrame:
    """Find connected components of the coupon claim graph, labelled by their lowest device ID."""

    def make_node(node_type: str, id_col: str) -> Column:
        return struct(lit(node_type).alias("node_type"), col(id_col).alias("node_id"))

    claims = events.filter(
        (col("evid") == COUPON) & isnotnull("mid") & isnotnull("uid")
    )
    edges = claims.select(
        make_node("device", "mid").alias("a"), make_node("account", "uid").alias("b")
    )
    members = connected_components(edges).select("node.*", "component")
    is_device = col("node_type") == "device"
    rings = members.groupBy("component").agg(
        F.min(when(is_device, col("node_id"))).alias("ring_id"),
        count_if(is_device).alias("ring_devices"),
        count_if(~is_device).alias("ring_accounts"),
    )
    return skew_join(members, rings, "component").drop("component")


def distance_to_abusers(startups: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each device's hop count to the nearest confirmed abuser via shared accounts."""
    logins = startups.select(col("mid").alias("node"), col("uid").alias("via")).dropna()
    abusers = reviews.filter(col("is_abuse") == 1).select(col("mid").alias("node"))
    return find_nearest_sources(logins, abusers).toDF("mid", "hops", "source_mid")
