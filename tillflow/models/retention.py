"""Predict churn and repeat orders for the week starting at a cutoff date.

To avoid data leakage, only data from before the cutoff is used. Training features are computed as
of one week before the cutoff, and labels come from that final week. Features weight recent
activity most heavily, so they remain comparable when scoring with an extra week of history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
    sqrt,
)

from tillflow.functions.times import date_of_ms, epoch_ms, start_of_day, parse_day
from tillflow.models.training import fit_logistic_scorer
from tillflow.operators.logs import CART, deduplicate_logs
from tillflow.sources.folders import materialize

HORIZON_DAYS = 7


def _age_in_days(as_of: date) -> Column:
    return datediff(lit(as_of), "day")


def _decayed_daily_rate(
    amount: Column, as_of: date, first_day: date, half_life_days: int
) -> Column:
    """Aggregate `amount` into an exponentially weighted daily mean since `first_day`."""
    decay = 0.5 ** (1 / half_life_days)
    total_weight = sum(decay**age for age in range(1, (as_of - first_day).days + 1))
    return F.sum(amount * F.pow(lit(decay), _age_in_days(as_of))) / (
        total_weight or 1.0
    )


def _predict_return_probability(
    history: DataFrame,
    key: str,
    build_features: Callable[[DataFrame, date, date], DataFrame],
    features: Sequence[Column],
    return_condition: Column,
    cutoff: date,
) -> DataFrame:
    """Build features as of the cutoff and add the predicted return probability as `chance`.

    `history` has one row per key and `day`. Rows matching `return_condition` count as a return.
    """
    history = materialize(history)
    first_day = history.agg(F.min("day")).first()[0] or cutoff
    training_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    in_label_window = col("day") >= training_cutoff
    labels = history.filter(in_label_window & return_condition).select(
        key, lit(True).alias("came_back")
    )
    features_df = build_features(
        history.filter(~in_label_window), training_cutoff, first_day
    )
    training_df = materialize(features_df.join(labels.distinct(), key, "left"))
    probability = fit_logistic_scorer(training_df, features, isnotnull("came_back"))
    return build_features(history, cutoff, first_day).withColumn("chance", probability)


def _build_device_features(days: DataFrame, as_of: date, first_day: date) -> DataFrame:
    return days.groupBy("mid").agg(
        count("*").alias("active_days"),
        F.min(_age_in_days(as_of)).alias("days_since_last"),
        F.max(_age_in_days(as_of)).alias("days_since_first"),
        _decayed_daily_rate(lit(1), as_of, first_day, 2).alias("lately_active"),
        _decayed_daily_rate(lit(1), as_of, first_day, 7).alias("usually_active"),
        _decayed_daily_rate(col("launches"), as_of, first_day, 7).alias("launch_rate"),
    )


def predict_churn(startups: DataFrame, cutoff: date | str) -> DataFrame:
    """Predict each known device's probability of no launch in the week starting at the cutoff."""
    past_startups = startups.filter(
        isnotnull("mid") & (col("ts") < epoch_ms(start_of_day(cutoff)))
    )
    daily_activity = (
        deduplicate_logs(past_startups, "mid", date_of_ms("ts").alias("day"))
        .groupBy("mid", "day")
        .agg(count("*").alias("launches"))
    )
    features = [
        sqrt("lately_active"),
        sqrt("usually_active"),
        log1p("launch_rate"),
        col("active_days") / (col("days_since_first") + 2),
    ]
    devices = _predict_return_probability(
        daily_activity,
        "mid",
        _build_device_features,
        features,
        lit(True),
        parse_day(cutoff),
    )
    churn_probability = (1 - col("chance")).alias("churn_probability")
    return devices.select("mid", "active_days", "days_since_last", churn_probability)


def _build_buyer_features(days: DataFrame, as_of: date, first_day: date) -> DataFrame:
    users = days.groupBy("user_id").agg(
        F.sum("orders").alias("past_orders"),
        _decayed_daily_rate(col("orders"), as_of, first_day, 14).alias("order_rate"),
        _decayed_daily_rate(col("carts"), as_of, first_day, 7).alias("cart_rate"),
        _decayed_daily_rate(lit(1), as_of, first_day, 3).alias("lately_active"),
        _decayed_daily_rate(lit(1), as_of, first_day, 14).alias("usually_active"),
    )
    return users.filter(col("past_orders") > 0)


def predict_repeat_orders(
    orders: DataFrame, events: DataFrame, cutoff: date | str
) -> DataFrame:
    """Predict each prior buyer's probability of ordering in the week starting at the cutoff."""
    cutoff_time = start_of_day(cutoff)
    past_orders = orders.filter(col("create_time") < cutoff_time).select(
        "user_id", col("create_date").alias("day"), lit(True).alias("is_order")
    )
    past_events = deduplicate_logs(
        events.filter(col("ts") < epoch_ms(cutoff_time)),
        col("uid").alias("user_id"),
        date_of_ms("ts").alias("day"),
        (col("evid") == CART).alias("is_cart"),
    )
    daily_activity = (
        past_orders.unionByName(past_events, allowMissingColumns=True)
        .filter(isnotnull("user_id"))
        .groupBy("user_id", "day")
        .agg(count_if("is_order").alias("orders"), count_if("is_cart").alias("carts"))
    )
    features = [
        log1p(col("order_rate") * HORIZON_DAYS),
        log1p(col("cart_rate") * HORIZON_DAYS),
        sqrt("lately_active"),
        sqrt("usually_active"),
    ]
    buyers = _predict_return_probability(
        daily_activity,
        "user_id",
        _build_buyer_features,
        features,
        col("orders") > 0,
        parse_day(cutoff),
    )
    return buyers.select(
        "user_id", "past_orders", col("chance").alias("repeat_probability")
    )
