"""Plans for data quality checks and feed delivery metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.shop import Shop
from tillflow.reports import change_audit, log_quality, order_quality, settlement
from tillflow.sources.folders import create_scratch_folder, repartition_small_input
from tillflow.sources.tables import save_table


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile client JSON fields, their types and when they first appeared, to detect schema drift."""
    return log_quality.profile_fields(
        repartition_small_input(Shop(spark, data_dir).requests())
    )


def client_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each device's clock skew relative to the collector."""
    return log_quality.clock_offsets(
        repartition_small_input(Shop(spark, data_dir).requests())
    )


def log_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicates, missing device ids and delivery latency for both log topics."""
    shop = Shop(spark, data_dir)
    return log_quality.delivery_health(shop.startups(), shop.events())


def database_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write missing or malformed database feed fields to a quarantine table partitioned by feed."""
    shop = Shop(spark, data_dir)
    feeds = {
        "order_info": shop.order_messages(),
        "order_detail": shop.line_messages(),
        "user_info": shop.user_messages(),
    }
    invalid_fields = order_quality.find_invalid_fields(feeds)
    return save_table(
        invalid_fields, create_scratch_folder(spark, "quarantine"), "feed"
    ).read()


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against the sum of its lines."""
    shop = Shop(spark, data_dir)
    return order_quality.reconcile_totals(shop.orders(), shop.lines())


def first_order_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers whose first-order flag would be wrong if it were based on arrival order."""
    return order_quality.find_out_of_sequence_first_orders(
        Shop(spark, data_dir).order_messages()
    )


def join_wait_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream join's line match rate for different maximum wait times."""
    shop = Shop(spark, data_dir)
    return order_quality.wait_coverage(shop.order_messages(), shop.line_messages())


def binlog_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are changed, populated or cleared by updates, per table and day."""
    return change_audit.column_changes(Shop(spark, data_dir).change_entries())


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between consecutive order statuses."""
    return change_audit.status_durations(Shop(spark, data_dir).change_entries())


def binlog_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible binlog gaps by counting writes inconsistent with the previous write."""
    return change_audit.count_continuity_breaks(Shop(spark, data_dir).change_entries())


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments, charges and refunds do not match their status or amount."""
    shop = Shop(spark, data_dir)
    return settlement.find_payment_discrepancies(
        shop.change_entries(), shop.payment_adjustments()
    )
