"""Plans for order, buyer and product analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.sales import outer_join_order_lines
from tillflow.operators.users import parse_users
from tillflow.plans.shop import Shop
from tillflow.reports import buyers, products, revenue, settlement
from tillflow.sources.folders import create_scratch_folder
from tillflow.sources.tables import save_table


def order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders and lines, keeping unmatched rows from both sides."""
    shop = Shop(spark, data_dir)
    return outer_join_order_lines(shop.orders(), shop.lines())


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by province for the sales map."""
    shop = Shop(spark, data_dir)
    return revenue.province_totals(shop.orders(), shop.provinces())


def top_skus_by_province(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the best-selling SKUs in each province."""
    shop = Shop(spark, data_dir)
    return products.province_best_sellers(
        shop.sales(), shop.provinces(), shop.skus(), places
    )


def sale_demographic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily sales by buyer age group, gender and level."""
    shop = Shop(spark, data_dir)
    return products.demographic_shares(shop.sales(), shop.users())


def user_sku_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized table of daily purchases per user and SKU, partitioned by date."""
    shop = Shop(spark, data_dir)
    purchases = products.daily_purchases(shop.sales(), shop.users(), shop.skus())
    return save_table(purchases, create_scratch_folder(spark, "purchases"), "dt").read()


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, units, amount and buyers at every level of the category hierarchy."""
    shop = Shop(spark, data_dir)
    return products.category_rollup(shop.sales(), shop.skus())


def brand_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-month repurchase rate by brand and top-level category."""
    shop = Shop(spark, data_dir)
    return products.repurchase_rates(shop.sales(), shop.skus())


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of SKUs ordered together, as candidates for bundles."""
    return products.find_bundle_candidates(Shop(spark, data_dir).lines())


def bought_together(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the most frequently co-purchased SKUs for each SKU, with confidence and lift."""
    return products.find_copurchased_skus(Shop(spark, data_dir).lines(), places)


def buyer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-order and repeat revenue over time for each daily cohort of new buyers."""
    return revenue.cohort_revenue(Shop(spark, data_dir).orders())


def channel_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily revenue to the install channel of the buyer's last launch within a week."""
    shop = Shop(spark, data_dir)
    return revenue.revenue_by_channel(shop.orders(), shop.startups())


def revenue_by_level_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by the buyer's membership level at order time."""
    shop = Shop(spark, data_dir)
    return revenue.revenue_by_level(shop.orders(), parse_users(shop.user_messages()))


def revenue_by_order_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily order amount by outcome: paid, unpaid, cancelled or deleted."""
    return settlement.order_outcomes(Shop(spark, data_dir).change_entries())


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.rfm_scores(Shop(spark, data_dir).orders())


def order_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's root order through parent links, with totals for its hierarchy."""
    return buyers.order_families(Shop(spark, data_dir).orders())
