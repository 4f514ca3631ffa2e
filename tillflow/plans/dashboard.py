"""Plans for the dashboard: summary metrics, hourly time series and sales search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tillflow.functions.times import parse_day
from tillflow.plans.shop import REPORT_DAY, Shop
from tillflow.reports import search
from tillflow.reports.dashboard import HOURLY_METRICS, Dashboard
from tillflow.sources.folders import create_scratch_folder
from tillflow.sources.tables import Table, save_table

KEYWORD = "Smart phone"


def _load_dashboard(shop: Shop) -> Dashboard:
    return shop.load_dashboard(create_scratch_folder(shop.spark, "dashboard"))


def _load_sale_details(shop: Shop) -> Table:
    return shop.load_sale_details(create_scratch_folder(shop.spark, "sales"))


def dashboard_totals(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return the active devices, new devices and order amount for `day`."""
    report_date = parse_day(day)
    return _load_dashboard(Shop(spark, data_dir)).totals(report_date)


def dashboard_hourly_comparison(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return hourly active devices and order amount for `day` and the previous day."""
    report_date = parse_day(day)
    dashboard = _load_dashboard(Shop(spark, data_dir))
    comparisons = [
        dashboard.hourly_comparison(metric, report_date) for metric in HOURLY_METRICS
    ]
    return reduce(DataFrame.union, comparisons)


def sale_details_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized sales table of lines, orders and buyer gender, age and level."""
    return _load_sale_details(Shop(spark, data_dir)).read()


def sale_search_page(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    keyword: str = KEYWORD,
    offset: int = 0,
    size: int = 10,
) -> DataFrame:
    """Paginate a day's sales whose SKU name matches all search terms, with the total hit count."""
    shop = Shop(spark, data_dir)
    return search.search_page(
        _load_sale_details(shop), shop.skus(), day, keyword, offset, size
    )


def sale_search_shares(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, keyword: str = KEYWORD
) -> DataFrame:
    """Compute the age and gender distribution of all sales on `day` that match `keyword`."""
    return search.search_shares(_load_sale_details(Shop(spark, data_dir)), day, keyword)


def sale_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of sale details, partitioned by date and sorted by token."""
    index = search.build_keyword_index(Shop(spark, data_dir).sales())
    return save_table(
        index, create_scratch_folder(spark, "index"), "dt", sort_by="token"
    ).read()


def sale_keyword_trend(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Count the sales matching `keyword` per day, using the stored inverted index."""
    index = sale_keyword_index(spark, data_dir)
    sales = Shop(spark, data_dir).sales()
    matches = search.search_keyword_index(index, sales, keyword)
    return matches.groupBy("dt").count().withColumnRenamed("count", "sales")


def sale_search_by_relevance(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "黑色新品 smart phon",
    size: int = 100,
) -> DataFrame:
    """Return the top sales for a free-text query by BM25, supporting Chinese and partial words."""
    return search.search_by_relevance(Shop(spark, data_dir).sales(), keyword, size)


def logged_search_results(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """For each logged search, return the top SKUs sold that day by name and title relevance."""
    shop = Shop(spark, data_dir)
    skus_with_titles = shop.skus().join(shop.sku_titles(), "sku_id", "full_outer")
    documents = skus_with_titles.select(
        "sku_id", concat_ws(" ", "sku_name", "title").alias("text")
    )
    searches = shop.sale_searches()
    dictionary = shop.search_words()
    return search.rank_skus_per_search(
        searches, shop.sales(), documents, dictionary, places
    )
