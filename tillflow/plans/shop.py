"""The shop's source tables and the typed views that most plans build on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.concurrency import together
from tillflow.loads.devices import update_first_seen_dates
from tillflow.loads.orders import load_order_table
from tillflow.operators.devices import filter_valid_startups
from tillflow.operators.orders import get_latest_orders
from tillflow.operators.sales import get_latest_lines, join_sales, build_sale_details
from tillflow.operators.users import get_latest_users
from tillflow.reports.dashboard import Dashboard
from tillflow.sources import schemas
from tillflow.sources.feeds import EVENTS, LINES, ORDERS, STARTUPS, USERS
from tillflow.sources.serving import daily_active_table, sale_table
from tillflow.sources.tables import Table

# Default reporting date for dashboards and as-of date for model predictions.
REPORT_DAY = "2019-03-04"


@dataclass(frozen=True)
class Shop:
    """Reads `<folder>/<table>.parquet` files or directories with explicit schemas."""

    spark: SparkSession
    folder: str

    def requests(self) -> DataFrame:
        """Read the raw app logs as received by the collector."""
        return self._read("app_logs", schemas.REQUESTS)

    def change_entries(self) -> DataFrame:
        """Read the database change log."""
        return self._read("binlog_entries", schemas.CHANGE_ENTRIES)

    def startups(self) -> DataFrame:
        """Read app launches and logins, including duplicates."""
        return STARTUPS.read(self.spark, self._path("startup_logs"))

    def events(self) -> DataFrame:
        """Read in-app events, including duplicates."""
        return EVENTS.read(self.spark, self._path("event_logs"))

    def order_messages(self) -> DataFrame:
        """Read the order feed as strings, including resent messages."""
        return ORDERS.read(self.spark, self._path("order_info"))

    def line_messages(self) -> DataFrame:
        """Read the order line feed as strings, including resent messages."""
        return LINES.read(self.spark, self._path("order_detail"))

    def user_messages(self) -> DataFrame:
        """Read sign-ups and profile updates as strings."""
        return USERS.read(self.spark, self._path("user_info"))

    def skus(self) -> DataFrame:
        """Read the SKU catalogue."""
        return self._read("sku_info", schemas.SKU_SCHEMA)

    def provinces(self) -> DataFrame:
        """Read the provinces used by the sales map."""
        return self._read("province_info", schemas.PROVINCE_SCHEMA)

    def device_reviews(self) -> DataFrame:
        """Read the coupon abuse labels from manual device reviews."""
        return self._read("device_reviews", schemas.DEVICE_REVIEW_SCHEMA)

    def payment_adjustments(self) -> DataFrame:
        """Read charges and refunds recorded outside the change log, including duplicates."""
        return self._read("payment_adjustments", schemas.PAYMENT_ADJUSTMENT_SCHEMA)

    def sku_titles(self) -> DataFrame:
        """Read the full Chinese product titles of the SKUs."""
        return self._read("sku_titles", schemas.SKU_TITLE_SCHEMA)

    def search_words(self) -> DataFrame:
        """Read the dictionary for Chinese word segmentation."""
        return self._read("search_words", schemas.SEARCH_WORD_SCHEMA)

    def sale_searches(self) -> DataFrame:
        """Read the search queries entered on the sale detail page."""
        return self._read("sale_searches", schemas.SALE_SEARCH_SCHEMA)

    def orders(self) -> DataFrame:
        """Return the latest typed, masked record for each order."""
        return get_latest_orders(self.order_messages())

    def lines(self) -> DataFrame:
        """Return the latest typed record for each order line."""
        return get_latest_lines(self.line_messages())

    def users(self) -> DataFrame:
        """Return the latest typed record for each user."""
        return get_latest_users(self.user_messages())

    def sales(self) -> DataFrame:
        """Return one row per order line that has a matching order."""
        return join_sales(self.orders(), self.lines())

    def load_dashboard(self, root: str) -> Dashboard:
        """Load the daily-active, first-seen and order tables under `root`."""
        together(
            self.spark,
            lambda: daily_active_table(self.spark, root).put(
                filter_valid_startups(self.startups())
            ),
            lambda: update_first_seen_dates(self.spark, root, self.startups()),
            lambda: load_order_table(self.orders(), root),
        )
        return Dashboard(self.spark, root)

    def load_sale_details(self, root: str) -> Table:
        """Write the denormalized sale table under `root`, overwriting any previous output."""
        table = sale_table(self.spark, root)
        table.replace(build_sale_details(self.orders(), self.lines(), self.users()))
        return table

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))
