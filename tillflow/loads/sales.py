"""Repair the sale table with the order and line matches that the streaming join missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct, when

from tillflow.operators.sales import (
    SALE_VALUE_COLUMNS,
    convert_pairs_to_sales,
    prepare_lines_for_join,
    prepare_orders_for_join,
)
from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import first_per_key
from tillflow.sources.folders import materialize
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.sources.serving import sale_bootstrap_table


def repair_sales(
    order_messages: DataFrame, line_messages: DataFrame, table: RevisedTable
) -> DataFrame:
    """Join the latest line and order messages with no time bound; apply and return the changes.

    Only changed date partitions are rewritten. A rerun completes an interrupted repair and is a
    no-op after a successful one. The table's streaming job must be stopped between micro-batches.
    """
    line_key = "order_detail_id"
    orders = first_per_key(
        prepare_orders_for_join(order_messages), ["id"], desc("order_position")
    )
    lines = first_per_key(
        prepare_lines_for_join(line_messages), [line_key], desc("line_position")
    )
    repaired = convert_pairs_to_sales(
        skew_join(lines, orders.withColumnRenamed("id", "order_id"), "order_id")
    )

    def prepare_for_diff(sales: DataFrame, side: str) -> DataFrame:
        values = struct(*SALE_VALUE_COLUMNS).alias(f"{side}_values")
        return sales.select(line_key, struct(*table.columns).alias(side), values)

    joined = prepare_for_diff(table.read(), "old").join(
        prepare_for_diff(repaired, "new"), line_key, "full_outer"
    )
    changes = materialize(
        joined.filter("NOT old_values <=> new_values").select(line_key, "old", "new")
    )
    sale_bootstrap_table(table).append(changes.filter(isnull("old")).select("new.*"))
    table.amend(
        changes.filter(isnotnull("new")).select("new.*"),
        deleted=changes.filter(isnotnull("old")).select("old.*"),
    )
    action = when(isnull("old"), "inserted").when(isnull("new"), "removed")
    return changes.select(
        line_key,
        action.otherwise("replaced").alias("action"),
        col("old.dt").alias("old_dt"),
        col("new.dt").alias("new_dt"),
        "new.order_id",
        "new.order_status",
        "new.sku_price",
    )
