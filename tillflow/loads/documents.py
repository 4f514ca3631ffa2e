"""Bulk writes of documents with optional ids."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, isnotnull, isnull, lit

from tillflow.relational.ranking import first_per_key
from tillflow.sources.keyed_tables import RevisedTable
from tillflow.sources.tables import Table

logger = logging.getLogger(__name__)


class DocumentStore:
    """Upserts documents by `doc_id` (last write wins) and appends those without an id.

    `schema` declares the document columns other than `doc_id`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        doc_schema = f"doc_id string, {schema}"
        self.by_id = RevisedTable(spark, f"{path}/by_id", doc_schema, keys=["doc_id"])
        self.appended = Table(
            spark, f"{path}/appended", f"{doc_schema}, bulk_id bigint", "bulk_id"
        )

    def write(self, docs: DataFrame, bulk_id: int, order: Sequence[str]) -> int:
        """Write a batch of documents, sequenced by the `order` columns, and return its row count.

        Bulk ids increase from 0, and retrying with the same id creates no duplicates.
        An empty batch leaves the store unchanged.
        """
        total_count, keyed_count = docs.agg(count("*"), count("doc_id")).first()
        if keyed_count:
            latest_first = [desc(name) for name in order]
            latest = first_per_key(
                docs.filter(isnotnull("doc_id")), ["doc_id"], *latest_first
            )
            self.by_id.for_batch(bulk_id).put(latest)
        if total_count > keyed_count:
            without_id = docs.filter(isnull("doc_id"))
            self.appended.replace_partitions(
                without_id.withColumn("bulk_id", lit(bulk_id))
            )
        logger.info("bulk %d held %d documents", bulk_id, total_count)
        return total_count

    def read(self) -> DataFrame:
        """Return all stored documents."""
        return self.by_id.read().unionByName(self.appended.read().drop("bulk_id"))
