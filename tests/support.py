"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
from pyarrow import Table
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.functions.times import epoch_ms
from tillflow.plans.expected import with_ctes

SALE_DAY = datetime(2019, 3, 4, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the sale day."""
    return SALE_DAY + timedelta(seconds=seconds)


def epoch_ms_at(seconds: float) -> int:
    """Return `timestamp_at(seconds)` in epoch milliseconds."""
    return epoch_ms(timestamp_at(seconds))


def make_arrow_table(schema: str, records: Iterable[dict | tuple]) -> Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        return [(v is not None, repr(v) if isinstance(v, list) else v) for v in record]

    return sorted(
        (tuple(_normalize_value(value) for value in record) for record in records),
        key=sort_key,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def list_parquet_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet part files under a directory."""
    return set(folder.rglob("part-*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


class ShopData:
    """A directory of shop tables exposed as DuckDB views."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        self._duck = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._duck.read_parquet(str(file_pattern)).create_view(path.stem)

    def relation(self, query: str) -> duckdb.DuckDBPyRelation:
        """Return a DuckDB relation for a query, which may reference the library's shared CTEs."""
        return self._duck.sql(with_ctes(query))

    def rows(self, query: str) -> list[tuple]:
        """Run a query and return its rows as sorted tuples."""
        return _sort_rows(self.relation(query).fetchall())
