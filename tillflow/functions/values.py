"""Strict parsers for typed values that database feeds encode as strings.

A value must fully match the expected format, using ASCII digits; malformed values become null.
Spark's built-in casts are too lenient: they trim whitespace and accept a date as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

MONEY_TYPE = "decimal(18,2)"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_MONEY_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
_QUANTITY_PATTERN = r"[0-9]{1,4}"


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    value = col(text) if isinstance(text, str) else text
    return when(value.rlike(rf"\A{pattern}\z"), value)


def read_time(text: Column | str) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` string as a UTC timestamp."""
    return concat(_null_unless_matches(text, _TIMESTAMP_PATTERN), lit("Z")).try_cast(
        "timestamp"
    )


def read_date(text: Column | str) -> Column:
    """Parse a valid `yyyy-MM-dd` string as a date."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def read_money(text: Column | str) -> Column:
    """Parse a decimal amount: optional minus sign, up to ten integer and two fractional digits."""
    return _null_unless_matches(text, _MONEY_PATTERN).try_cast(MONEY_TYPE)


def read_quantity(text: Column | str) -> Column:
    """Parse one to four digits as an integer."""
    return _null_unless_matches(text, _QUANTITY_PATTERN).try_cast("int")


def is_blank(text: Column) -> Column:
    """Return true for null or an empty string."""
    return text.isNull() | (text == "")


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as exact decimals, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts as exact decimals, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def count_sum_or_zero(count: Column | str) -> Column:
    """Sum counts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(count), lit(0))
