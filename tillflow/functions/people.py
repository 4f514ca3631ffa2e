"""Column expressions for buyer profiles: phone masking, ages and demographic groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, datediff, floor, lit, substring, when

# Masking keeps the first four characters and appends seven asterisks, regardless of length.
VISIBLE_PHONE_CHARACTERS = 4
PHONE_MASK = "*******"

DAYS_PER_YEAR = 365

UNKNOWN = "unknown"
AGE_GROUPS = ["under_20", "20_to_30", "over_30", UNKNOWN]
GENDER_GROUPS = ["M", "F", UNKNOWN]


def mask_phone(phone: Column | str) -> Column:
    """Mask all but the prefix of a phone number, preserving nulls."""
    return concat(substring(phone, 1, VISIBLE_PHONE_CHARACTERS), lit(PHONE_MASK))


def age_on(as_of_date: Column | str, birth_date: Column | str) -> Column:
    """Return the age in whole 365-day years, or null if `birth_date` is after `as_of_date`."""
    days = datediff(as_of_date, birth_date)
    return when(days >= 0, floor(days / DAYS_PER_YEAR).cast("int"))


def age_group(age: Column) -> Column:
    """Bucket an age into `AGE_GROUPS`; the middle group includes both 20 and 30."""
    young, middle, older, _ = AGE_GROUPS
    return (
        when(age < 20, young)
        .when(age <= 30, middle)
        .when(age > 30, older)
        .otherwise(UNKNOWN)
    )


def to_gender_group(gender: Column) -> Column:
    """Map a gender to `GENDER_GROUPS` by exact match, defaulting to `UNKNOWN`."""
    return when(gender.isin(GENDER_GROUPS), gender).otherwise(UNKNOWN)
