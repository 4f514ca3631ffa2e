"""Column expressions for CDC row images, stored as arrays of (col_name, col_value)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

ROW_IMAGE_TYPE = "array<struct<col_name: string, col_value: string>>"


def get_image_value(image: Column | str, name: Column | str) -> Column:
    """Return the last value for a column name, or null if it is missing from the image."""
    matches = F.filter(image, lambda entry: entry["col_name"] == name)
    return try_element_at(matches, lit(-1))["col_value"]


def tidy_image(image: Column) -> Column:
    """Deduplicate and sort an image by name, dropping null names; a null image becomes empty."""
    names = array_distinct(array_compact(image["col_name"]))
    deduplicated = transform(
        names,
        lambda name: struct(
            name.alias("col_name"), get_image_value(image, name).alias("col_value")
        ),
    )
    entries = when(size(names) == size(image), image).otherwise(deduplicated)
    return coalesce(sort_array(entries), array().cast(ROW_IMAGE_TYPE))
