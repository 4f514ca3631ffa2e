"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillflow.plans import (
    abuse,
    audience,
    dashboard,
    estimates,
    ingest,
    learning,
    loads,
    quality,
    sales,
    streams,
)

MODULES = (
    ingest,
    streams,
    loads,
    dashboard,
    audience,
    sales,
    abuse,
    quality,
    estimates,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
