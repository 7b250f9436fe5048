"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimyard.queries import (
    dimensions,
    facts,
    incident,
    integrity,
    learning,
    maintenance,
    providers,
    quality,
    spending,
    staging,
    streams,
    trends,
)

_QUERY_MODULES = (
    staging,
    dimensions,
    facts,
    quality,
    integrity,
    incident,
    spending,
    trends,
    providers,
    learning,
    maintenance,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
