"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiermart.queries import (
    dimensions,
    gold,
    ingestion,
    maintenance,
    quality,
    reports,
    silver,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    silver,
    dimensions,
    gold,
    maintenance,
    quality,
    reports,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
