"""Array literals for index-based lookups that avoid a join."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike `lit`, this sends all values to the JVM in one call."""
    values_json = json.dumps(
        [None if value is None else str(value) for value in values]
    )
    return from_json(lit(values_json), "array<string>").cast(f"array<{element_type}>")
