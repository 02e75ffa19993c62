"""Grouped totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure by `keys`, preserving column names so the result can be re-aggregated."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
