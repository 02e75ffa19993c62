"""Column expressions for monetary amounts.

Amounts are stored and summed as exact decimals, so totals don't depend on partitioning and
threshold comparisons are exact. They are cast to double only for presentation.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

# Fixed USD exchange rate applied to every price in the star schema.
FLAT_USD_RATE = Decimal("1.27")

# Lifetime-value buckets and their inclusive lower bounds, in descending order.
VALUE_BUCKETS = (("Platinum", 10000), ("Gold", 5000), ("Silver", 1000))
LOWEST_BUCKET = "Bronze"


def gross_revenue() -> Column:
    """Return a standardised order's revenue before discount."""
    return col("quantity") * col("unit_price_usd")


def net_revenue() -> Column:
    """Return a standardised order's revenue after discount, where `discount` is a fraction."""
    return gross_revenue() * (1 - col("discount"))


def value_bucket(
    value: Column, buckets: Sequence[tuple[str, int]] = VALUE_BUCKETS
) -> Column:
    """Return the first bucket whose threshold `value` meets, or `LOWEST_BUCKET` if none match."""
    cases = [when(value >= threshold, name) for name, threshold in buckets]
    return coalesce(*cases, lit(LOWEST_BUCKET))


def cast_to_double(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Cast decimal amount columns to double for presentation."""
    return df.withColumns({name: col(name).cast("double") for name in amount_cols})
