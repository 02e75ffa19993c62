"""Convert order prices to USD at daily exchange rates instead of the star schema's flat rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    trim,
    when,
)

from tiermart.functions.text import ascii_upper
from tiermart.operators.joins import lookup
from tiermart.storage.scratch import pin

DOLLAR = "USD"
DEFAULT_CURRENCY = "GBP"
# Stores any price multiplied by any rate below 100 USD without loss of precision.
STORED_PRICE_TYPE = "decimal(18,8)"


def _forward_fill_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill each currency's rates across weekends and other gaps between quotes."""
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    return (
        quotes.withColumn("until", coalesce(next_rate_date - 1, "rate_date"))
        .withColumn("_day", explode(sequence("rate_date", "until")))
        .select("currency", "_day", "rate_date", "rate_to_usd")
    )


def convert_to_dollars(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert prices to USD at the latest rate on or before the order date, or null if none exists.

    `rates` must have at most one row per currency and date. Forward-filling the rates turns the
    as-of join into an equi-join lookup. This avoids shuffling the orders, which are skewed towards
    one currency.
    """
    quotes = rates.filter(col("rate_to_usd").isNotNull() & (col("currency") != DOLLAR))
    last_quotes = quotes.groupBy("currency").agg(
        F.max("rate_date").alias("_last_quote")
    )
    order_date = col("order_date")
    last_rate_date = col("_last_quote")

    currency = coalesce(ascii_upper(trim("currency")), lit(DEFAULT_CURRENCY))
    keyed_df = lookup(
        orders.withColumn("currency", currency), last_quotes, ["currency"]
    ).withColumn(
        "_day", when(order_date > last_rate_date, last_rate_date).otherwise(order_date)
    )
    identity_rate = lit(1).cast(rates.schema["rate_to_usd"].dataType)
    rate = when(col("currency") == DOLLAR, identity_rate).otherwise(col("rate_to_usd"))
    return (
        lookup(keyed_df, pin(_forward_fill_rates(quotes)), ["currency", "_day"])
        .withColumns({"rate_to_usd": rate, "unit_price_usd": col("unit_price") * rate})
        .drop("_day", "_last_quote")
    )


def revalue_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Recalculate standardised orders' USD prices at daily rates, keeping the input columns."""
    return convert_to_dollars(orders, rates).select(orders.columns)
