"""Cleansing rules for raw order, stock, product, customer and warehouse records.

Batch loads, streams and reports share these functions so that they apply the same definitions.
IDs are matched exactly, without trimming or case normalisation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tiermart.functions.dates import day_of, lenient_date, strict_date
from tiermart.functions.money import FLAT_USD_RATE
from tiermart.operators.joins import lookup
from tiermart.operators.latest import latest_by_key, deduplicate_incremental
from tiermart.operators.validation import is_complete

ORDER_REQUIRED = (
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
)
ORDER_RECENCY = ("order_updated_at", "event_id")
ORDER_DATES = ("order_date", "delivery_date")
UNKNOWN_STATUS = "UNKNOWN"
# Product catalogue columns used to enrich orders.
CATALOGUE_COLUMNS = ("category", "sub_category", "unit_price_standard")

STOCK_POSITION = ("product_id", "warehouse_id")
STOCK_KEY = (*STOCK_POSITION, "snapshot_date")
STOCK_REQUIRED = (*STOCK_KEY, "stock_on_hand", "reorder_threshold")

# The latest extract takes precedence, with ties broken by the highest record ID.
EXTRACT_RECENCY = ("landed_at", "record_id")


def get_latest_order_events(
    events: DataFrame, new: DataFrame | None = None
) -> DataFrame:
    """Return the latest complete event for each order, unmodified.

    Pass the `new` subset of `events` if the rest are already deduplicated, so that only the
    affected orders are shuffled.
    """
    complete_df = events.filter(is_complete(ORDER_REQUIRED))
    return deduplicate_incremental(complete_df, new, ["order_id"], ORDER_RECENCY)


def standardise_orders(orders: DataFrame, repair_dates: bool = False) -> DataFrame:
    """Parse dates, fill defaults and add the USD unit price. Invalid dates become null."""
    parse_date = lenient_date if repair_dates else strict_date
    return orders.withColumns(
        {
            **{name: parse_date(col(name)) for name in ORDER_DATES},
            "discount": coalesce("discount", lit(0).cast("decimal(5,2)")),
            "order_status": coalesce("order_status", lit(UNKNOWN_STATUS)),
            "unit_price_usd": col("unit_price") * FLAT_USD_RATE,
        }
    )


def get_current_orders(
    events: DataFrame, repair_dates: bool = False, new: DataFrame | None = None
) -> DataFrame:
    """Deduplicate order events and return one standardised row per order."""
    return standardise_orders(get_latest_order_events(events, new), repair_dates)


def enrich_orders(
    orders: DataFrame, products: DataFrame, events: DataFrame
) -> DataFrame:
    """Denormalise category and list price onto orders so that dashboards need no join.

    `events` holds the order events that `orders` was derived from.
    """
    catalogue_df = products.select("product_id", *CATALOGUE_COLUMNS)
    return lookup(orders, catalogue_df, ["product_id"], keys_from=events)


def repair_order_dates(events: DataFrame) -> DataFrame:
    """Parse order and delivery dates in any known format, with the outcome in `<date>_state`."""
    columns = {}
    for name in ORDER_DATES:
        raw_date = col(name)
        columns[name] = lenient_date(raw_date)
        columns[f"{name}_state"] = (
            when(raw_date.isNull(), "missing")
            .when(strict_date(raw_date).isNotNull(), "standard")
            .when(columns[name].isNotNull(), "repaired")
            .otherwise("unreadable")
        )
    return events.withColumns(columns)


def current_stock(records: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Return the latest complete stock record per product, warehouse and snapshot date.

    Null stock movements default to 0. Pass the `new` subset of `records` if the rest are already
    deduplicated, so that only the affected keys are shuffled.
    """
    complete_df = records.filter(is_complete(STOCK_REQUIRED))
    latest_df = deduplicate_incremental(complete_df, new, STOCK_KEY, EXTRACT_RECENCY)
    return latest_df.fillna(0, ["units_received", "units_dispatched"])


def get_current_products(catalogue: DataFrame) -> DataFrame:
    """Return the latest record for each product, even if it is absent from later extracts."""
    return latest_by_key(catalogue, ["product_id"], EXTRACT_RECENCY, for_join=True)


def get_current_customers(crm: DataFrame) -> DataFrame:
    """Return the latest record for each customer."""
    return latest_by_key(crm, ["customer_id"], EXTRACT_RECENCY, for_join=True)


def get_current_warehouses(warehouses: DataFrame) -> DataFrame:
    """Return the latest record for each warehouse."""
    return latest_by_key(warehouses, ["warehouse_id"], ["record_id"])


def get_end_of_day_states(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return the latest record per key and landing date, adding that date as `date_col`."""
    return latest_by_key(
        df.withColumn(date_col, day_of("landed_at")), [key, date_col], EXTRACT_RECENCY
    )
