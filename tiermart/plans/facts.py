"""Build the sales and inventory fact tables with their surrogate keys and measures.

If the input is not read directly from a stored table, pass its upstream table as `keys_from`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tiermart.functions.dates import date_key
from tiermart.functions.money import gross_revenue, net_revenue
from tiermart.operators.joins import lookup_all
from tiermart.operators.scd import Dimension
from tiermart.plans.dimensions import CUSTOMER, PRODUCT, WAREHOUSE

_SALES_INPUT_COLUMNS = ("quantity", "unit_price_usd", "discount")


def with_surrogate_keys(
    facts: DataFrame,
    *dimensions: tuple[Dimension, DataFrame],
    keys_from: DataFrame | None = None
) -> DataFrame:
    """Look up each dimension's surrogate key. Unmatched rows get null surrogate and natural keys.

    If a dimension has duplicate natural keys, the highest surrogate key is used to prevent join
    fan-out.
    """
    keyed_df = lookup_all(
        facts,
        *(
            (
                dim_df.groupBy(dim.key).agg(F.max(dim.surrogate).alias(dim.surrogate)),
                [dim.key],
            )
            for dim, dim_df in dimensions
        ),
        keys_from=keys_from,
    )
    return keyed_df.withColumns(
        {dim.key: when(isnotnull(dim.surrogate), col(dim.key)) for dim, _ in dimensions}
    )


def with_sales_measures(orders: DataFrame) -> DataFrame:
    """Add the date key, gross revenue and net revenue to standardised orders."""
    return orders.withColumns(
        {
            "date_key": date_key(col("order_date")),
            "gross_revenue": gross_revenue(),
            "net_revenue": net_revenue(),
        }
    )


def stock_vs_threshold() -> Column:
    """Return stock on hand minus the reorder threshold. A negative value means a reorder is due."""
    return col("stock_on_hand").cast("bigint") - col("reorder_threshold")


def fact_sales(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_warehouse: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Build the sales fact with one row per order, keyed to the customer's current version."""
    id_cols = [dim.key for dim in (CUSTOMER, PRODUCT, WAREHOUSE)]
    keyed_df = with_surrogate_keys(
        orders.select(
            "order_id", *id_cols, "order_date", *_SALES_INPUT_COLUMNS, "order_status"
        ),
        (CUSTOMER, dim_customer.filter("is_current")),
        (PRODUCT, dim_product),
        (WAREHOUSE, dim_warehouse),
        keys_from=keys_from,
    )
    return with_sales_measures(keyed_df).select(
        "order_id",
        *(dim.surrogate for dim in (CUSTOMER, PRODUCT, WAREHOUSE)),
        *id_cols,
        "date_key",
        *_SALES_INPUT_COLUMNS,
        "gross_revenue",
        "net_revenue",
        "order_status",
    )


def fact_inventory(
    stock: DataFrame,
    dim_product: DataFrame,
    dim_warehouse: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Build the inventory fact with one row per product, warehouse and snapshot date."""
    dimensions = (PRODUCT, dim_product), (WAREHOUSE, dim_warehouse)
    return with_surrogate_keys(stock, *dimensions, keys_from=keys_from).select(
        *(dim.surrogate for dim in (PRODUCT, WAREHOUSE)),
        *(dim.key for dim in (PRODUCT, WAREHOUSE)),
        date_key(col("snapshot_date")).alias("date_key"),
        "stock_on_hand",
        "reorder_threshold",
        "units_received",
        "units_dispatched",
        stock_vs_threshold().alias("stock_vs_threshold"),
    )
