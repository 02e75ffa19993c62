"""Pre-aggregated KPI tables for dashboards, each built from the facts of one load date.

Facts are aggregated by product before the product join, so the join processes a few rows per
product and avoids skew from best-sellers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from tiermart.functions.dates import calendar_year_month
from tiermart.functions.money import VALUE_BUCKETS, value_bucket
from tiermart.operators.totals import sum_by

REVENUE_GROUP = ("year", "month", "category")
REVENUE_MEASURES = ("total_net_revenue", "total_units_sold", "order_count")


def _with_category(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    return product_totals.join(
        products.select("product_id", "category"), "product_id", "left"
    )


def monthly_revenue_by_category(
    sales: DataFrame, products: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Aggregate net revenue, units and orders by month and category (null where unknown).

    `sales` has one row per order, so the row count is the distinct order count. Each entry in
    `count_conditions` adds a column counting the orders that match it.
    """
    product_totals = (
        sales.withColumns(calendar_year_month(col("date_key")))
        .groupBy("year", "month", "product_id")
        .agg(
            F.sum("net_revenue").alias("total_net_revenue"),
            F.sum("quantity").alias("total_units_sold"),
            count("*").alias("order_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    measures = [*REVENUE_MEASURES, *count_conditions]
    return sum_by(_with_category(product_totals, products), REVENUE_GROUP, measures)


def build_restatement(published: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Compare two versions of the monthly revenue table, using 0 where a group is missing."""
    before, after = (
        df.withColumnsRenamed(
            {
                "total_net_revenue": f"revenue_{suffix}",
                "order_count": f"orders_{suffix}",
            }
        )
        for suffix, df in (("before", published), ("after", refreshed))
    )
    measures = ["revenue_before", "revenue_after", "orders_before", "orders_after"]
    combined_df = before.unionByName(after, allowMissingColumns=True)
    return sum_by(combined_df, REVENUE_GROUP, measures).fillna(0, measures)


def customer_lifetime_value(
    sales: DataFrame, buckets: Sequence[tuple[str, int]] = VALUE_BUCKETS
) -> DataFrame:
    """Sum net revenue per customer and assign a CLV bucket. Unknown customers share a null key."""
    return (
        sales.groupBy("customer_sk", "customer_id")
        .agg(F.sum("net_revenue").alias("lifetime_value"))
        .withColumn("clv_bucket", value_bucket(col("lifetime_value"), buckets))
    )


def inventory_turnover(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units dispatched, mean stock and their ratio (null if the mean is 0) by category."""
    product_totals = stock.groupBy("product_id").agg(
        F.sum("units_dispatched").alias("dispatched"),
        F.sum("stock_on_hand").alias("held"),
        count("*").alias("counts"),
    )
    return (
        _with_category(product_totals, products)
        .groupBy("category")
        .agg(
            F.sum("dispatched").alias("total_dispatched"),
            (F.sum("held") / F.sum("counts")).alias("avg_stock"),
        )
        .withColumn("turnover_ratio", try_divide("total_dispatched", "avg_stock"))
    )
