"""Queries for the sales, customer and inventory dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tiermart.queries.inputs import LOAD_DATE, Inputs
from tiermart.reports import customers, fulfilment, inventory, sales


def sales_rollup_by_region_and_category(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Roll up revenue, units and buyers by warehouse region and category, including totals."""
    inputs = Inputs(spark, data_dir)
    return sales.region_category_rollup(
        inputs.orders(), inputs.products(), inputs.warehouses()
    )


def top_products_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and month."""
    inputs = Inputs(spark, data_dir)
    return sales.top_products(inputs.orders(), inputs.products())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category with rolling 7-day and month-to-date totals."""
    inputs = Inputs(spark, data_dir)
    return sales.daily_revenue(inputs.orders(), inputs.products())


def sales_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's actual revenue with revenue at list price as of the order date."""
    inputs = Inputs(spark, data_dir)
    return sales.revenue_vs_list_price(inputs.orders(), inputs.raw("product_catalogue"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of net revenue."""
    return sales.abc_classes(Inputs(spark, data_dir).orders())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and buyer counts per category, by month and overall."""
    inputs = Inputs(spark, data_dir)
    return sales.estimated_buyers(inputs.raw("order_events"), inputs.products())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per category."""
    inputs = Inputs(spark, data_dir)
    return sales.order_value_quantiles(inputs.orders(), inputs.products())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each order status transition."""
    return fulfilment.status_transitions(Inputs(spark, data_dir).raw("order_events"))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and p95 delivery lead time in days per warehouse and month."""
    return fulfilment.lead_times(Inputs(spark, data_dir).orders())


def fact_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with the customer's city and tier as of the order date, and current tier."""
    inputs = Inputs(spark, data_dir)
    return customers.customer_state_as_of_order(
        inputs.orders(), inputs.raw("crm_customers")
    )


def loyalty_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loyalty tier transitions per month."""
    return customers.tier_transitions(Inputs(spark, data_dir).raw("crm_customers"))


def customer_base_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city and tier as of each month end."""
    return customers.base_at_month_end(Inputs(spark, data_dir).raw("crm_customers"))


def clv_bucket_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each customer's cumulative revenue first reached each CLV bucket."""
    return customers.value_milestones(Inputs(spark, data_dir).orders())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customers and revenue for each first-order cohort."""
    return customers.cohort_retention(Inputs(spark, data_dir).orders())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Inputs(spark, data_dir).orders(), before=LOAD_DATE)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CRM accounts linked transitively by shared email addresses or phone numbers."""
    return customers.identity_groups(Inputs(spark, data_dir).raw("crm_customers"))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products currently below the reorder threshold at a warehouse, with days of cover."""
    return inventory.stock_below_threshold(Inputs(spark, data_dir).stock())


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive out-of-stock days per product and warehouse."""
    return inventory.stockout_periods(Inputs(spark, data_dir).stock())


def inventory_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when stock does not reconcile with the previous day's balance plus movements."""
    return inventory.balance_discrepancies(Inputs(spark, data_dir).stock())


def inventory_daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock value at list price per warehouse, forward-filling missing counts."""
    inputs = Inputs(spark, data_dir)
    return inventory.daily_valuation(inputs.stock(), inputs.products())


def sales_against_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units ordered, units dispatched and mean stock per product, warehouse and month."""
    inputs = Inputs(spark, data_dir)
    return inventory.ordered_and_dispatched(inputs.orders(), inputs.stock())


def orders_exceeding_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose quantity exceeds the warehouse's last reported stock."""
    inputs = Inputs(spark, data_dir)
    return inventory.orders_short_of_stock(inputs.orders(), inputs.stock())
