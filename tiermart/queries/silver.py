"""Queries that cleanse raw records and load them into Silver."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiermart.functions.money import cast_to_double
from tiermart.plans import cleansing, silver
from tiermart.plans.currency import convert_to_dollars
from tiermart.plans.run import Run
from tiermart.queries.inputs import (
    LAST_MONTH,
    LOAD_DATE,
    RUN,
    Inputs,
    create_empty_lake,
)
from tiermart.session import run_concurrently


def silver_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate, standardise and enrich the order events; return the snapshot."""
    lake = create_empty_lake(spark)
    inputs = Inputs(spark, data_dir)
    silver.load_orders(lake, inputs.raw("order_events"), inputs.products(), RUN)
    orders = cast_to_double(lake.silver("orders").read(), "unit_price_usd")
    return orders.select(
        *orders.drop(*cleansing.CATALOGUE_COLUMNS).columns, *cleansing.CATALOGUE_COLUMNS
    )


def silver_orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the order events that lack a mandatory field and return them with the reason."""
    table = create_empty_lake(spark).quarantine("orders")
    events = Inputs(spark, data_dir).raw("order_events")
    silver.quarantine_snapshot(table, events, cleansing.ORDER_REQUIRED, RUN)
    return table.read().drop("load_date")


def silver_inventory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate inventory records, keep each day's latest stock count and return the snapshot."""
    lake = create_empty_lake(spark)
    silver.load_inventory(lake, Inputs(spark, data_dir).raw("inventory_snapshots"), RUN)
    return lake.silver("inventory").read().drop("landed_at")


def silver_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the accumulated catalogue extracts to one row per product."""
    lake = create_empty_lake(spark)
    silver.load_products(lake, Inputs(spark, data_dir).raw("product_catalogue"))
    return lake.silver("products").read().drop("record_id")


def silver_load_date_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three monthly order snapshots, then rerun one with more input and one with none."""
    table = create_empty_lake(spark).silver("orders")
    inputs = Inputs(spark, data_dir)
    columns = ["order_id", "event_id", "quantity", "order_status"]

    def load_snapshot(load_date: date, cutoff_date: date) -> None:
        orders = inputs.before(cutoff_date).orders().select(columns)
        silver.write_snapshot(table, orders, Run.on(load_date, RUN.run_id))

    november = date(2023, 11, 1)
    run_concurrently(
        spark,
        *(partial(load_snapshot, day, day) for day in (november, LAST_MONTH, LOAD_DATE))
    )
    load_snapshot(LAST_MONTH, cutoff_date=date(2023, 12, 8))
    load_snapshot(november, cutoff_date=date.min)
    return table.read().select("load_date", *columns)


def silver_orders_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders as of last month, upsert later events and return each order's merge action."""
    lake = create_empty_lake(spark)
    inputs = Inputs(spark, data_dir)
    initial_events = inputs.before(LAST_MONTH).raw("order_events")
    silver.merge_order_batch(lake, initial_events, Run.on(LAST_MONTH, RUN.run_id))
    merged_df = silver.merge_order_batch(
        lake, inputs.since(LAST_MONTH).raw("order_events"), RUN
    )
    return merged_df.select(
        "order_id",
        "event_id",
        "customer_id",
        "quantity",
        "order_status",
        "order_updated_at",
        "previous_event_id",
        "merge_action",
    )


def orders_currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's price to USD at its currency's exchange rate as of the order date."""
    inputs = Inputs(spark, data_dir)
    converted_df = convert_to_dollars(inputs.orders(), inputs.raw("fx_rates"))
    return cast_to_double(converted_df, "unit_price_usd").select(
        "order_id",
        "order_date",
        "currency",
        "rate_date",
        "rate_to_usd",
        "unit_price_usd",
    )


def order_dates_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's dates using known fallback formats and flag unparseable values."""
    latest_events = cleansing.get_latest_order_events(
        Inputs(spark, data_dir).raw("order_events")
    )
    return cleansing.repair_order_dates(latest_events).select(
        "order_id",
        "order_date",
        "order_date_state",
        "delivery_date",
        "delivery_date_state",
    )
