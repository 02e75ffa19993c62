"""Queries that replay a dataset through a stream, with restarts, and return the sink table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiermart.functions.money import cast_to_double
from tiermart.plans.cleansing import EXTRACT_RECENCY
from tiermart.plans.control import ORDERS
from tiermart.queries.inputs import Inputs, create_empty_lake
from tiermart.storage.lake import Lake
from tiermart.storage.scratch import pin
from tiermart.streaming import bronze, dimensions, inventory, orders
from tiermart.streaming.feed import Feed
from tiermart.streaming.replay import replay_history


def _replay_dataset(
    inputs: Inputs, dataset: str, start: Callable[[Lake, Feed], StreamingQuery]
) -> Lake:
    lake = create_empty_lake(inputs.spark)
    source_df = inputs.raw(dataset)
    feed = Feed(inputs.spark, f"{lake.root}/inbox/{dataset}", source_df.schema)
    replay_history(source_df, feed, partial(start, lake))
    return lake


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming order files to Bronze with audit columns, exactly once."""
    start = partial(bronze.start_bronze_ingest, source_system=ORDERS.source_system)
    lake = _replay_dataset(Inputs(spark, data_dir), "order_events", start)
    return lake.bronze(ORDERS.source_system).read()


def stream_order_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order events, regardless of how often or how late they arrive."""
    lake = _replay_dataset(
        Inputs(spark, data_dir), "order_events", orders.start_event_dedup
    )
    return orders.unique_events(lake).read().drop("landed_on")


def stream_silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest valid event, quarantining events missing required fields."""
    lake = _replay_dataset(
        Inputs(spark, data_dir), "order_events", orders.start_order_upserts
    )
    return cast_to_double(orders.live_orders(lake).read(), "unit_price_usd").select(
        "order_id",
        "event_id",
        "customer_id",
        "product_id",
        "warehouse_id",
        "order_date",
        "quantity",
        "unit_price_usd",
        "discount",
        "order_status",
        "order_updated_at",
    )


def stream_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of the order events that would be quarantined."""
    lake = _replay_dataset(
        Inputs(spark, data_dir), "order_events", orders.start_quarantine_alerts
    )
    return orders.hourly_quarantine(lake).read()


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly revenue by category, retracting the previous values of updated orders."""
    inputs = Inputs(spark, data_dir)
    categories = pin(inputs.products().select("product_id", "category"))
    start = partial(orders.start_monthly_revenue, products=categories)
    revenue = orders.live_monthly_revenue(
        _replay_dataset(inputs, "order_events", start)
    ).read()
    return cast_to_double(revenue, "total_net_revenue")


def stream_dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming catalogue extracts into the product dimension (SCD Type 1)."""
    lake = _replay_dataset(
        Inputs(spark, data_dir), "product_catalogue", dimensions.start_product_upserts
    )
    return dimensions.live_products(lake).read().drop("record_id")


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain customer history from incoming CRM extracts (SCD Type 2)."""
    lake = _replay_dataset(
        Inputs(spark, data_dir), "crm_customers", dimensions.start_customer_history
    )
    return dimensions.live_customer_history(lake).read()


def stream_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current stock per product and warehouse, with a reorder flag."""
    inputs = Inputs(spark, data_dir)
    lake = _replay_dataset(
        inputs, "inventory_snapshots", inventory.start_stock_positions
    )
    return inventory.stock_positions(lake).read().drop(*EXTRACT_RECENCY)
