"""Data quality and governance queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tiermart.operators.profiling import find_frequent_values
from tiermart.plans.control import STANDARD_SOURCES
from tiermart.queries.inputs import Inputs
from tiermart.reports import governance, quality


def orders_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order events that fail each data quality rule, with an alert flag."""
    return quality.order_rule_failures(Inputs(spark, data_dir).raw("order_events"))


def quarantine_recovery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether Silver has the latest state of each order with quarantined events."""
    return quality.quarantine_recovery(Inputs(spark, data_dir).raw("order_events"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order event counts per nightly load: quarantined, duplicate, superseded or kept."""
    return quality.reconcile_orders(Inputs(spark, data_dir).raw("order_events"))


def watermark_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order events per night that a strict watermark misses and a 3-day lookback recovers."""
    events = Inputs(spark, data_dir).raw("order_events")
    return quality.late_rows(events, "order_updated_at", overlap=timedelta(hours=72))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys in orders and stock records that have no matching dimension row."""
    inputs = Inputs(spark, data_dir)
    dimensions_by_key = {
        "customer_id": inputs.raw("crm_customers"),
        "product_id": inputs.raw("product_catalogue"),
        "warehouse_id": inputs.raw("warehouse_sites"),
    }
    facts = {"fact_sales": inputs.orders(), "fact_inventory": inputs.stock()}
    return quality.orphan_keys(facts, dimensions_by_key)


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the string columns of the order, customer and product tables for PII."""
    dataset_names = (
        "order_events",
        "crm_customers",
        "customer_dim_stored",
        "product_catalogue",
    )
    inputs = Inputs(spark, data_dir)
    return governance.scan_for_pii({name: inputs.raw(name) for name in dataset_names})


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four sources."""
    dataset_names = (source.source_dataset for source in STANDARD_SOURCES)
    inputs = Inputs(spark, data_dir)
    return governance.profile_tables({name: inputs.raw(name) for name in dataset_names})


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and warehouse keys that appear in at least 1% of order events."""
    events = Inputs(spark, data_dir).raw("order_events")
    hot_keys = find_frequent_values(
        events, ["customer_id", "product_id", "warehouse_id"], share=0.01
    )
    return hot_keys.withColumnRenamed("key_rows", "rows_estimate")
