"""Queries that load and validate the dimensions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tiermart.operators import scd
from tiermart.operators.validation import is_complete
from tiermart.plans import dimensions
from tiermart.plans.cleansing import ORDER_REQUIRED
from tiermart.plans.dimensions import CUSTOMER, STRICT_CUSTOMER
from tiermart.queries.inputs import LOAD_DATE, MID_YEAR, Inputs, create_empty_lake


def _merge_into_stored_dimension(
    inputs: Inputs, dimension: scd.Dimension, **options: bool
) -> DataFrame:
    table = create_empty_lake(inputs.spark).gold("dim_customer")
    table.overwrite(inputs.raw("customer_dim_stored"))
    dimensions.load_customer_dimension(
        table, inputs.customers(), LOAD_DATE, dimension, **options
    )
    return table.read()


def dim_customer_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the customer dimension from the latest CRM rows."""
    table = create_empty_lake(spark).gold("dim_customer")
    dimensions.load_customer_dimension(
        table, Inputs(spark, data_dir).customers(), LOAD_DATE
    )
    return table.read()


def dim_customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CRM data into the SCD2 dimension, adding a version when city or tier changes."""
    return _merge_into_stored_dimension(Inputs(spark, data_dir), CUSTOMER)


def scd2_merge_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD2 merge with null-safe change detection and in-place name and email updates."""
    return _merge_into_stored_dimension(
        Inputs(spark, data_dir), STRICT_CUSTOMER, record_actions=True
    )


def scd2_merge_closing_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD2 merge and expire customers that are no longer in the CRM."""
    dimension = replace(CUSTOMER, close_absent=True)
    return _merge_into_stored_dimension(
        Inputs(spark, data_dir), dimension, record_actions=True
    )


def scd2_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's change by comparing CRM data with the current dimension rows."""
    inputs = Inputs(spark, data_dir)
    return scd.classify_changes(
        inputs.raw("customer_dim_stored"), inputs.customers(), CUSTOMER
    )


def scd2_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer history as if every CRM extract had been merged nightly."""
    table = create_empty_lake(spark).gold("dim_customer")
    existing_df = table.read_or_empty(dimensions.NUMBERED_VERSION_SCHEMA)
    crm = Inputs(spark, data_dir).raw("crm_customers")
    table.overwrite(dimensions.replay_customer_versions(existing_df, crm))
    return table.read()


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose SCD2 history has invalid flags, date ranges or keys."""
    return scd.find_history_violations(
        Inputs(spark, data_dir).raw("customer_dim_stored"), CUSTOMER
    )


def scd2_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CRM data into the SCD2 dimension, then count its total, current and historical rows."""
    return _merge_into_stored_dimension(Inputs(spark, data_dir), CUSTOMER).agg(
        *scd.version_counts()
    )


def surrogate_keys_for_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to new customers, starting above the dimension's maximum key."""
    inputs = Inputs(spark, data_dir)
    key = CUSTOMER.key
    existing_df = inputs.raw("customer_dim_stored")
    source_keys = inputs.raw("crm_customers").select(key).distinct()
    new_keys = source_keys.join(existing_df.select(key).distinct(), key, "left_anti")
    return scd.assign_surrogate_keys(new_keys, [key], CUSTOMER.surrogate, existing_df)


def dim_customer_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers twice, adding inferred members for those with orders but no CRM row yet."""
    table = create_empty_lake(spark).gold("dim_customer_members")
    for load_date, inputs in Inputs(spark, data_dir).two_loads(MID_YEAR):
        valid_events = inputs.raw("order_events").filter(is_complete(ORDER_REQUIRED))
        dimensions.load_members(table, inputs.customers(), valid_events, load_date)
    return table.read().drop("in_crm")


def dim_product_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products twice; the second load applies SCD1 updates and preserves surrogate keys."""
    table = create_empty_lake(spark).gold("dim_product")
    for load_date, inputs in Inputs(spark, data_dir).two_loads(MID_YEAR):
        dimensions.load_product_dimension(table, inputs.products(), load_date)
    return table.read()


def dim_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse dimension from the site list."""
    table = create_empty_lake(spark).gold("dim_warehouse")
    dimensions.load_warehouse_dimension(table, Inputs(spark, data_dir).warehouses())
    return table.read()
