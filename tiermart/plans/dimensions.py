"""Load the customer, product, warehouse and date dimensions. Surrogate keys never change."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    dayname,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from tiermart.functions.dates import CALENDAR_END, CALENDAR_START, date_key
from tiermart.operators import scd
from tiermart.operators.scd import MERGE_ACTION, Dimension
from tiermart.plans.cleansing import get_end_of_day_states
from tiermart.schemas import CUSTOMER_VERSION_FIELDS, to_ddl
from tiermart.storage.pointers import Batch
from tiermart.storage.table import RefusedWrite, Table

logger = logging.getLogger(__name__)

CUSTOMER = Dimension(
    key="customer_id",
    surrogate="customer_sk",
    attributes=("customer_name", "email", "city", "loyalty_tier"),
    tracked=("city", "loyalty_tier"),
)
# Also creates versions for changes to or from null, and updates name and email in place (Type 1).
STRICT_CUSTOMER = replace(
    CUSTOMER, nulls_differ=True, corrected=("customer_name", "email")
)
# SCD Type 1 customer dimension that includes inferred members.
MEMBER = Dimension(
    key="customer_id",
    surrogate="customer_sk",
    attributes=("customer_name", "city", "loyalty_tier", "in_crm"),
)
PRODUCT = Dimension(
    key="product_id",
    surrogate="product_sk",
    attributes=(
        "product_name",
        "category",
        "sub_category",
        "unit_price_standard",
        "is_active",
    ),
)
WAREHOUSE = Dimension(
    key="warehouse_id",
    surrogate="warehouse_sk",
    attributes=("warehouse_name", "city", "region", "country", "is_active"),
)

NUMBERED_VERSION_SCHEMA = to_ddl({**CUSTOMER_VERSION_FIELDS, "version_no": "int"})


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension from `start` to `end` inclusive, using ISO week numbers."""
    day = date_add(lit(start), col("id").cast("int"))
    return spark.range(0, (end - start).days + 1, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).alias("week"),
        date_format(day, "EEEE").alias("day_of_week"),
        dayname(day).isin("Sat", "Sun").alias("is_weekend"),
    )


def load_date_dimension(table: Table) -> None:
    """Write the date dimension unless the configured date range is already loaded."""
    batch = Batch(f"{CALENDAR_START} to {CALENDAR_END}")
    if table.missing(batch):
        table.overwrite(build_date_dimension(table.spark), batch)


def require_chronological_load(table: Table, load_date: date) -> None:
    """Reject an out-of-order load, which would end versions before they start or revert updates."""
    last = table.current().load_date if table.exists() else None
    if last is not None and load_date < last:
        raise RefusedWrite(
            f"{table.path} was loaded on {last} and can't go back to {load_date}"
        )


def upsert_dimension(
    table: Table, source_df: DataFrame, dimension: Dimension, **extra: str
) -> DataFrame:
    """Return the SCD Type 1 merge of `source_df` into `table` without writing it.

    `extra` maps any additional target columns to their data types.
    """
    dtypes = dict(source_df.dtypes)
    columns = {name: dtypes[name] for name in (dimension.key, *dimension.attributes)}
    target_df = table.read_or_empty(
        to_ddl({dimension.surrogate: "bigint", **columns, **extra})
    )
    return scd.merge_scd1(target_df, source_df, dimension)


def with_default_active_flag(df: DataFrame) -> DataFrame:
    """Default null `is_active` values to true for products and warehouses."""
    return df.fillna(True, ["is_active"])


def load_product_dimension(table: Table, products: DataFrame, load_date: date) -> None:
    """Upsert products, setting `last_updated` to the load date on inserted and updated rows."""
    require_chronological_load(table, load_date)
    merged_df = upsert_dimension(
        table, with_default_active_flag(products), PRODUCT, last_updated="date"
    )
    last_updated = when(col(MERGE_ACTION) == "kept", col("last_updated")).otherwise(
        lit(load_date)
    )
    output_df = merged_df.withColumn("last_updated", last_updated).drop(MERGE_ACTION)
    table.overwrite(output_df, operation="MERGE", load_date=load_date)


def load_warehouse_dimension(table: Table, warehouses: DataFrame) -> None:
    """Upsert warehouses into the warehouse dimension."""
    merged_df = upsert_dimension(table, with_default_active_flag(warehouses), WAREHOUSE)
    table.overwrite(merged_df.drop(MERGE_ACTION), operation="MERGE")


def load_customer_dimension(
    table: Table,
    customers: DataFrame,
    load_date: date,
    dimension: Dimension = CUSTOMER,
    record_actions: bool = False,
) -> dict[str, int]:
    """Create or merge into the SCD Type 2 customer dimension and return its row counts.

    Versions are expired and inserted in one commit, so readers never see a customer without a
    current row. With `record_actions`, the `merge_action` column records this load's action for
    each row.
    """
    require_chronological_load(table, load_date)
    target_df = table.read_or_empty(to_ddl(CUSTOMER_VERSION_FIELDS)).drop(MERGE_ACTION)
    merged_df = scd.merge_scd2(target_df, customers, dimension, load_date)
    metrics = Observation()
    if not record_actions:
        merged_df = merged_df.drop(MERGE_ACTION)
    observed_df = merged_df.observe(metrics, *scd.version_counts())
    table.overwrite(observed_df, operation="MERGE", load_date=load_date)
    logger.info("Customer dimension on %s: %s", load_date, metrics.get)
    return metrics.get


def replay_customer_versions(target_df: DataFrame, crm: DataFrame) -> DataFrame:
    """Return the numbered versions inserted or expired by replaying daily CRM extracts in order."""
    daily_df = get_end_of_day_states(crm, CUSTOMER.key, "start_date")
    return scd.replay_versions(target_df, daily_df, CUSTOMER)


def load_members(
    table: Table, customers: DataFrame, buyers: DataFrame, load_date: date
) -> None:
    """Upsert customers, adding an inferred member for each buyer missing from the CRM.

    This lets orders resolve a surrogate key immediately. When a late-arriving customer is loaded,
    its attributes are populated and its `member_state` changes from 'inferred' to 'completed'. All
    other members are 'known'.
    """
    require_chronological_load(table, load_date)
    crm_df = customers.withColumn("in_crm", lit(True)).select(
        MEMBER.key, *MEMBER.attributes
    )
    unmatched_df = (
        buyers.select(MEMBER.key).distinct().join(crm_df, MEMBER.key, "left_anti")
    )
    if table.exists():
        unmatched_df = unmatched_df.join(table.read(), MEMBER.key, "left_anti")
    inferred_df = unmatched_df.withColumn("in_crm", lit(False))
    source_df = crm_df.unionByName(inferred_df, allowMissingColumns=True)

    merged_df = upsert_dimension(
        table, source_df, MEMBER, first_load_date="date", member_state="string"
    )
    state = (
        when(~col("in_crm"), "inferred")
        .when(col("member_state") != "known", "completed")
        .otherwise("known")
    )
    output_df = merged_df.withColumns(
        {
            "first_load_date": coalesce("first_load_date", lit(load_date)),
            "member_state": state,
        }
    )
    table.overwrite(
        output_df.drop(MERGE_ACTION), operation="MERGE", load_date=load_date
    )
