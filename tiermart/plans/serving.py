"""Publish Gold tables to the serving warehouse, enforcing its column types and constraints."""

from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tiermart.functions.dates import CALENDAR_START
from tiermart.operators.conform import REJECT_REASON, Field, conform_to_schema
from tiermart.operators.joins import lookup_all
from tiermart.plans.gold import DIMENSION_TABLES, read_gold_tables
from tiermart.plans.kpis import customer_lifetime_value
from tiermart.session import create_literal_df, run_concurrently
from tiermart.sources.database import Database
from tiermart.storage.lake import Lake
from tiermart.storage.sizing import compact_partitions
from tiermart.storage.table import Table


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, "string", max_length)


def _optional_text_field(name: str, max_length: int) -> Field:
    return Field(name, "string", max_length, if_null=None)


def _key_field(name: str) -> Field:
    return Field(name, "bigint", if_null="missing_key")


_DATE_KEY = Field("date_key", "int", if_null="bad_date")

# Schemas of the serving warehouse tables.
SERVING_TABLES = {
    "dim_customer": (
        _key_field("customer_sk"),
        _text_field("customer_id", 50),
        _optional_text_field("customer_name", 200),
        _optional_text_field("email", 200),
        _optional_text_field("city", 100),
        _optional_text_field("loyalty_tier", 50),
        Field("start_date", "date"),
        Field("end_date", "date", if_null=None),
        Field("is_current", "boolean", default=True),
    ),
    "dim_product": (
        _key_field("product_sk"),
        _text_field("product_id", 50),
        _optional_text_field("product_name", 300),
        _optional_text_field("category", 100),
        _optional_text_field("sub_category", 100),
        Field("unit_price_standard", "decimal(10,2)", if_null=None),
        Field("is_active", "boolean", default=True),
        Field("last_updated", "date", if_null=None),
    ),
    "dim_date": (
        _DATE_KEY,
        Field("full_date", "date"),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        _text_field("month_name", 20),
        Field("week", "int"),
        _text_field("day_of_week", 15),
        Field("is_weekend", "boolean"),
    ),
    "dim_warehouse": (
        _key_field("warehouse_sk"),
        _text_field("warehouse_id", 50),
        _optional_text_field("warehouse_name", 200),
        _optional_text_field("city", 100),
        _optional_text_field("region", 100),
        _optional_text_field("country", 100),
        Field("is_active", "boolean", default=True),
    ),
    "fact_sales": (
        _text_field("order_id", 50),
        _key_field("customer_sk"),
        _key_field("product_sk"),
        _key_field("warehouse_sk"),
        _DATE_KEY,
        Field("quantity", "int"),
        Field("unit_price_usd", "decimal(10,2)"),
        Field("discount", "decimal(5,2)", default=0),
        Field("gross_revenue", "decimal(14,2)"),
        Field("net_revenue", "decimal(14,2)"),
        _text_field("order_status", 50),
        Field("load_date", "date"),
    ),
    "fact_inventory": (
        _key_field("product_sk"),
        _key_field("warehouse_sk"),
        _DATE_KEY,
        Field("stock_on_hand", "int"),
        Field("reorder_threshold", "int"),
        Field("units_received", "int", default=0),
        Field("units_dispatched", "int", default=0),
        Field("stock_vs_threshold", "int"),
        Field("load_date", "date"),
    ),
    "kpi_monthly_revenue_by_category": (
        Field("year", "int", if_null="bad_date"),
        Field("month", "int", if_null="bad_date"),
        _text_field("category", 100),
        Field("total_net_revenue", "decimal(16,2)"),
        Field("total_units_sold", "int"),
        Field("order_count", "int"),
    ),
    "kpi_customer_clv": (
        _key_field("customer_sk"),
        Field("lifetime_value", "decimal(14,2)"),
        _text_field("clv_bucket", 20),
    ),
    "kpi_inventory_turnover": (
        _text_field("category", 100),
        Field("total_dispatched", "int"),
        Field("avg_stock", "decimal(12,2)"),
        Field("turnover_ratio", "decimal(8,4)"),
    ),
}

# Foreign key columns and the dimensions they reference.
FOREIGN_KEYS = {
    "customer_sk": "dim_customer",
    "product_sk": "dim_product",
    "warehouse_sk": "dim_warehouse",
    "date_key": "dim_date",
}

# Placeholders for unknown keys and names, and the unknown member row that the key references.
UNKNOWN_KEY, UNKNOWN_NAME = -1, "(unknown)"
_UNKNOWN_MEMBER = {
    **dict.fromkeys((*FOREIGN_KEYS, "year", "quarter", "month", "week"), UNKNOWN_KEY),
    **dict.fromkeys(("customer_id", "product_id", "warehouse_id"), UNKNOWN_NAME),
    **dict.fromkeys(("month_name", "day_of_week"), UNKNOWN_NAME),
    "start_date": CALENDAR_START,
    "full_date": date(1900, 1, 1),
    "is_weekend": False,
}


def _with_unknown_member(dimension: DataFrame) -> DataFrame:
    member = [_UNKNOWN_MEMBER.get(column) for column in dimension.columns]
    return dimension.union(
        create_literal_df(dimension.sparkSession, [member], dimension.schema)
    )


def _with_published_keys(
    lake: Lake, df: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Look up foreign keys in the published dimensions; unmatched keys resolve to null."""
    keys = [key for key in FOREIGN_KEYS if key in df.columns]
    lookups = (
        (
            lake.serving(FOREIGN_KEYS[key])
            .read()
            .select(key, col(key).alias(f"_{key}")),
            [key],
        )
        for key in keys
    )
    return lookup_all(df, *lookups), {key: col(f"_{key}") for key in keys}


def _with_unknown_keys(lake: Lake, df: DataFrame) -> DataFrame:
    joined_df, dim_keys = _with_published_keys(lake, df)
    resolved_keys = {key: coalesce(dim_keys[key], lit(UNKNOWN_KEY)) for key in dim_keys}
    return joined_df.withColumns(resolved_keys).select(df.columns)


def get_reject_table(lake: Lake, name: str) -> Table:
    """Return the table of rows rejected when a Gold table was last published."""
    return lake.quarantine(f"serving_{name}")


def publish_table(lake: Lake, name: str, df: DataFrame) -> None:
    """Write rows that conform to the schema to the serving table, the rest to its reject table."""
    validated_df = conform_to_schema(df, SERVING_TABLES[name])
    is_valid = isnull(REJECT_REASON)
    run_concurrently(
        lake.spark,
        partial(
            lake.serving(name).overwrite,
            validated_df.filter(is_valid).drop(REJECT_REASON),
        ),
        partial(
            get_reject_table(lake, name).overwrite,
            compact_partitions(validated_df.filter(~is_valid)),
        ),
    )


def publish_gold(lake: Lake, load_date: date, unknown_members: bool = False) -> None:
    """Publish all nine Gold tables, with facts as of `load_date`.

    With `unknown_members`, placeholders replace null categories, null keys and keys whose dimension
    row was rejected. This retains all revenue and preserves referential integrity.
    """

    def publish(name: str, df: DataFrame) -> None:
        if unknown_members and "category" in df.columns:
            df = df.fillna({"category": UNKNOWN_NAME})
        publish_table(lake, name, df)

    def publish_all(tables: dict[str, DataFrame]) -> None:
        run_concurrently(
            lake.spark, *(partial(publish, name, tables[name]) for name in tables)
        )

    pending = read_gold_tables(lake, load_date)
    if unknown_members:
        publish_all(
            {name: _with_unknown_member(pending.pop(name)) for name in DIMENSION_TABLES}
        )
        pending = {name: _with_unknown_keys(lake, df) for name, df in pending.items()}
        revenue_df = pending["kpi_customer_clv"].withColumnRenamed(
            "lifetime_value", "net_revenue"
        )
        rekeyed_df = revenue_df.withColumn("customer_id", col("customer_sk"))
        pending["kpi_customer_clv"] = customer_lifetime_value(rekeyed_df)
    publish_all(pending)


def export_published(lake: Lake, warehouse: Database) -> None:
    """Overwrite the warehouse tables with the published rows, creating any missing tables."""
    for name, fields in SERVING_TABLES.items():
        varchar_columns = (
            f"{field.name} VARCHAR({field.max_length})"
            for field in fields
            if field.max_length and (field.if_null or warehouse.takes_null_varchars)
        )
        warehouse.replace(name, lake.serving(name).read(), ", ".join(varchar_columns))


def read_published_and_rejected(lake: Lake, name: str) -> DataFrame:
    """Union a table's published and rejected rows; only rejected rows have a `reject_reason`."""
    published = lake.serving(name).read()
    rejected = get_reject_table(lake, name).read()
    return published.unionByName(rejected, allowMissingColumns=True)


def summarise_publication(lake: Lake) -> DataFrame:
    """Count each serving table's rows by `reject_reason`, which is null for published rows.

    `dangling_rows` counts published rows with a foreign key missing from the published dimension.
    An inner join to that dimension drops them.
    """

    def get_row_statuses(name: str) -> DataFrame:
        published, dim_keys = lake.serving(name).read(), {}
        if name not in DIMENSION_TABLES:
            published, dim_keys = _with_published_keys(lake, published)
        is_orphan = reduce(or_, (key.isNull() for key in dim_keys.values()), lit(False))
        rejected = get_reject_table(lake, name).read().select(REJECT_REASON)
        combined_df = published.select(is_orphan.alias("dangles")).unionByName(
            rejected, True
        )
        return combined_df.withColumn("table_name", lit(name))

    return (
        reduce(DataFrame.union, map(get_row_statuses, SERVING_TABLES))
        .groupBy("table_name", REJECT_REASON)
        .agg(count("*").alias("row_count"), count_if("dangles").alias("dangling_rows"))
    )
