"""Queries that build the star schema and publish it to the serving warehouse."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from tiermart.functions.money import cast_to_double
from tiermart.operators.conform import REJECT_REASON, find_length_violations
from tiermart.operators.totals import sum_by
from tiermart.plans import dimensions, facts, gold, intake, kpis, serving
from tiermart.plans.bronze import get_undated_records_table
from tiermart.plans.control import CRM, ORDERS
from tiermart.plans.nightly import run_nightly_load
from tiermart.plans.rules import Rules
from tiermart.plans.run import Run
from tiermart.plans.silver import RawTables, load_orders, load_products, load_silver
from tiermart.queries.inputs import (
    LAST_MONTH,
    LOAD_DATE,
    RUN,
    Inputs,
    create_empty_lake,
)
from tiermart.session import run_concurrently
from tiermart.sources.flat_files import explode_lines
from tiermart.storage.lake import Lake


def _build_lake_with_dimensions(inputs: Inputs, *dimension_names: str) -> Lake:
    lake = create_empty_lake(inputs.spark)
    loaders = {
        "dim_customer": lambda table: dimensions.load_customer_dimension(
            table, inputs.customers(), LOAD_DATE
        ),
        "dim_product": lambda table: dimensions.load_product_dimension(
            table, inputs.products(), LOAD_DATE
        ),
        "dim_warehouse": lambda table: dimensions.load_warehouse_dimension(
            table, inputs.warehouses()
        ),
    }
    run_concurrently(
        inputs.spark,
        *(partial(loaders[name], lake.gold(name)) for name in dimension_names),
    )
    return lake


def _build_lake_with_sales(inputs: Inputs) -> Lake:
    lake = _build_lake_with_dimensions(
        inputs, "dim_customer", "dim_product", "dim_warehouse"
    )
    gold.load_fact_sales(lake, inputs.orders(), RUN, inputs.raw("order_events"))
    return lake


def _build_lake_with_gold(inputs: Inputs) -> Lake:
    lake = create_empty_lake(inputs.spark)
    raw_tables = RawTables(
        order_events=inputs.raw("order_events"),
        stock_records=inputs.raw("inventory_snapshots"),
        crm=inputs.raw("crm_customers"),
        catalogue=inputs.raw("product_catalogue"),
        sites=inputs.raw("warehouse_sites"),
    )
    load_silver(lake, raw_tables, RUN)
    gold.load_gold(lake, RUN)
    return lake


def _publish_gold_table(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    lake.gold(name).overwrite(df)
    return lake.gold(name).read()


def _publish_monthly_revenue(
    lake: Lake, orders: DataFrame, products: DataFrame, **count_conditions: Column
) -> DataFrame:
    sales = facts.with_sales_measures(orders)
    revenue = kpis.monthly_revenue_by_category(sales, products, **count_conditions)
    return _publish_gold_table(lake, "kpi_monthly_revenue_by_category", revenue)


def nightly_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly load on an empty lake; return row counts and control totals by table."""
    read_dataset = Inputs(spark, data_dir).raw
    return run_nightly_load(
        spark, create_empty_lake(spark).root, LOAD_DATE, RUN.run_id, read_dataset
    )


def nightly_load_with_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two nightly loads and summarise the second, which ingests January's API pages and files.

    Two extra rows count the records quarantined across both runs for a missing update timestamp.
    """
    lake = create_empty_lake(spark)
    inputs = Inputs(spark, data_dir)
    run_nightly_load(spark, lake.root, LOAD_DATE, RUN.run_id, inputs.raw)

    run = Run.on(date(2024, 1, 15), "run-2")
    pages = inputs.raw("order_api_pages")
    drop_files = inputs.raw("inventory_drop_files")
    new_datasets = {
        "order_events": intake.ingest_as_order_events(lake, pages, run),
        "inventory_snapshots": intake.ingest_as_stock_records(
            lake, explode_lines(drop_files), run
        ),
    }

    def read_dataset(name: str) -> DataFrame:
        return new_datasets[name] if name in new_datasets else inputs.raw(name)

    summary = run_nightly_load(
        spark, lake.root, run.load_date, run.run_id, read_dataset
    )
    undated_records = {
        f"undated_{system}": get_undated_records_table(lake, system).read_or_empty(
            "run_id string"
        )
        for system in (ORDERS.source_system, CRM.source_system)
    }
    return summary.unionByName(gold.compute_control_totals(undated_records))


def gold_star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and publish the nine Gold tables; return their row counts and control totals."""
    lake = _build_lake_with_gold(Inputs(spark, data_dir))
    return gold.compute_control_totals(gold.read_gold_tables(lake, LOAD_DATE))


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per order with surrogate keys, gross and net revenue."""
    sales = _build_lake_with_sales(Inputs(spark, data_dir)).gold("fact_sales").read()
    return cast_to_double(sales, "unit_price_usd", "gross_revenue", "net_revenue")


def fact_inventory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact table: daily stock, surrogate keys and gap to reorder threshold."""
    inputs = Inputs(spark, data_dir)
    lake = _build_lake_with_dimensions(inputs, "dim_product", "dim_warehouse")
    gold.load_fact_inventory(
        lake, inputs.stock(), RUN, inputs.raw("inventory_snapshots")
    )
    return lake.gold("fact_inventory").read()


def kpi_monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish net revenue, units and orders per month and product category."""
    inputs = Inputs(spark, data_dir)
    revenue = _publish_monthly_revenue(
        create_empty_lake(spark), inputs.orders(), inputs.products()
    )
    return cast_to_double(revenue, "total_net_revenue")


def kpi_monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly revenue as of last month, refresh it and return old and restated figures."""
    lake = create_empty_lake(spark)
    loads = Inputs(spark, data_dir).two_loads(LAST_MONTH)
    before_df, after_df = (
        _publish_monthly_revenue(lake, inputs.orders(), inputs.products())
        for _, inputs in loads
    )
    return cast_to_double(
        kpis.build_restatement(before_df, after_df), "revenue_before", "revenue_after"
    )


def kpi_monthly_revenue_at_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly revenue with dates repaired and prices converted at daily exchange rates.

    `unvalued_orders` counts orders with no exchange rate. They are included in the order and unit
    totals but add no revenue.
    """
    lake = create_empty_lake(spark)
    inputs = Inputs(spark, data_dir)
    run = Run.on(LOAD_DATE, RUN.run_id, Rules(repair_dates=True, daily_rates=True))
    load_products(lake, inputs.raw("product_catalogue"))
    products = lake.silver("products").read()
    load_orders(lake, inputs.raw("order_events"), products, run, inputs.raw("fx_rates"))
    orders = lake.silver("orders").read()
    is_price_null = isnull("unit_price_usd")
    revenue = _publish_monthly_revenue(
        lake, orders, products, unvalued_orders=is_price_null
    )
    return cast_to_double(revenue, "total_net_revenue")


def kpi_customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's lifetime value (CLV) and CLV bucket."""
    inputs = Inputs(spark, data_dir)
    lake = _build_lake_with_dimensions(inputs, "dim_customer")
    spend = sum_by(
        facts.with_sales_measures(inputs.orders()), ["customer_id"], ["net_revenue"]
    )
    customers = lake.gold("dim_customer").read().filter("is_current")
    # Neither side is skewed on customer_id, and the stored dimension is cheaper to scan.
    keyed_df = facts.with_surrogate_keys(
        spend, (dimensions.CUSTOMER, customers), keys_from=customers
    )
    clv_df = _publish_gold_table(
        lake, "kpi_customer_clv", kpis.customer_lifetime_value(keyed_df)
    )
    return cast_to_double(clv_df, "lifetime_value")


def kpi_inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish units dispatched, mean stock and turnover ratio per product category."""
    inputs = Inputs(spark, data_dir)
    turnover = kpis.inventory_turnover(inputs.stock(), inputs.products())
    return _publish_gold_table(
        create_empty_lake(spark), "kpi_inventory_turnover", turnover
    )


def fact_sales_typed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the sales fact to the serving schema; return every order with any reject reason."""
    lake = _build_lake_with_sales(Inputs(spark, data_dir))
    serving.publish_table(lake, "fact_sales", lake.gold("fact_sales").read())
    amount_columns = ["unit_price_usd", "discount", "gross_revenue", "net_revenue"]
    result_df = serving.read_published_and_rejected(lake, "fact_sales")
    return result_df.select("order_id", "date_key", *amount_columns, REJECT_REASON)


def gold_typed_publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all nine Gold tables to the serving schema; count rejects and orphan keys."""
    lake = _build_lake_with_gold(Inputs(spark, data_dir))
    serving.publish_gold(lake, LOAD_DATE)
    return serving.summarise_publication(lake)


def dimension_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension values that exceed the serving warehouse's column length limits."""
    inputs = Inputs(spark, data_dir)
    violations = (
        find_length_violations(
            dimension_df, serving.SERVING_TABLES[name], key_column
        ).select(lit(name).alias("table_name"), "*")
        for name, key_column, dimension_df in (
            ("dim_customer", "customer_id", inputs.customers()),
            ("dim_product", "product_id", inputs.products()),
            ("dim_warehouse", "warehouse_id", inputs.warehouses()),
        )
    )
    return reduce(DataFrame.union, violations)


def dim_date_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the number of orders and stock records for each date."""
    inputs = Inputs(spark, data_dir)
    dates = dimensions.build_date_dimension(spark)
    for name, df, date_column in (
        ("order_count", inputs.orders(), "order_date"),
        ("stock_counts", inputs.stock(), "snapshot_date"),
    ):
        counts = df.groupBy(col(date_column).alias("full_date")).agg(
            count("*").alias(name)
        )
        dates = (
            dates.join(counts, "full_date", "left")
            .select(*dates.columns, name)
            .fillna(0, [name])
        )
    return dates
