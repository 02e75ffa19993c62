"""Publish the Gold star schema from Silver for a single load date."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tiermart.plans import dimensions, facts, kpis
from tiermart.plans.maintenance import compact, recluster
from tiermart.plans.run import Run
from tiermart.plans.silver import write_snapshot
from tiermart.session import create_literal_df, run_concurrently
from tiermart.storage.lake import Lake

DIMENSION_TABLES = ("dim_customer", "dim_product", "dim_warehouse", "dim_date")
FACT_TABLES = ("fact_sales", "fact_inventory")
KPI_TABLES = (
    "kpi_monthly_revenue_by_category",
    "kpi_customer_clv",
    "kpi_inventory_turnover",
)

# Cluster the fact tables by the columns most often used in report filters.
FACT_CLUSTERING = ("date_key", "product_sk")

# Columns summed for reconciliation. The first three totals must match, as must the last two.
CONTROL_COLUMNS = {
    "fact_sales": "net_revenue",
    "kpi_monthly_revenue_by_category": "total_net_revenue",
    "kpi_customer_clv": "lifetime_value",
    "fact_inventory": "units_dispatched",
    "kpi_inventory_turnover": "total_dispatched",
}


def load_dimensions(lake: Lake, run: Run) -> None:
    """Merge Silver customers, products and warehouses into their dimensions and load `dim_date`."""
    customers, products, warehouses = (
        lake.silver(name).read() for name in ("customers", "products", "warehouses")
    )
    dim_customer, dim_product, dim_warehouse, dim_date = map(
        lake.gold, DIMENSION_TABLES
    )
    scd_config = (
        dimensions.STRICT_CUSTOMER if run.rules.strict_history else dimensions.CUSTOMER
    )
    load_date = run.load_date
    run_concurrently(
        lake.spark,
        partial(
            dimensions.load_customer_dimension,
            dim_customer,
            customers,
            load_date,
            scd_config,
        ),
        partial(dimensions.load_product_dimension, dim_product, products, load_date),
        partial(dimensions.load_warehouse_dimension, dim_warehouse, warehouses),
        partial(dimensions.load_date_dimension, dim_date),
    )


def load_fact_sales(
    lake: Lake, orders: DataFrame, run: Run, keys_from: DataFrame | None = None
) -> int:
    """Overwrite the load date's sales snapshot, using keys from the stored dimensions."""
    dim_dfs = (
        lake.gold(name).read()
        for name in ("dim_customer", "dim_product", "dim_warehouse")
    )
    sales_df = facts.fact_sales(orders, *dim_dfs, keys_from)
    return write_snapshot(lake.gold("fact_sales"), sales_df, run)


def load_fact_inventory(
    lake: Lake, stock: DataFrame, run: Run, keys_from: DataFrame | None = None
) -> int:
    """Overwrite the load date's inventory snapshot, using keys from the stored dimensions."""
    dim_dfs = (lake.gold(name).read() for name in ("dim_product", "dim_warehouse"))
    inventory_df = facts.fact_inventory(stock, *dim_dfs, keys_from)
    return write_snapshot(lake.gold("fact_inventory"), inventory_df, run)


def load_facts(lake: Lake, run: Run) -> None:
    """Load both fact tables from the Silver snapshots for the load date."""
    orders, stock = (
        lake.silver(name).read_load_date(run.load_date)
        for name in ("orders", "inventory")
    )
    run_concurrently(
        lake.spark,
        partial(load_fact_sales, lake, orders, run),
        partial(load_fact_inventory, lake, stock, run),
    )


def load_kpis(lake: Lake, run: Run) -> None:
    """Rebuild the KPI tables from the stored facts for the load date."""
    sales, stock = (
        lake.gold(name).read_load_date(run.load_date) for name in FACT_TABLES
    )
    products = lake.gold("dim_product").read()
    monthly_revenue, lifetime_value, turnover = map(lake.gold, KPI_TABLES)
    run_concurrently(
        lake.spark,
        partial(
            monthly_revenue.overwrite, kpis.monthly_revenue_by_category(sales, products)
        ),
        partial(lifetime_value.overwrite, kpis.customer_lifetime_value(sales)),
        partial(turnover.overwrite, kpis.inventory_turnover(stock, products)),
    )


def optimise_layout(lake: Lake) -> None:
    """Cluster the newly loaded facts and compact the growing customer and product dimensions."""
    run_concurrently(
        lake.spark,
        *(partial(recluster, lake.gold(name), FACT_CLUSTERING) for name in FACT_TABLES),
        *(
            partial(compact, lake.gold(name))
            for name in ("dim_customer", "dim_product")
        ),
    )


def load_gold(lake: Lake, run: Run) -> None:
    """Publish all nine Gold tables. The load is idempotent for a given load date."""
    load_dimensions(lake, run)
    load_facts(lake, run)
    run_concurrently(
        lake.spark, partial(load_kpis, lake, run), partial(optimise_layout, lake)
    )


def read_gold_tables(lake: Lake, load_date: date) -> dict[str, DataFrame]:
    """Return the nine Gold tables keyed by name, with the facts as of `load_date`."""
    return {
        **{name: lake.gold(name).read() for name in (*DIMENSION_TABLES, *KPI_TABLES)},
        **{name: lake.gold(name).read_load_date(load_date) for name in FACT_TABLES},
    }


def register_views(lake: Lake, load_date: date | None = None) -> None:
    """Register the Gold tables as temp views, with facts as of `load_date` (default: latest)."""
    load_dates = lake.gold("fact_sales").load_dates()
    if not load_dates:
        raise LookupError(f"{lake.root} has no Gold tables yet")
    for name, df in read_gold_tables(lake, load_date or max(load_dates)).items():
        df.createOrReplaceTempView(name)


def compute_control_totals(
    tables: Mapping[str, DataFrame], **count_only: DataFrame
) -> DataFrame:
    """Compute each table's row count and, where one is defined, its control total.

    The `count_only` tables are counted separately so Spark can push each count down to the scan.
    """
    metric_dfs = [
        df.select(lit(name), lit(1), expr(CONTROL_COLUMNS.get(name, "null")))
        for name, df in tables.items()
    ]
    for name, df in count_only.items():
        metric_dfs.append(df.groupBy().count().select(lit(name), "count", lit(None)))
    spark = next(iter(tables.values())).sparkSession
    table_names = [*tables, *count_only]
    schema = "table_name string, n int, amount int"
    zero_counts_df = create_literal_df(
        spark, [(name, 0, None) for name in table_names], schema
    )
    return (
        reduce(DataFrame.union, metric_dfs, zero_counts_df)
        .groupBy("table_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum("amount").cast("double").alias("control_total"),
        )
    )
