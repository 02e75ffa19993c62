"""Queries that compact, cluster and clean up stored tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tiermart.functions.money import cast_to_double
from tiermart.operators.clustering import count_files_to_read
from tiermart.plans import dimensions, facts, maintenance
from tiermart.plans.backfill import by_landed_date
from tiermart.plans.gold import FACT_CLUSTERING
from tiermart.plans.run import Run
from tiermart.plans.silver import write_snapshot
from tiermart.queries.inputs import LOAD_DATE, RUN, Inputs, create_empty_lake
from tiermart.storage.table import Table


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order events in daily partitions, compact them and return the rows with file names."""
    path = create_empty_lake(spark).bronze("orders").path
    events = Inputs(spark, data_dir).raw("order_events")
    Table(spark, path, partition_by="night").append(by_landed_date(events, "night"))
    # Reopen the table unpartitioned so compaction can merge files across `night` partitions.
    table = Table(spark, path)
    maintenance.compact(table, rows_per_file=500_000)
    return maintenance.with_file_name(table.read()).drop("night")


def fact_sales_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact, cluster it by date and product and return the rows with file names."""
    lake = create_empty_lake(spark)
    inputs = Inputs(spark, data_dir)
    dim_product = lake.gold("dim_product")
    fact_sales = lake.gold("fact_sales")
    dimensions.load_product_dimension(dim_product, inputs.products(), LOAD_DATE)
    sales = cast_to_double(facts.with_sales_measures(inputs.orders()), "net_revenue")
    keyed_df = facts.with_surrogate_keys(
        sales.select("order_id", "date_key", "product_id", "net_revenue"),
        (dimensions.PRODUCT, dim_product.read()),
        keys_from=inputs.raw("order_events"),
    )
    write_snapshot(
        fact_sales, keyed_df.select("order_id", *FACT_CLUSTERING, "net_revenue"), RUN
    )
    maintenance.recluster(fact_sales, FACT_CLUSTERING)
    return maintenance.with_file_name(fact_sales.read()).drop("load_date")


def fact_inventory_file_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stock files scanned per date or product filter, before and after clustering."""
    table = create_empty_lake(spark).gold("stock")
    cluster_columns = ["snapshot_date", "product_id"]
    inputs = Inputs(spark, data_dir)
    file_count = maintenance.clustered_file_count(
        inputs.raw("inventory_snapshots").count()
    )
    table.overwrite(inputs.stock().repartition(file_count, "record_id"))
    before_df = table.read()
    maintenance.recluster(table, cluster_columns)
    after_df = table.read()
    return count_files_to_read(
        {"files_before": before_df, "files_after": after_df}, cluster_columns
    ).withColumn("total_files", lit(len(after_df.inputFiles())).cast("bigint"))


def fact_sales_operation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact three daily sales snapshots and return the table's last five operations."""
    table = create_empty_lake(spark).gold("fact_sales")
    inputs = Inputs(spark, data_dir)
    for load_date in (date(2023, 12, 30), date(2023, 12, 31), LOAD_DATE):
        sales = facts.with_sales_measures(inputs.before(load_date).orders())
        snapshot = sales.select("order_id", "date_key", "quantity", "net_revenue")
        write_snapshot(table, snapshot, Run.on(load_date, RUN.run_id))
        maintenance.compact(table)
    return maintenance.get_recent_operations(table, 5)


def _version_totals(table: Table, version: int) -> DataFrame:
    return table.read(version).agg(
        lit(version).alias("version"),
        count("*").alias("row_count"),
        coalesce(F.sum("units_dispatched"), lit(0)).alias("units_dispatched"),
    )


def fact_inventory_version_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four stock table versions, expire the old ones and return totals for those retained."""
    table = create_empty_lake(spark).gold("stock")
    inputs = Inputs(spark, data_dir)
    for day in (date(2023, 12, 10), date(2023, 12, 20), date(2023, 12, 28), LOAD_DATE):
        table.overwrite(
            inputs.before(day).stock(), committed_at=Run.on(day, RUN.run_id).started_at
        )
    oldest_retained = table.expire(as_of=RUN.started_at).oldest_retained

    retained_versions = range(oldest_retained, table.current().version + 1)
    totals = reduce(
        DataFrame.union,
        (_version_totals(table, version) for version in retained_versions),
    )
    versions = table.operations().select(
        "version", "committed_at", (col("version") >= oldest_retained).alias("retained")
    )
    return versions.join(totals, "version", "left")
