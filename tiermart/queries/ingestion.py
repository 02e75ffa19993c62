"""Queries that ingest source data into the landing zone and Bronze."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tiermart.functions.dates import zoned_time
from tiermart.plans import backfill, control, intake
from tiermart.plans.bronze import SUCCESS, Ingestion, ingest_sources, read_audit_log
from tiermart.plans.control import Source
from tiermart.plans.run import Run
from tiermart.queries.inputs import LOAD_DATE, RUN, Inputs, create_empty_lake
from tiermart.reports.sales import catalogue_changes
from tiermart.schemas import ORDER_FIELDS, STOCK_FIELDS
from tiermart.session import run_concurrently
from tiermart.sources.datasets import DatasetFolder
from tiermart.sources.flat_files import STOCK_FILES, explode_lines
from tiermart.storage.lake import Lake


def _build_lake_with_control_table(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_empty_lake(spark)
    lake.control().overwrite(Inputs(spark, data_dir).raw("source_control"))
    return lake


def _prepare_new_source_ingestion(lake: Lake, source: Source) -> Ingestion:
    control.register_sources(lake, [source], RUN.started_at)
    registered_source = max(
        control.get_active_sources(lake), key=lambda src: src.control_id
    )
    return Ingestion(lake, registered_source, RUN)


def ingest_active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every active source in the control table and return the audit log entries."""
    lake = _build_lake_with_control_table(spark, data_dir)
    dataset_names = [
        *(source.source_dataset for source in control.STANDARD_SOURCES),
        "fx_rates",
    ]
    ingest_sources(
        lake, DatasetFolder(spark, data_dir, dataset_names).read_as_delivered, RUN
    )
    audit_columns = [
        "control_id",
        "source_system",
        "status",
        "records_written",
        "new_watermark",
    ]
    return read_audit_log(lake).select(audit_columns)


def bronze_orders_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all order events, append them to Bronze with audit columns and return that table."""
    lake = create_empty_lake(spark)
    full_load_source = Source("orders", "rest", "order_events")
    _prepare_new_source_ingestion(lake, full_load_source).load(
        Inputs(spark, data_dir).raw("order_events")
    )
    return lake.bronze(full_load_source.source_system).read()


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: ingest orders by quarter, interrupting and restarting two runs.

    Returns each run's Bronze counts, successful audit entry count and control table watermark,
    which are the same as if no run had been interrupted.
    """
    root = create_empty_lake(spark).root
    control.register_sources(Lake(spark, root), [control.ORDERS], RUN.started_at)

    def create_ingestion(run: Run) -> Ingestion:
        lake = Lake(spark, root)
        return Ingestion(lake, control.get_active_sources(lake)[0], run)

    watermarks = []
    for run, interrupt_after in (
        (Run.on(date(2023, 4, 1), "run-1"), None),
        (Run.on(date(2023, 7, 1), "run-2"), "append"),
        (Run.on(date(2023, 10, 1), "run-3"), "land"),
        (Run.on(LOAD_DATE, "run-4"), None),
    ):
        events = Inputs(spark, data_dir).before(run.load_date).raw("order_events")
        if interrupt_after:
            interrupted_ingestion = create_ingestion(run)
            landed_batch = interrupted_ingestion.land(events)
            if interrupt_after == "append":
                interrupted_ingestion.append(landed_batch)
        ingestion = create_ingestion(run)
        ingestion.load(events)
        watermarks.append(
            ingestion.lake.control().read().withColumn("run_id", lit(run.run_id))
        )

    lake = Lake(spark, root)
    bronze_by_run = lake.bronze(control.ORDERS.source_system).read().groupBy("run_id")
    audit_by_run = read_audit_log(lake).groupBy("run_id")
    count_exprs = (
        count("*").alias("bronze_rows"),
        count_distinct("event_id").alias("events"),
    )
    return (
        reduce(DataFrame.union, watermarks)
        .join(bronze_by_run.agg(*count_exprs), "run_id", "left")
        .join(
            audit_by_run.agg(count_if(col("status") == SUCCESS).alias("entries")),
            "run_id",
            "left",
        )
        .fillna(0, ["bronze_rows", "events", "entries"])
        .select(
            "run_id",
            "bronze_rows",
            col("events").alias("distinct_events"),
            col("entries").alias("success_entries"),
            zoned_time(col("last_watermark_value")).alias("watermark_after"),
        )
    )


def crm_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer rows updated since mid-2023 and return them with the new watermark."""
    lake = create_empty_lake(spark)
    source = Source("crm", "sql", "crm_customers", "updated_at", "2023-07-01T00:00:00Z")
    ingestion = _prepare_new_source_ingestion(lake, source)
    landed_batch = ingestion.land(Inputs(spark, data_dir).raw(source.source_dataset))
    ingestion.advance(landed_batch)
    watermark_df = lake.control().read().select(zoned_time(col("last_watermark_value")))
    return landed_batch.read(spark).withColumn("new_watermark", watermark_df.scalar())


def control_due_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active sources in run order and flag those due for ingestion."""
    return control.build_schedule(
        Inputs(spark, data_dir).raw("source_control"), RUN.started_at
    ).select(
        "control_id",
        "source_system",
        "load_frequency",
        "last_watermark_value",
        "run_position",
        "load_mode",
        "next_run_at",
        "is_due",
    )


def control_register_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw API responses as a source, ingest it and return the control table."""
    lake = _build_lake_with_control_table(spark, data_dir)
    source = Source(
        "order_pages", "rest", "order_api_pages", "fetched_at", control.FIRST_WATERMARK
    )
    ingestion = _prepare_new_source_ingestion(lake, source)
    ingestion.load(
        DatasetFolder(spark, data_dir).read_as_delivered(source.source_dataset)
    )

    is_new_source = col("control_id") == ingestion.source.control_id
    bronze_row_count = (
        lake.bronze(source.source_system).read().select(count("*")).scalar()
    )
    control_df = lake.control().read()
    return control_df.select(
        "control_id",
        "source_system",
        "source_dataset",
        "watermark_column",
        "last_watermark_value",
        "load_frequency",
        "is_active",
        when(is_new_source, bronze_row_count).alias("bronze_rows"),
    )


def bronze_backfill_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four sources in daily batches, backfill Bronze and return the audit log."""
    lake = create_empty_lake(spark)

    def backfill_source(source: Source) -> None:
        source_df = Inputs(spark, data_dir).raw(source.source_dataset)
        landed_counts = backfill.land_history(lake, source.source_system, source_df)
        backfill.backfill_bronze(
            lake, source.source_system, source_df.schema, landed_counts
        )

    run_concurrently(
        spark,
        *(partial(backfill_source, source) for source in control.STANDARD_SOURCES)
    )
    return read_audit_log(lake).drop("control_id", "new_watermark", "error")


def orders_api_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order API's JSON pages, quarantine malformed ones and return the landed records."""
    pages = Inputs(spark, data_dir).raw("order_api_pages")
    landed_df = intake.ingest_order_pages(create_empty_lake(spark), pages, RUN)
    return landed_df.select("response_id", *ORDER_FIELDS)


def inventory_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse inventory flat files, quarantine invalid files and lines and return the landed rows."""
    drop_files = Inputs(spark, data_dir).raw("inventory_drop_files")
    landed_df = intake.ingest_stock_files(
        create_empty_lake(spark), explode_lines(drop_files), RUN
    )
    return landed_df.select("file_id", *STOCK_FIELDS)


def copy_type_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed type conversions in the flat files per drop date and column."""
    return STOCK_FILES.conversion_report(
        Inputs(spark, data_dir).raw("inventory_drop_files")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flat file's missing, unexpected and reordered columns."""
    return STOCK_FILES.drift(Inputs(spark, data_dir).raw("inventory_drop_files"))


def catalogue_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly full catalogue extracts to find added, changed and removed products."""
    return catalogue_changes(Inputs(spark, data_dir).raw("product_catalogue"))
