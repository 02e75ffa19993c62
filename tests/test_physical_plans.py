"""Tests for physical plans: scans, predicate pushdown, pruning, shuffles and broadcasts."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import get_physical_plan, settings, work_done
from tiermart.operators import scd
from tiermart.plans import facts, kpis, silver
from tiermart.plans.dimensions import CUSTOMER
from tiermart.queries import quality, reports
from tiermart.queries.inputs import RUN, Inputs
from tiermart.sources.watermarks import filter_changed_since


@pytest.fixture
def inputs(spark, tiny_data):
    return Inputs(spark, tiny_data)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_watermark_on_timezone_aware_column_skips_older_row_groups(spark, tmp_path):
    updates_df = spark.range(20_000, numPartitions=20).withColumn(
        "changed", timestamp_seconds("id")
    )
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        updates_df.write.parquet(path := str(tmp_path / "edits"))
    changed_df = filter_changed_since(
        spark.read.parquet(path), "changed", datetime(1970, 1, 1, 5)
    )
    with work_done(spark) as metrics:
        assert changed_df.count() == 1_999
    assert metrics.rows_read == 2_000


def test_watermark_filter_is_pushed_down_to_scan(inputs):
    changed_df = filter_changed_since(
        inputs.raw("crm_customers"), "updated_at", datetime(2023, 7, 1)
    )
    assert "GreaterThan(updated_at,2023-07-01T00:00)" in get_physical_plan(changed_df)


def test_large_lookups_salt_hot_keys_with_one_scan_and_no_writes(
    spark, inputs, as_if_large
):
    events_df = inputs.raw("order_events")
    dim_dfs = (
        df.withColumns({f"{name}_sk": col("record_id"), "is_current": lit(True)})
        for name, df in (
            ("customer", inputs.customers()),
            ("product", inputs.products()),
            ("warehouse", inputs.warehouses()),
        )
    )
    with work_done(spark) as metrics:
        sales_df = facts.fact_sales(inputs.orders(), *dim_dfs, keys_from=events_df)
    assert (metrics.rows_read, metrics.rows_written) == (events_df.count(), 0)
    assert (
        len(re.findall(r"Join .*_piece#.*LeftOuter", get_physical_plan(sales_df))) == 3
    )


def test_large_silver_load_writes_no_intermediate_data(
    spark, lake, inputs, as_if_large
):
    with work_done(spark) as metrics:
        report = silver.load_orders(
            lake, inputs.raw("order_events"), inputs.products(), RUN
        )
    assert metrics.rows_written == report.rows_written + report.rows_quarantined
    assert report.rows_read == inputs.raw("order_events").count()


def test_scd_merge_shuffles_each_side_once(inputs, as_if_large):
    changes_df = scd.classify_changes(
        inputs.raw("customer_dim_stored"), inputs.customers(), CUSTOMER
    )
    assert get_physical_plan(changes_df).count("Exchange hashpartitioning") == 2


def test_load_date_filter_prunes_partitions(spark, lake):
    table = lake.gold("fact_sales")
    load_date = date(2024, 1, 1)
    table.replace_load_date(
        spark.range(1).withColumn("load_date", lit(load_date)), load_date
    )
    plan = get_physical_plan(table.read().filter(col("load_date") == load_date))
    assert re.search(r"PartitionFilters: \[[^]]*2024-01-01", plan)


def test_monthly_revenue_scans_each_table_once_and_prunes_columns(inputs):
    sales_df = facts.with_sales_measures(inputs.orders())
    event_cols, catalogue_cols = get_scanned_columns(
        kpis.monthly_revenue_by_category(sales_df, inputs.products())
    )
    assert not event_cols & {
        "order_note",
        "order_status",
        "currency",
        "delivery_date",
        "landed_at",
    }
    assert catalogue_cols == {"product_id", "category", "landed_at", "record_id"}


def test_all_quality_rules_share_one_scan(spark, tiny_data):
    assert (
        len(get_scanned_columns(quality.orders_quality_report(spark, tiny_data))) == 1
    )
    assert len(get_scanned_columns(quality.pii_column_scan(spark, tiny_data))) == 4


@pytest.mark.parametrize(
    "query",
    [
        reports.fact_sales_point_in_time,
        reports.orders_exceeding_stock,
        reports.sales_against_list_price,
        reports.sales_rollup_by_region_and_category,
        reports.product_abc_classes,
        reports.order_status_transitions,
        quality.fact_orphan_keys,
    ],
)
def test_large_tables_avoid_cross_join_broadcast_and_single_partition(
    spark, tiny_data, as_if_large, query
):
    plan = get_physical_plan(query(spark, tiny_data))
    assert not re.findall("Cartesian|NestedLoop|SinglePartition|Python", plan)
    # Only the bounded list of hot keys, a literal table, may be broadcast.
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) <= {"LocalTableScan"}
