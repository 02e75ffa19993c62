"""End-to-end tests for the nightly load: failures, recovery and rerunning a load date."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    DEFAULT_TIMESTAMP,
    dataset,
    collect_sorted_rows,
    settings,
    work_done,
)
from tiermart.plans import gold, serving
from tiermart.plans.bronze import IngestionFailed
from tiermart.plans.cleansing import get_current_orders
from tiermart.plans.control import ORDERS
from tiermart.plans.maintenance import compact
from tiermart.plans.nightly import build_load_summary, run_nightly_load
from tiermart.plans.rules import Rules
from tiermart.session import with_aggregate_pushdown
from tiermart.storage.lake import Lake

LOAD_DATE = date(2024, 1, 1)
NEXT_DAY = date(2024, 1, 2)


class SimulatedFailure(Exception):
    pass


def collect_gold_rows(lake):
    return {
        name: collect_sorted_rows(df)
        for name, df in gold.read_gold_tables(lake, LOAD_DATE).items()
    }


def test_load_resumes_after_each_failure_without_duplicating_rows(
    spark, lake, monkeypatch
):
    source_rows = {
        "order_events": [{}, {"quantity": 2}, {"order_id": "O2"}, {"quantity": None}],
        "inventory_snapshots": [{"units_dispatched": 4}],
        "product_catalogue": [{}],
    }

    def run_load(run_id="night"):
        def open_dataset(name):
            return dataset(spark, name, *source_rows[name])

        summary_df = run_nightly_load(spark, lake.root, LOAD_DATE, run_id, open_dataset)
        return {name: tuple(values) for name, *values in summary_df.collect()}

    def fail(*_):
        raise SimulatedFailure

    with pytest.raises(IngestionFailed, match="crm"):
        run_load()
    assert lake.bronze("orders").exists() and not lake.silver("orders").exists()

    source_rows["crm_customers"] = [{"updated_at": DEFAULT_TIMESTAMP}]
    with pytest.raises(KeyError, match="warehouse_sites"):
        run_load()

    source_rows["warehouse_sites"] = [{}]
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(gold, "load_kpis", fail)
        run_load()

    totals = run_load()
    assert totals["bronze_orders"] == (4, None)
    assert totals["quarantine_orders"] == totals["dim_customer"] == (1, None)
    assert totals["fact_sales"] == (2, 38.1)
    assert (
        totals["kpi_customer_clv"]
        == totals["kpi_monthly_revenue_by_category"]
        == (1, 38.1)
    )
    assert totals["fact_inventory"] == totals["kpi_inventory_turnover"] == (1, 4)
    assert run_load() == totals

    gold_rows = collect_gold_rows(lake)
    run_load("again")
    assert collect_gold_rows(lake) == gold_rows


def test_stricter_rules_can_be_enabled_on_existing_lake(spark, lake):
    customer = {"updated_at": DEFAULT_TIMESTAMP}
    source_rows = {
        "order_events": [
            {"order_date": "03/06/2023", "currency": "EUR", "product_id": "unlisted"}
        ],
        "crm_customers": [customer],
        "fx_rates": [
            {"currency": "EUR", "rate_date": date(2023, 6, 2), "rate_to_usd": 2}
        ],
    }

    def open_dataset(name):
        return dataset(spark, name, *source_rows.get(name, []))

    run_nightly_load(spark, lake.root, LOAD_DATE, "plain", open_dataset)
    source_rows["crm_customers"] = [
        customer,
        {"updated_at": datetime(2024, 1, 1), "city": None},
    ]
    strict_rules = Rules(repair_dates=True, daily_rates=True, strict_history=True)
    run_nightly_load(
        spark, lake.root, NEXT_DAY, "strict", open_dataset, rules=strict_rules
    )

    columns = ["load_date", "date_key", "customer_sk", "product_sk", "net_revenue"]
    assert collect_sorted_rows(lake.gold("fact_sales").read(), *columns) == [
        (LOAD_DATE, None, 1, None, Decimal("12.7")),
        (NEXT_DAY, 20230603, 2, None, 20),
    ]
    serving.publish_gold(lake, NEXT_DAY, unknown_members=True)
    assert collect_sorted_rows(lake.serving("fact_sales").read(), *columns) == [
        (NEXT_DAY, 20230603, 2, -1, 20)
    ]
    assert collect_sorted_rows(lake.serving("dim_product").read(), "product_sk") == [
        (-1,)
    ]
    assert set(
        collect_sorted_rows(serving.summarise_publication(lake), "reject_reason")
    ) == {(None,)}


def test_second_load_skips_sources_not_due_and_reports_orphan_keys(spark, lake):
    source_rows = {
        "order_events": [
            {},
            {"order_id": "O2", "customer_id": "C2", "order_date": "1999-01-01"},
        ],
        "crm_customers": [
            {"updated_at": DEFAULT_TIMESTAMP, "city": "x" * 101},
            {"updated_at": DEFAULT_TIMESTAMP, "customer_id": "C2"},
        ],
        "product_catalogue": [{}],
        "warehouse_sites": [{}],
    }

    def open_dataset(name):
        return dataset(spark, name, *source_rows.get(name, []))

    def collect_orphan_counts():
        orphan_counts_df = serving.summarise_publication(lake).filter(
            "dangling_rows > 0"
        )
        return collect_sorted_rows(orphan_counts_df, "table_name", "dangling_rows")

    run_nightly_load(spark, lake.root, LOAD_DATE, "first", open_dataset, only_due=True)
    source_rows["order_events"].append(
        {"order_updated_at": DEFAULT_TIMESTAMP, "quantity": 3}
    )
    summary_df = run_nightly_load(
        spark, lake.root, NEXT_DAY, "second", open_dataset, only_due=True
    )

    totals = {name: tuple(values) for name, *values in summary_df.collect()}
    assert totals["bronze_product_catalogue"] == (1, None)
    assert totals["fact_sales"] == (2, 50.8)
    assert lake.gold("dim_date").current().version == 0

    serving.publish_gold(lake, NEXT_DAY)
    assert collect_orphan_counts() == [("fact_sales", 2), ("kpi_customer_clv", 1)]
    serving.publish_gold(lake, NEXT_DAY, unknown_members=True)
    assert collect_orphan_counts() == []
    keys = collect_sorted_rows(
        lake.serving("fact_sales").read(), "customer_sk", "date_key"
    )
    assert keys == [(-1, 20230601), (2, -1)]


def test_summary_counts_rows_in_stored_files_without_full_scan(spark, lake):
    duplicates = [{"event_id": 1}] * 2_000
    invalid_rows = [{"order_id": None}, {"order_updated_at": None}]
    source_rows = {
        "order_events": duplicates + invalid_rows,
        "product_catalogue": [{"category": None}] * 1_000,
    }

    def open_dataset(name):
        return dataset(spark, name, *source_rows.get(name, [])).repartition(2)

    def collect_row_counts(summary_df):
        return dict(collect_sorted_rows(summary_df, "table_name", "row_count"))

    original_conf = spark.conf.getAll
    summary_df = run_nightly_load(spark, lake.root, LOAD_DATE, "night", open_dataset)
    assert summary_df.sparkSession is spark and spark.conf.getAll == original_conf
    with work_done(spark) as metrics:
        row_counts = collect_row_counts(summary_df)
    gold_counts = {name: len(rows) for name, rows in collect_gold_rows(lake).items()}
    assert row_counts == gold_counts | {
        "bronze_orders": 2_001,
        "bronze_inventory": 0,
        "bronze_crm": 0,
        "bronze_product_catalogue": 1_000,
        "quarantine_orders": 1,
        "silver_orders": 1,
        "silver_inventory": 0,
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert collect_row_counts(build_load_summary(lake, LOAD_DATE)) == row_counts

    next(Path(lake.bronze("orders").path).rglob("*.parquet")).unlink()
    remaining_count = collect_row_counts(build_load_summary(lake, LOAD_DATE))[
        "bronze_orders"
    ]
    assert remaining_count == lake.bronze("orders").read().count() < 2_001
    assert metrics.rows_read < sum(gold_counts.values()) + 20


def test_empty_file_does_not_affect_parquet_footer_count(spark, lake):
    lake.silver("things").overwrite(spark.range(6, numPartitions=3).filter("id > 1"))
    pushdown_df = (
        Lake(with_aggregate_pushdown(spark), lake.root).silver("things").read()
    )
    assert len(pushdown_df.inputFiles()) == 3
    totals_df = gold.compute_control_totals(
        {"by_rows": lake.silver("things").read()}, by_footers=pushdown_df
    )
    assert collect_sorted_rows(totals_df) == [
        ("by_footers", 4, None),
        ("by_rows", 4, None),
    ]
