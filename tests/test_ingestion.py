"""Tests for control-table-driven Bronze ingestion: watermarks, failures and restarts."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from time import sleep

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from tests.support import dataset, collect_sorted_rows, work_done
from tiermart.plans import backfill, control
from tiermart.plans.bronze import (
    Ingestion,
    ingest_sources,
    read_audit_log,
    get_undated_records_table,
)
from tiermart.plans.run import Run
from tiermart.storage.lake import Lake

FIRST = Run.on(date(2023, 6, 2), "first")
SECOND = Run.on(date(2023, 6, 3), "second")


def make_order_events(spark, *hours):
    times = (hour and datetime(2023, 6, 1, hour) for hour in hours)
    return dataset(
        spark, "order_events", *({"order_updated_at": time} for time in times)
    )


def watermark(lake):
    return control.get_active_sources(lake)[0].watermark()


def collect_bronze_rows(lake):
    return collect_sorted_rows(lake.bronze("orders").read(), "event_id", "run_id")


@pytest.fixture
def lake(lake):
    control.register_sources(lake, [control.ORDERS], datetime(2023, 1, 1))
    return lake


@pytest.mark.parametrize("steps_done", range(4))
def test_restart_completes_interrupted_run(spark, lake, steps_done):
    ingestion = Ingestion(lake, control.get_active_sources(lake)[0], FIRST)
    landed = ingestion.land(make_order_events(spark, 8, 9, None))
    for step in (ingestion.append, ingestion.log, ingestion.advance)[:steps_done]:
        step(landed)

    updated_source_df = make_order_events(spark, 8, 9, None, 10)
    for run in (FIRST, SECOND):
        ingest_sources(Lake(spark, lake.root), lambda _: updated_source_df, run)

    assert collect_bronze_rows(lake) == [(1, "first"), (2, "first"), (4, "second")]
    assert collect_sorted_rows(
        read_audit_log(lake), "landing_folder", "records_written", "status"
    ) == [
        ("orders/2023/06/02", 2, "SUCCESS"),
        ("orders/2023/06/03", 1, "SUCCESS"),
    ]
    assert watermark(lake) == datetime(2023, 6, 1, 10)
    undated_df = get_undated_records_table(lake, "orders").read()
    assert collect_sorted_rows(undated_df, "event_id", "run_id") == [
        (3, "first"),
        (3, "second"),
    ]


@pytest.mark.parametrize(("overlap", "taken_again"), [(0, []), (2, [1, 3])])
def test_late_rows_require_overlap_and_leave_watermark_unchanged(
    spark, lake, overlap, taken_again
):
    ingest_sources(lake, lambda _: make_order_events(spark, 9), FIRST)
    ingest_sources(
        lake,
        lambda _: make_order_events(spark, 9, 7, 8),
        SECOND,
        overlap=timedelta(hours=overlap),
    )
    assert [
        event_id for event_id, run_id in collect_bronze_rows(lake) if run_id == "second"
    ] == taken_again
    assert watermark(lake) == datetime(2023, 6, 1, 9)


def test_schema_drift_fails_only_affected_source_until_fixed(spark, lake):
    control.register_sources(lake, [control.CATALOGUE], FIRST.started_at)
    sources = {
        "order_events": make_order_events(spark, 8),
        "product_catalogue": dataset(spark, "product_catalogue", {}),
    }
    ingest_sources(lake, sources.get, FIRST)

    sources["order_events"] = make_order_events(spark, 8, 9).withColumn(
        "surprise", lit(1)
    )
    orders_entry, catalogue_entry = ingest_sources(lake, sources.get, SECOND)
    assert (orders_entry.status, catalogue_entry.status) == ("FAILED", "SUCCESS")
    assert "surprise" in orders_entry.error
    assert watermark(lake) == datetime(2023, 6, 1, 8)

    sources["order_events"] = make_order_events(spark, 8, 9)
    assert {entry.status for entry in ingest_sources(lake, sources.get, SECOND)} == {
        "SUCCESS"
    }
    assert collect_bronze_rows(lake) == [(1, "first"), (2, "second")]
    assert lake.bronze("product_catalogue").read().count() == 2


def test_first_source_defines_schema_of_shared_bronze_table(spark, lake):
    drifted_source = replace(
        control.ORDERS, source_dataset="drifted", execution_order=2
    )
    control.register_sources(lake, [drifted_source], FIRST.started_at)

    def open_dataset(name):
        if name == "drifted":
            return make_order_events(spark, 8).drop("order_note")
        sleep(1)
        return make_order_events(spark, 8)

    entries = ingest_sources(lake, open_dataset, FIRST)
    assert [entry.status for entry in entries] == ["SUCCESS", "FAILED"]


def test_load_frequency_determines_due_sources(spark, lake):
    other_sources = [control.CATALOGUE, replace(control.CRM, is_active=False)]
    control.register_sources(lake, other_sources, datetime(2023, 1, 1))

    def ingest_due_sources(run):
        entries = ingest_sources(
            lake, lambda name: dataset(spark, name), run, only_due=True
        )
        return [entry.source_system for entry in entries]

    assert ingest_due_sources(FIRST) == ["orders", "product_catalogue"]
    assert (
        ingest_due_sources(Run("early", SECOND.started_at - timedelta(seconds=1))) == []
    )
    assert ingest_due_sources(SECOND) == ["orders"]


def test_backfill_loads_each_day_once(spark, lake):
    records = [
        {"landed_at": datetime(2023, 6, *time)} for time in ((1, 9), (1, 17), (3, 0))
    ]
    for available_records in (records[:2], records, records):
        history_df = dataset(spark, "order_events", *available_records)
        backfill.land_history(lake, "orders", history_df)
        backfill.backfill_bronze(lake, "orders", history_df.schema)

    assert collect_bronze_rows(lake) == [
        (1, "run-20230601"),
        (2, "run-20230601"),
        (3, "run-20230603"),
    ]
    assert collect_sorted_rows(
        read_audit_log(lake), "ingestion_timestamp", "records_written"
    ) == [
        (datetime(2023, 6, 1, 17), 2),
        (datetime(2023, 6, 3), 1),
    ]
    assert list(Path(lake.root, "landing/orders/2023/06/03").glob("*.parquet"))


def make_order_history(spark, *times):
    landing_times = (time and datetime(2023, 6, *time) for time in times)
    return dataset(
        spark, "order_events", *({"landed_at": time} for time in landing_times)
    )


def run_backfill(lake, history_df):
    daily_stats = backfill.land_history(lake, "orders", history_df)
    backfill.backfill_bronze(lake, "orders", history_df.schema, daily_stats)
    return collect_sorted_rows(
        read_audit_log(lake), "ingestion_timestamp", "records_written"
    )


def test_backfill_reads_each_record_three_times(spark, lake, tmp_path):
    history_df = make_order_history(spark, *[(1, 9), (1, 17), (3, 0)] * 20)
    duplicates_df = history_df.withColumns(
        {"event_id": lit(1), "order_id": lit(None).cast("string")}
    )
    duplicates_df.write.parquet(source_path := str(tmp_path / "source"))
    with work_done(spark) as metrics:
        audit_rows = run_backfill(lake, spark.read.parquet(source_path))
    assert audit_rows == [(datetime(2023, 6, 1, 17), 40), (datetime(2023, 6, 3), 20)]
    assert collect_sorted_rows(
        lake.bronze("orders").read(), *duplicates_df.columns
    ) == collect_sorted_rows(duplicates_df)
    assert metrics.rows_read == 3 * 60 + len(audit_rows)


def test_backfill_counts_previously_landed_day_from_its_files(spark, lake):
    assert run_backfill(lake, make_order_history(spark)) == []
    backfill.land_history(lake, "orders", make_order_history(spark, (1, 9)))
    for _ in range(2):
        audit_rows = run_backfill(
            lake, make_order_history(spark, (1, 9), (1, 17), (3, 0))
        )
        assert audit_rows == [(datetime(2023, 6, 1, 9), 1), (datetime(2023, 6, 3), 1)]
        assert collect_bronze_rows(lake) == [(1, "run-20230601"), (3, "run-20230603")]


def test_audit_log_matches_landed_data_when_source_changes_after_count(
    spark, lake, monkeypatch
):
    changed_df = make_order_history(spark, (1, 9), (2, 0), (3, 0))
    by_landed_date = backfill.by_landed_date
    monkeypatch.setattr(
        backfill, "by_landed_date", lambda _, *args: by_landed_date(changed_df, *args)
    )
    audit_rows = run_backfill(lake, make_order_history(spark, (1, 9), (1, 17), (3, 0)))
    assert audit_rows == [
        (time, 1) for (time,) in collect_sorted_rows(changed_df, "landed_at")
    ]


def test_backfill_fails_on_null_landing_time(spark, lake):
    with pytest.raises(ValueError, match="isoformat"):
        run_backfill(lake, make_order_history(spark, (1, 9), None))


def test_daily_counts_balance_partitions_despite_date_skew(spark):
    day_offset = when(col("id") % 3 == 0, 7).otherwise(col("id") % 50)
    landed_at = date_add(lit(date(2023, 1, 1)), day_offset.cast("int")).cast(
        "timestamp_ntz"
    )
    df = spark.range(32_000).withColumn("landed_at", landed_at)
    daily_counts = dict(df.groupBy(col("landed_at").cast("date")).count().collect())
    partitioned_df = backfill.by_landed_date(df, "day", daily_counts)
    with_task_df = partitioned_df.withColumn("task", spark_partition_id())
    assert collect_sorted_rows(with_task_df, *df.columns) == collect_sorted_rows(df)
    assert (
        collect_sorted_rows(with_task_df.groupBy("task").count(), "count")
        == [(pytest.approx(1_000, 0.15),)] * 32
    )
    assert with_task_df.select("day", "task").distinct().count() < 50 + 32


def test_full_load_writes_bronze_without_buffering_in_memory(
    spark, lake, default_writers
):
    ingestion = Ingestion(lake, control.Source("orders", "rest", "order_events"), FIRST)
    with work_done(spark) as metrics:
        ingestion.append(ingestion.land(make_order_events(spark, 1, 2, None)))
    assert metrics.task_memory == 0
    assert collect_bronze_rows(lake) == [(1, "first"), (2, "first"), (3, "first")]
    written_files = Path(lake.bronze("orders").path).rglob("*.parquet")
    assert {file.parent.name for file in written_files} == {"source_system=orders"}


def test_incremental_load_separates_undated_rows_without_sorting(
    spark, lake, default_writers
):
    ingestion = Ingestion(lake, control.ORDERS, FIRST)
    with work_done(spark) as metrics:
        entry = ingestion.attempt(lambda _: make_order_events(spark, 1, None, 2))
    assert metrics.task_memory == 0
    assert (entry.records_written, entry.new_watermark) == (2, datetime(2023, 6, 1, 2))
    assert collect_bronze_rows(lake) == [(1, "first"), (3, "first")]
    assert collect_sorted_rows(
        get_undated_records_table(lake, "orders").read(), "event_id"
    ) == [(2,)]
