"""Tests for shuffle and write volumes in the nightly load. All rows are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import dataset, collect_sorted_rows, work_done
from tiermart.operators import blocks, latest
from tiermart.operators.clustering import z_order
from tiermart.plans import cleansing, maintenance, silver
from tiermart.queries.inputs import RUN
from tiermart.sources.landing import land


def make_facts(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "date_add(date'2023-01-01', pmod(hash(id), 90)) AS day",
        "nullif(concat('P', pmod(hash(id, 1), 300)), 'P7') AS product",
        "cast(pmod(hash(id, 2), 50) / 4 AS decimal(10,2)) AS price",
        "timestamp_ntz'2023-03-12 02:30:00' AS counted_at",
        *(f"pmod(hash(id, {n}), 9) AS units_{n}" for n in range(3, 9)),
    )


def test_clustering_shuffle_size_is_comparable_to_table_size(spark, lake, as_if_large):
    table = lake.gold("things")
    table.overwrite(make_facts(spark, 150_000))
    table_bytes = sum(
        file.stat().st_size for file in Path(table.path).rglob("*.parquet")
    )
    with work_done(spark) as metrics:
        maintenance.recluster(table, ["day", "product"])
    assert metrics.bytes_shuffled < 3 * table_bytes


@pytest.mark.parametrize(
    "columns", [["day", "product"], ["price", "counted_at", "unknown"]]
)
def test_clustering_scans_once_for_bounds_and_once_to_rewrite(
    spark, lake, as_if_large, columns
):
    df = make_facts(spark, 12_000).withColumn("unknown", lit(None).cast("string"))
    table = lake.gold("things")
    duplicated_df = df.union(df)
    table.overwrite(duplicated_df)
    with work_done(spark) as metrics:
        maintenance.recluster(table, columns)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(duplicated_df)
    rows_per_file = (
        maintenance.with_file_name(table.read()).groupBy("file_name").count()
    )
    assert (
        collect_sorted_rows(rows_per_file, "count")
        == [(pytest.approx(24_000 / 32, 0.3),)] * 32
    )
    assert metrics.rows_read == 2 * 24_000


@pytest.mark.parametrize("count", [0, 24_000])
def test_z_order_preserves_rows_and_splits_hot_key(
    spark, as_if_large, monkeypatch, count
):
    monkeypatch.setattr(blocks, "_GATHERED_BYTES", 1)
    hot_key = {"day": lit(date(2023, 2, 1)), "product": lit("P1")}
    df = make_facts(spark, count).union(
        make_facts(spark, count // 2).withColumns(hot_key)
    )
    clustered_df = z_order(df, ["day", "product"], count + count // 2, 11)
    rows = collect_sorted_rows(clustered_df.withColumn("part", spark_partition_id()))
    assert [row[:-1] for row in rows] == collect_sorted_rows(df)
    partition_ids = [row[-1] for row in rows]
    assert [partition_ids.count(i) for i in range(11)] == [
        pytest.approx(len(partition_ids) / 11, 0.3)
    ] * 11


@pytest.mark.parametrize("recounts", [0, 2])
def test_incremental_load_shuffles_only_incoming_keys(
    spark, lake, as_if_large, recounts
):
    existing_rows = [{"product_id": f"P{n}"} for n in range(500)]
    new_rows = [
        {"product_id": name, "stock_on_hand": 3} for name in ("P1", "new")[:recounts]
    ]
    snapshots = dataset(
        spark, "inventory_snapshots", {"product_id": None}, *existing_rows, *new_rows
    )
    with work_done(spark) as metrics:
        report = silver.load_inventory(
            lake, snapshots, RUN, snapshots.filter("stock_on_hand = 3")
        )
    assert metrics.rows_shuffled < 20
    assert report == silver.LoadReport(
        501 + recounts, 500 + recounts, 1, 500 + recounts // 2
    )
    silver_df = lake.silver("inventory").read().drop("load_date")
    assert collect_sorted_rows(silver_df) == collect_sorted_rows(
        cleansing.current_stock(snapshots)
    )


@pytest.mark.parametrize("words", [1, 1024])
def test_saturated_bloom_filter_does_not_change_current_orders(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(latest, "_FILTER_WORDS", words)
    existing_rows = [{"order_id": f"O{n}"} for n in range(100)]
    timestamps = (None, datetime(2023, 5, 1), datetime(2023, 7, 1))
    new_rows = [
        {"order_id": f"O{n // 2}", "order_updated_at": timestamps[n % 3]}
        for n in range(90, 240)
    ]
    events = dataset(spark, "order_events", *existing_rows, *new_rows)
    orders = cleansing.get_current_orders(events, new=events.filter("event_id > 100"))
    assert collect_sorted_rows(orders) == collect_sorted_rows(
        cleansing.get_current_orders(events)
    )


def test_tables_and_landing_files_use_zstd_compression(spark, lake):
    lake.gold("things").overwrite(spark.range(2, numPartitions=1))
    land(spark.range(2, numPartitions=1), lake.landing("things"))
    footers = map(pq.read_metadata, Path(lake.root).rglob("*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 2
