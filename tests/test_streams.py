"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import (
    LOAD_TIMESTAMPS,
    generate_edge_case_rows,
    write_datasets,
    write_rows,
)
from tests.support import DEFAULT_ROWS, collect_sorted_rows, work_done
from tiermart.plans.silver import load_products
from tiermart.queries import sql
from tiermart.queries.inputs import Inputs
from tiermart.schemas import get_dataset_schema
from tiermart.storage.lake import Lake
from tiermart.streaming import dimensions, inventory, orders
from tiermart.streaming.feed import Feed
from tiermart.streaming.jobs import STREAMS

ROWS = generate_edge_case_rows(seed=2)

# Maps each streaming job to its target table and the SQL query for its expected final rows.
CASES = {
    "bronze_orders": (
        partial(Lake.bronze, source_system="orders"),
        "stream_bronze_ingest",
    ),
    "event_dedup": (orders.unique_events, "stream_order_event_dedup"),
    "order_upserts": (orders.live_orders, "stream_silver_orders_upsert"),
    "quarantine_alerts": (orders.hourly_quarantine, "stream_quarantine_alerts"),
    "monthly_revenue": (orders.live_monthly_revenue, "stream_monthly_revenue"),
    "product_upserts": (dimensions.live_products, "stream_dim_product_upsert"),
    "customer_history": (dimensions.live_customer_history, "stream_customer_history"),
    "stock_positions": (inventory.stock_positions, "stream_stock_positions"),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("streamed"), ROWS)


def make_feed(lake, job, **options):
    schema = get_dataset_schema(STREAMS[job].dataset)
    return Feed(lake.spark, f"{lake.root}/inbox", schema, **options)


def write_input_file(lake, job, rows):
    inbox = Path(lake.root, "inbox")
    inbox.mkdir(parents=True, exist_ok=True)
    write_rows(
        inbox / f"{len(list(inbox.iterdir()))}.parquet", STREAMS[job].dataset, rows
    )


def run_stream(lake, job, **options):
    reopened_lake = Lake(lake.spark, lake.root)
    STREAMS[job].start(
        reopened_lake, make_feed(lake, job, **options)
    ).awaitTermination()


def split_input_batches(job):
    rows = list(ROWS[STREAMS[job].dataset])
    if job == "customer_history":
        timestamp_groups = (
            LOAD_TIMESTAMPS[:2],
            LOAD_TIMESTAMPS[2:7],
            LOAD_TIMESTAMPS[7:],
        )
        return [
            [row for row in rows if row["landed_at"] in group]
            for group in timestamp_groups
        ]
    random.Random(0).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


def test_updated_order_is_retracted_from_previous_aggregate(spark, lake, data):
    load_products(lake, Inputs(spark, data).raw("product_catalogue"))
    order = DEFAULT_ROWS["order_events"]
    write_input_file(lake, "monthly_revenue", [{**order, "event_id": 1}])
    write_input_file(
        lake, "monthly_revenue", [{**order, "event_id": 2, "order_date": "2023-07-01"}]
    )

    run_stream(lake, "monthly_revenue", files_per_batch=1)

    assert collect_sorted_rows(
        orders.live_monthly_revenue(lake).read(), "month", "order_count"
    ) == [(7, 1)]


def test_stock_table_has_one_row_per_position_after_each_batch(lake, as_if_large):
    snapshot = {**DEFAULT_ROWS["inventory_snapshots"], "record_id": 1}
    initial_rows = [{**snapshot, "product_id": f"P{n}"} for n in range(50)]
    for rows, expected_units in (
        (initial_rows, 500),
        ([{**snapshot, "record_id": 2, "stock_on_hand": 3}], 493),
    ):
        write_input_file(lake, "stock_positions", rows)
        run_stream(lake, "stock_positions")
        stock_levels = [
            row.stock_on_hand for row in lake.gold("stock_positions").read().collect()
        ]
        assert (len(stock_levels), sum(stock_levels)) == (50, expected_units)


@pytest.mark.parametrize("job", ["event_dedup", "order_upserts", "monthly_revenue"])
def test_small_batch_reads_only_affected_partitions(spark, lake, data, job):
    load_products(lake, Inputs(spark, data).raw("product_catalogue"))
    event = DEFAULT_ROWS["order_events"]
    initial_rows = [
        {
            **event,
            "event_id": n,
            "order_id": f"O{n}",
            "landed_at": datetime(2023, 6, 1 + n % 8),
        }
        for n in range(4000)
    ]
    write_input_file(lake, job, initial_rows)
    run_stream(lake, job)
    write_input_file(lake, job, initial_rows[:1])
    with work_done(spark) as metrics:
        run_stream(lake, job)
    assert 0 < metrics.rows_read < len(initial_rows) / 2


def test_out_of_order_extract_fails_customer_history_stream(lake):
    customer = {**DEFAULT_ROWS["crm_customers"], "record_id": 1}
    write_input_file(lake, "customer_history", [customer])
    run_stream(lake, "customer_history")
    write_input_file(
        lake, "customer_history", [{**customer, "landed_at": datetime(2023, 1, 1)}]
    )
    with pytest.raises(StreamingQueryException, match="older than the open version"):
        run_stream(lake, "customer_history")


def test_stream_with_trigger_interval_stays_active(lake):
    snapshot = {**DEFAULT_ROWS["inventory_snapshots"], "record_id": 1}
    write_input_file(lake, "stock_positions", [snapshot])
    feed = make_feed(lake, "stock_positions", interval="100 milliseconds")
    query = inventory.start_stock_positions(lake, feed)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(
        inventory.stock_positions(lake).read(), "needs_reorder"
    ) == [(False,)]
