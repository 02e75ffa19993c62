"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager, suppress
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from tiermart.operators.skew import ROWS_PER_SALT_BUCKET_SETTING
from tiermart.queries import sql
from tiermart.schemas import DATASETS, STOCK_FIELDS, to_ddl
from tiermart.session import create_literal_df

# Forces small inputs through the large-data code paths: no broadcasts, many blocks, hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_BUCKET_SETTING: "5",
}

DEFAULT_TIMESTAMP = datetime(2023, 6, 1, 17, 30)
STOCK_HEADER = ",".join(STOCK_FIELDS)

# Default column values for each dataset; all values are synthetic.
DEFAULT_ROWS = {
    "order_events": {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "warehouse_id": "W1",
        "order_date": "2023-06-01",
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "currency": "GBP",
        "order_status": "PLACED",
        "order_updated_at": datetime(2023, 6, 1, 9),
        "landed_at": DEFAULT_TIMESTAMP,
    },
    "order_api_pages": {"fetched_at": DEFAULT_TIMESTAMP, "http_status": 200},
    "inventory_snapshots": {
        "product_id": "P1",
        "warehouse_id": "W1",
        "snapshot_date": date(2023, 6, 1),
        "stock_on_hand": 10,
        "reorder_threshold": 5,
        "landed_at": DEFAULT_TIMESTAMP,
    },
    "inventory_drop_files": {"file_name": "stock.csv", "dropped_at": DEFAULT_TIMESTAMP},
    "crm_customers": {
        "customer_id": "C1",
        "city": "A",
        "loyalty_tier": "Plus",
        "landed_at": DEFAULT_TIMESTAMP,
    },
    "customer_dim_stored": {
        "customer_id": "C1",
        "city": "A",
        "loyalty_tier": "Plus",
        "start_date": date(2022, 1, 1),
        "is_current": True,
    },
    "product_catalogue": {
        "product_id": "P1",
        "category": "Toys",
        "landed_at": DEFAULT_TIMESTAMP,
    },
    "warehouse_sites": {"warehouse_id": "W1", "region": "North"},
}


def dataset(spark, name, *rows):
    """Build a dataset's DataFrame from per-row overrides of its defaults. IDs start at 1."""
    columns = DATASETS[name]
    id_column = next(iter(columns))
    records = (
        {id_column: n, **DEFAULT_ROWS.get(name, {}), **row}
        for n, row in enumerate(rows, 1)
    )
    return create_literal_df(
        spark, [[row.get(c) for c in columns] for row in records], to_ddl(columns)
    )


def _sort_key(row):
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Compare two multisets of rows, allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_approx_rows(actual, expected, num_keys):
    """Match rows on their first `num_keys` columns and compare the rest as approximate counts."""
    expected_by_key = {
        row[:num_keys]: pytest.approx(row[num_keys:], rel=0.05, abs=2)
        for row in expected
    }
    assert len(actual) == len(expected)
    assert {row[:num_keys]: row[num_keys:] for row in actual} == expected_by_key


def run_sql(folder, query):
    """Run a query in DuckDB over the datasets in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_reference_sql(result, name, folder):
    """Compare a query's result with its reference SQL, ignoring columns that the SQL omits."""
    columns, expected = run_sql(folder, sql.get_sql_statement(name))
    omitted_columns = sql.get_omitted_columns(name)
    assert set(omitted_columns) <= set(result.columns)
    actual_df = result.drop(*omitted_columns)
    assert actual_df.columns == columns
    if approx_columns := sql.get_approximate_columns(name):
        assert_approx_rows(
            actual_df.collect(), expected, columns.index(approx_columns[0])
        )
    else:
        assert_same_rows(actual_df.collect(), expected)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def work_done(spark):
    """Collect the job count (`jobs`) and input, output and shuffle metrics for a `with` block.

    `task_memory` is the peak execution memory (sorts, joins, aggregations) of any task in bytes,
    and `task_rows` is the maximum number of shuffle records read by any task.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace(
        rows_read=0, rows_written=0, rows_shuffled=0, bytes_shuffled=0
    )
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    metrics.jobs, metrics.task_memory, metrics.task_rows = len(job_ids), 0, 0
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session, the status store evicts skipped stages immediately; they ran no tasks.
        with suppress(Py4JJavaError):
            attempt = store.lastStageAttempt(stage_id)
            metrics.rows_read += attempt.inputRecords()
            metrics.rows_written += attempt.outputRecords()
            metrics.rows_shuffled += attempt.shuffleWriteRecords()
            metrics.bytes_shuffled += attempt.shuffleWriteBytes()
            tasks = store.taskList(
                stage_id, attempt.attemptId(), max(1, attempt.numTasks())
            ).iterator()
            while tasks.hasNext():
                if (task_metrics := tasks.next().taskMetrics()).isDefined():
                    metrics.task_memory = max(
                        metrics.task_memory, task_metrics.get().peakExecutionMemory()
                    )
                    shuffle_records = (
                        task_metrics.get().shuffleReadMetrics().recordsRead()
                    )
                    metrics.task_rows = max(metrics.task_rows, shuffle_records)
