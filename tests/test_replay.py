"""Tests for replaying historical data as a stream. All test data is synthetic."""

from contextlib import ExitStack
from datetime import timedelta
from types import SimpleNamespace

from pyspark.sql.functions import col, explode, lit, rpad, sequence, spark_partition_id

from tests.support import (
    DEFAULT_TIMESTAMP,
    dataset,
    collect_sorted_rows,
    settings,
    work_done,
)
from tiermart.functions.dates import timestamp_literal
from tiermart.streaming import orders
from tiermart.streaming.feed import Feed
from tiermart.streaming.replay import replay_history

TERMINATED_QUERY = SimpleNamespace(awaitTermination=lambda: None)


def make_order_history(spark, *days):
    return dataset(
        spark,
        "order_events",
        *({"landed_at": DEFAULT_TIMESTAMP + timedelta(day)} for day in days),
    )


def inflate_records(df, num_copies):
    """Replicate each record with a long order note and coalesce to a single partition."""
    replicated_df = df.withColumn("copy", explode(sequence(lit(1), lit(num_copies))))
    note = rpad(col("copy").cast("string"), 10_000, "x")
    return replicated_df.withColumn("order_note", note).drop("copy").coalesce(1)


def test_replay_delivers_non_empty_batches_oldest_first(spark, tmp_path):
    history_df = make_order_history(spark, 8, 0, 1)
    feed_snapshots = []

    def start_query(feed):
        feed_snapshots.append(
            collect_sorted_rows(
                spark.read.parquet(feed.folder, recursiveFileLookup=True)
            )
        )
        return TERMINATED_QUERY

    replay_history(
        history_df, Feed(spark, str(tmp_path / "inbox"), history_df.schema), start_query
    )
    assert feed_snapshots == [
        collect_sorted_rows(history_df.filter("event_id > 1")),
        collect_sorted_rows(history_df),
    ]


def test_replay_memory_does_not_grow_with_history_size(
    spark, tmp_path, default_writers
):
    def measure_task_memory(num_copies):
        history_df = inflate_records(make_order_history(spark, 0, 1, 2), num_copies)
        feed = Feed(spark, str(tmp_path / f"inbox-{num_copies}"), history_df.schema)
        with work_done(spark) as metrics:
            replay_history(history_df, feed, lambda _: TERMINATED_QUERY)
        return metrics.task_memory

    assert measure_task_memory(3_000) == measure_task_memory(1)


def test_replay_upserts_orders_without_buffering_full_history(
    spark, lake, default_writers
):
    history_df = inflate_records(make_order_history(spark, 2, 1, 0), 300)
    metrics_stack = ExitStack()

    def start_query(feed):
        metrics_stack.close()
        return orders.start_order_upserts(lake, feed)

    metrics = metrics_stack.enter_context(work_done(spark))
    replay_history(
        history_df, Feed(spark, f"{lake.root}/inbox", history_df.schema), start_query
    )
    assert metrics.task_memory < 900 * 10_000
    assert collect_sorted_rows(
        orders.live_orders(lake).read(), "order_id", "event_id"
    ) == [("O1", 3)]


def test_batch_staged_by_one_task_is_read_as_multiple_partitions(spark, lake):
    history_df = spark.range(400_000, numPartitions=1).withColumn(
        "landed_at", timestamp_literal(DEFAULT_TIMESTAMP)
    )
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            count
            for _, count in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    def start_query(feed):
        return feed.start(
            feed.read(), lake.checkpoint("shares"), record_partition_sizes
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        replay_history(
            history_df,
            Feed(spark, f"{lake.root}/inbox", history_df.schema),
            start_query,
        )
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) <= 100_000
