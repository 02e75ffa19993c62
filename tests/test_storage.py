"""Tests for table storage, versioning and the shared checkpoint directory."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows, settings, work_done
from tiermart.operators.totals import sum_by
from tiermart.session import create_literal_df, run_concurrently
from tiermart.storage import files
from tiermart.storage.pointers import Batch
from tiermart.storage.scratch import pin, get_shared_folder, short_lived_pins
from tiermart.storage.sizing import is_small
from tiermart.storage.upserts import UpsertTable

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def ids(spark, *values, load_date=None):
    df = create_literal_df(spark, [[value] for value in values], "id int")
    return df.withColumn("load_date", lit(load_date)) if load_date else df


def collect_ids(rows):
    return sorted(row.id for row in rows.collect())


def files_of(rows):
    return [Path(urlparse(uri).path) for uri in rows.inputFiles()]


def test_overwriting_table_from_itself_does_not_affect_existing_readers(spark, lake):
    table = lake.silver("things")
    table.overwrite(ids(spark, 1))
    original_df = table.read()
    table.overwrite(original_df.withColumn("id", col("id") + 1))
    assert (
        collect_ids(original_df),
        collect_ids(table.read(0)),
        collect_ids(table.read()),
    ) == ([1], [1], [2])


def test_dropped_load_dates_stay_readable_in_earlier_versions(spark, lake):
    table = lake.silver("orders")
    for day in (MONDAY, TUESDAY):
        table.replace_load_date(ids(spark, day.day, load_date=day), day)
    table.drop_load_dates(before=TUESDAY)
    assert (collect_ids(table.read()), collect_ids(table.read(1))) == ([2], [1, 2])


def create_weekly_versions(spark, lake):
    table = lake.gold("things")
    start = datetime(2024, 1, 1)
    table.overwrite(ids(spark, 0), committed_at=start)
    table.overwrite(ids(spark, 1), committed_at=start + timedelta(weeks=1))
    table.overwrite(ids(spark, 2), committed_at=start + timedelta(weeks=2))
    return table, start + timedelta(weeks=3)


def test_expires_versions_superseded_more_than_a_week_ago(spark, lake):
    table, now = create_weekly_versions(spark, lake)
    oldest_files = files_of(table.read(0))

    expiry = table.expire(now)

    assert (expiry.oldest_retained, expiry.unused_folders) == (1, ())
    assert not any(path.exists() for path in oldest_files)
    assert collect_ids(table.read(1)) == [1]
    with pytest.raises(LookupError, match="expired"):
        table.read(0)
    with pytest.raises(ValueError, match="retention"):
        table.expire(now, timedelta(hours=167))
    assert table.expire(datetime.max).oldest_retained == 2
    assert collect_ids(table.read()) == [2]


def test_expiry_keeps_folders_referenced_by_later_versions(spark, lake):
    table = lake.silver("things")
    table.append(ids(spark, 1))
    table.append(ids(spark, 2))
    assert table.expire(datetime.max).oldest_retained == 1
    assert collect_ids(table.read()) == [1, 2]


def test_metadata_size_per_commit_does_not_grow_with_history(spark, lake):
    table = lake.silver("things")
    for run_number in range(10, 40):
        table.append(ids(spark, run_number), Batch(f"run-{run_number}"))
    for folder in ("pointers", "operations"):
        sizes = [
            path.stat().st_size for path in sorted(Path(table.path, folder).glob("0*"))
        ]
        assert len(sizes) == 30 and max(sizes) <= sizes[0] + 10


def test_new_runs_are_readable_incrementally_until_compacted(spark, lake):
    table = lake.silver("things")
    table.append(ids(spark, 1))
    table.rearrange("merged", lambda rows, _: rows)
    table.append(ids(spark, 2))
    assert collect_ids(table.read_runs(after=0, upto=2)) == [2]
    table.rearrange("merged anew", lambda rows, _: rows)
    assert table.read_runs(after=0, upto=3) is None


def test_small_upsert_rewrites_only_affected_bucket_and_keeps_keys_unique(
    spark, lake, either_route
):
    table = lake.gold("totals")
    totals = UpsertTable(table, ["id"], partial(sum_by, measures=["n"]))

    def upsert(batch_id, *values):
        totals.upsert(
            ids(spark, *values).withColumn("n", lit(1)), Batch("feed", batch_id)
        )
        return set(files_of(table.read()))

    files_before = upsert(0, 7, *range(500))
    files_after = upsert(1, 7)
    assert upsert(1, 7) == upsert(2) == files_after
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (8, 1, 1)
    assert set(files_of(totals.read_near(ids(spark, 7)))) == files_after - files_before
    assert dict(table.read().collect()) == dict.fromkeys(range(500), 1) | {7: 3}
    assert collect_sorted_rows(table.operations(), "table_rows") == [(500,)] * 3


def test_bucket_count_grows_with_table_to_bound_task_size(spark, lake):
    table = lake.gold("totals")
    totals = UpsertTable(table, ["id"], partial(sum_by, measures=["n"]))

    def merge(batch_id, start, end):
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}), work_done(
            spark
        ) as metrics:
            totals.merge(
                spark.range(start, end).withColumn("n", lit(1)), Batch("feed", batch_id)
            )
        assert metrics.task_rows <= 250_000
        return set(files_of(table.read()))

    first_files = merge(0, 0, 300_000)
    second_files = merge(1, 250_000, 600_000)
    assert merge(1, 250_000, 600_000) == second_files
    rewritten_files = merge(2, 7, 8) - second_files
    assert (len(first_files), len(second_files), len(rewritten_files)) == (2, 4, 1)
    assert set(files_of(totals.read_near(spark.range(7, 8)))) == rewritten_files
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 549_999),
        (2, 50_001),
    ]
    assert collect_sorted_rows(table.operations(), "table_rows") == [
        (300_000,),
        (600_000,),
        (600_000,),
    ]


def test_single_row_over_capacity_rebuckets_entire_table(spark, lake):
    table = lake.gold("totals")
    totals = UpsertTable(table, ["id"], partial(sum_by, measures=["n"]))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id, (row_count, expected_buckets) in enumerate(
            [(500_000, 2), (1, 4), (50, 4)]
        ):
            totals.merge(
                spark.range(row_count).withColumn("n", lit(1)), Batch("feed", batch_id)
            )
            assert len(files_of(table.read())) == expected_buckets
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 499_950),
        (2, 49),
        (3, 1),
    ]


def test_path_encoding_prevents_traversal_and_collisions():
    names = [
        "orders",
        "../orders",
        "a/b",
        "a-b",
        "a b",
        "_hidden",
        "hidden",
        "",
        ".",
        "é",
    ]
    segments = [files.encode_path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert all(
        segment and segment[0] != "_" and not set(segment) & set("./ ")
        for segment in segments
    )


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "notes" / "mark")
    files.write_text_atomically(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_pins_use_checkpoint_dir_and_scoped_pins_are_deleted_on_exit(spark):
    unscoped_files = files_of(pin(ids(spark, 1)))
    with short_lived_pins():
        (scoped_files,) = map(
            files_of, run_concurrently(spark, partial(pin, ids(spark, 2)))
        )
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.exists() and path.is_relative_to(checkpoint_dir) for path in unscoped_files
    )


def test_broadcast_threshold_applies_in_other_threads(spark, as_if_large):
    assert run_concurrently(spark, partial(is_small, ids(spark, 1))) == [False]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
