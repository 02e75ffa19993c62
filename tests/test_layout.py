"""Tests for compaction and clustering: output file layout and file skipping."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, pmod, when, xxhash64

from tests.support import collect_sorted_rows
from tiermart.operators.clustering import count_files_to_read, interleave_bits
from tiermart.plans import maintenance
from tiermart.queries.maintenance import (
    bronze_compaction,
    fact_inventory_file_skipping,
    fact_sales_recluster,
)


def count_rows_per_file(table):
    return Counter(
        row.file_name for row in maintenance.with_file_name(table.read()).collect()
    )


def files_covering(pdf, column):
    """For each non-null value in a pandas column, count files whose min/max range includes it."""
    non_null_pdf = pdf.dropna(subset=column)
    ranges = non_null_pdf.groupby("file_name")[column].agg(["min", "max"])
    return sum(
        non_null_pdf[column].between(*bounds)
        for bounds in ranges.itertuples(index=False)
    )


def test_compaction_merges_small_files_incrementally(spark, lake):
    table = lake.silver("things")
    table.append(spark.range(250, numPartitions=12))
    maintenance.compact(table, rows_per_file=100)
    compacted_counts = count_rows_per_file(table)
    assert len(compacted_counts) <= 6 and max(compacted_counts.values()) <= 100

    maintenance.compact(table, rows_per_file=100)
    assert count_rows_per_file(table) == compacted_counts

    table.append(spark.range(10, numPartitions=5))
    maintenance.compact(table, rows_per_file=100)
    assert list((count_rows_per_file(table) - compacted_counts).values()) == [10]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        spark.range(250).union(spark.range(10))
    )


def test_compaction_merges_year_of_nightly_files_into_one(spark, tiny_data):
    assert (
        bronze_compaction(spark, tiny_data).select("file_name").distinct().count() == 1
    )


def test_interleave_bits_makes_first_value_most_significant(spark):
    interleaved = interleave_bits([lit(0b110), lit(0b011)], bits=3)
    assert spark.range(1).select(interleaved).first()[0] == 0b10_11_01


@pytest.mark.parametrize("row_count", [0, 10])
def test_recluster_rejects_missing_column(spark, lake, row_count):
    table = lake.gold("things")
    table.overwrite(spark.range(row_count))
    with pytest.raises(ValueError, match="order_date"):
        maintenance.recluster(table, ["id", "order_date"])


def test_filter_on_either_clustering_key_skips_most_sales_files(spark, small_data):
    sales_pdf = fact_sales_recluster(spark, small_data).toPandas()
    file_shares = sales_pdf["file_name"].value_counts(normalize=True)
    assert len(file_shares) >= 16 and file_shares.max() < 0.1
    for key in ("date_key", "product_sk"):
        assert files_covering(sales_pdf, key).mean() < 0.45 * len(file_shares)


def test_clustering_inventory_more_than_halves_files_read(spark, small_data):
    report_pdf = fact_inventory_file_skipping(spark, small_data).toPandas()
    assert report_pdf["files_after"].between(1, report_pdf["total_files"]).all()
    means = report_pdf.groupby("filter_column").mean(numeric_only=True)
    assert (means["files_after"] < 0.5 * means["files_before"]).all()


def test_skewed_clustering_key_is_split_across_files(spark, lake):
    is_hot, row_id = col("id") % 3 == 0, col("id")
    day = date_add(lit(date(2023, 1, 1)), pmod(F.hash(when(~is_hot, row_id)), 90))
    name = when(is_hot, "hot").when(row_id % 50 > 0, F.hex(xxhash64(row_id % 701)))
    table = lake.gold("things")
    table.overwrite(spark.range(9000).withColumns({"day": day, "name": name}))
    original_rows = collect_sorted_rows(table.read())

    maintenance.recluster(table, ["day", "name"])

    assert collect_sorted_rows(table.read()) == original_rows
    assert max(count_rows_per_file(table).values()) < 900
    pdf = maintenance.with_file_name(table.read()).toPandas()
    expected = dict(zip(pdf["name"].dropna(), files_covering(pdf, "name")))
    file_counts_df = count_files_to_read({"files": table.read()}, ["name"])
    assert dict(file_counts_df.select("filter_value", "files").collect()) == expected
