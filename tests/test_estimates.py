"""Tests comparing sketch-based estimates with exact results."""

import random
from decimal import Decimal
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, when

from tests.support import dataset, collect_sorted_rows
from tiermart.operators.profiling import column_profile, find_frequent_values
from tiermart.plans.cleansing import get_current_orders
from tiermart.reports.sales import order_value_quantiles


def test_order_value_quantiles_are_within_rank_error(spark):
    rng = random.Random(0)
    quantities = sorted(
        rng.choice([-1, 0, 1, rng.randrange(10**6)]) for _ in range(20_000)
    )
    rows = [
        {"order_id": str(n), "quantity": quantity, "unit_price": Decimal(100)}
        for n, quantity in enumerate(quantities)
    ]
    orders = get_current_orders(dataset(spark, "order_events", *rows))

    (row,) = order_value_quantiles(
        orders, dataset(spark, "product_catalogue")
    ).collect()

    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        min_rank = floor((quantile - 0.001) * 20_000)
        max_rank = ceil((quantile + 0.001) * 20_000)
        assert quantities[min_rank] * 127 <= estimate <= quantities[max_rank] * 127


def test_distinct_estimates_are_accurate_at_high_cardinality(spark):
    df = spark.range(500_000).withColumn("text", (col("id") % 70_000).cast("string"))
    estimates = dict(
        column_profile(df).select("column_name", "distinct_estimate").collect()
    )
    assert estimates == pytest.approx({"id": 500_000, "text": 70_000}, rel=0.03)


def test_finds_frequent_value_exactly_at_threshold(spark):
    row_id = col("id")
    key = when(row_id % 100 == 0, "spread").when(row_id < 1000, "just short")
    df = spark.range(100_000, numPartitions=7).select(
        key.when(row_id % 3 > 0, row_id.cast("string")).alias("key")
    )
    assert collect_sorted_rows(find_frequent_values(df, ["key"], share=0.01)) == [
        ("key", "spread", 1000)
    ]
