"""Tests for lookup and as-of joins: brute-force comparisons and skew handling."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tiermart.operators import skew
from tiermart.operators.joins import as_of_join, lookup, lookup_all
from tiermart.session import create_literal_df
from tiermart.storage.sizing import materialize

KEYS = ["hot"] * 6 + [None, None, "a", "A", "a ", "", "stranger"]
DAYS = [None, *(date(2023, 1, 1) + timedelta(n) for n in range(8))]


def make_skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 0 and all other keys are rare."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    day = date_add(lit(DAYS[1]), (col("id") % 7).cast("int"))
    return spark.range(300_000, numPartitions=16).withColumns({"key": key, "day": day})


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookups_do_not_drop_or_duplicate_rows(spark, either_route):
    rng = random.Random(0)
    fact_rows = [(rng.choice(KEYS), rng.choice(KEYS)) for _ in range(120)]
    sk_by_key = {"hot": 1, "a": 2, "": 3, "unused": 4}
    dim_rows = [*sk_by_key.items(), (None, 5)]

    joined_df = lookup_all(
        create_literal_df(spark, fact_rows, "buyer string, item string"),
        (create_literal_df(spark, dim_rows, "item string, item_sk int"), ["item"]),
        (create_literal_df(spark, dim_rows, "buyer string, buyer_sk int"), ["buyer"]),
    )

    assert joined_df.columns == ["buyer", "item", "item_sk", "buyer_sk"]
    expected = [
        (buyer, item, sk_by_key.get(item), sk_by_key.get(buyer))
        for buyer, item in fact_rows
    ]
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize("same_day", [True, False])
def test_as_of_join_returns_latest_effective_state(spark, either_route, same_day):
    rng = random.Random(1)
    left_rows = [(rng.choice(KEYS), rng.choice(DAYS)) for _ in range(150)]
    states = [
        (key, day) for key in ("hot", "a", "", None) for day in rng.sample(DAYS, 4)
    ]
    history = [(*state, rng.choice([None, n])) for n, state in enumerate(states)]

    def get_state_as_of(key, day):
        eligible_days = DAYS[: DAYS.index(day) + same_day]
        key_states = [row[1:] for row in history if key is not None and row[0] == key]
        candidates = (state for state in key_states if state[0] in eligible_days)
        return max(
            candidates, key=lambda state: DAYS.index(state[0]), default=(None, None)
        )

    joined_df = as_of_join(
        create_literal_df(spark, left_rows, "key string, day date"),
        create_literal_df(spark, history, "key string, since date, value int"),
        ["key"],
        "day",
        "since",
        same_day=same_day,
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *get_state_as_of(*row)) for row in left_rows]
    )


def test_salting_spreads_hot_key_across_partitions(spark, as_if_large):
    dim_df = spark.range(5000).select(
        col("id").alias("key"), lit(DAYS[2]).alias("since")
    )
    conf = {
        skew.ROWS_PER_SALT_BUCKET_SETTING: "5000",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        assert (
            largest_partition_share(make_skewed_rows(spark).join(dim_df, "key", "left"))
            > 1 / 3
        )
        assert (
            largest_partition_share(lookup(make_skewed_rows(spark), dim_df, ["key"]))
            < 1 / 8
        )
        joined_df = as_of_join(make_skewed_rows(spark), dim_df, ["key"], "day", "since")
        assert largest_partition_share(joined_df.filter(isnotnull("since"))) < 1 / 8


def test_hot_keys_beyond_limit_are_still_joined(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    fact_df = spark.range(100).select((col("id") % 5).alias("key"))
    dim_df = spark.range(5).select(col("id").alias("key"), "id")
    assert collect_sorted_rows(lookup(fact_df, dim_df, ["key"])) == sorted(
        [(n, n) for n in range(5)] * 20
    )


def test_dimension_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    large_df = spark.range(200_000).select(
        col("id").alias("key"), F.hash("id").alias("value")
    )
    small_df = large_df.groupBy((col("key") % 10).alias("key")).agg(
        F.max("value").alias("value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_physical_plan(
            lookup(large_df.select("key"), small_df, ["key"], computed=True)
        )
        assert "Broadcast" not in get_physical_plan(
            lookup(large_df.select("key"), large_df, ["key"], computed=True)
        )


def test_only_large_computed_dataframes_are_materialized(spark):
    source_df = spark.range(100).select((col("id") % 7).alias("key"))
    computed_df = source_df.distinct()
    assert materialize(computed_df) is computed_df
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "FileScan" not in get_physical_plan(
            lookup(source_df, computed_df, ["key"])
        )
        assert "Range" not in get_physical_plan(
            lookup(computed_df, computed_df, ["key"], computed=True)
        )
        assert "Exchange" not in get_physical_plan(materialize(computed_df))
