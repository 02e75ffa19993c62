"""Tests for distributed ordering and graph operators against brute-force results."""

import random
from decimal import Decimal, localcontext
from itertools import accumulate, groupby, pairwise

from pyspark.sql.functions import col

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tiermart.operators.components import connected_components
from tiermart.operators.latest import latest_by_key
from tiermart.operators.ordering import (
    number_rows,
    with_quantile_scores,
    compute_running_totals,
)
from tiermart.operators.sequences import value_changes
from tiermart.operators.snapshots import diff_snapshots
from tiermart.session import create_literal_df


def test_latest_by_key_keeps_latest_row_and_treats_null_as_oldest(spark):
    events = [
        ("a", None, 9),
        ("a", 1, 2),
        ("a", 1, 3),
        ("a", 1, 3),
        ("b", None, 4),
        (None, 1, 5),
    ]
    df = create_literal_df(spark, events, "key string, time int, id int")
    latest_df = latest_by_key(df, ["key"], ["time", "id"])
    assert collect_sorted_rows(latest_df, "id") == [(3,), (4,), (5,)]


def test_latest_by_key_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    _, pre_shuffle_plan = get_physical_plan(latest_by_key(df, ["key"], ["id"])).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_rows_are_numbered_in_code_point_order(spark, either_route):
    names = [f"C{n}" for n in range(300)] + ["", " C1", "c1", "é", "Ｃ", "😀"]
    random.Random(0).shuffle(names)
    df = create_literal_df(spark, [[name] for name in names], "name string")
    numbered_df = number_rows(df, ["name"], "number", start=2**40)
    assert dict(numbered_df.collect()) == {
        name: n for n, name in enumerate(sorted(names), 2**40)
    }
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_running_totals_are_exact_and_skip_nulls(spark, either_route):
    rng = random.Random(1)
    choices = [None, Decimal("-0.000001"), Decimal("123456789012345678901234.567891")]
    amounts = [rng.choice(choices) for _ in range(200)]
    df = create_literal_df(spark, enumerate(amounts), "id int, amount decimal(30,6)")

    totals = compute_running_totals(df, ["id"], {"total": col("amount")})

    with localcontext(prec=38):
        expected = list(accumulate(amount or 0 for amount in amounts))
    assert dict(totals.rows.select("id", "total").collect()) == dict(
        enumerate(expected)
    )
    assert totals.overall == {"total": expected[-1]}


def test_quantile_scores_are_based_on_count_of_lower_values(spark, either_route):
    rng = random.Random(2)
    values = [
        (rng.choice([1, 1, 1, 2, 50]), rng.randrange(-40, 40)) for _ in range(103)
    ]
    df = create_literal_df(spark, values, "tied int, spread int")

    def compute_score(row, index):
        return 1 + 5 * sum(other[index] < row[index] for other in values) // len(values)

    scored_df = with_quantile_scores(
        df, {"a": col("tied"), "b": col("spread")}, levels=5
    )
    assert_same_rows(
        scored_df.collect(),
        [(*row, compute_score(row, 0), compute_score(row, 1)) for row in values],
    )


def test_value_changes_are_detected_across_block_boundaries(spark, either_route):
    rng = random.Random(3)
    keys = ["hot"] * 10 + ["warm"] * 3 + [f"rare{n}" for n in range(20)]
    events = [
        (rng.choice(keys), rng.choice("aaab"), rng.randrange(30), n) for n in range(120)
    ]
    events += [("steady", "b" if n == 59 else "a", n, 1000 + n) for n in range(60)]

    expected = []
    for key in {event[0] for event in events}:
        sorted_events = sorted(
            (event for event in events if event[0] == key), key=lambda e: e[2:]
        )
        run_starts = [
            next(run) for _, run in groupby(sorted_events, key=lambda event: event[1])
        ]
        expected += [
            (key, old[1], new[1], old[2], new[2]) for old, new in pairwise(run_starts)
        ]

    df = create_literal_df(
        spark, events + events[:30], "id string, state string, at int, n int"
    )
    assert_same_rows(value_changes(df, "id", "state", "at", "n").collect(), expected)


def test_diff_snapshots_compares_only_consecutive_snapshots(spark):
    snapshot_rows = [
        (1, "steady", None, 1),
        (2, "steady", None, 2),
        (3, "steady", None, 3),
        (1, "skips", "x", 4),
        (3, "skips", "x", 5),
        (2, "changes", "overruled", 6),
        (2, "changes", "x", 7),
        (3, "changes", None, 8),
    ]
    snapshots_df = create_literal_df(
        spark, snapshot_rows, "week int, id string, name string, record int"
    )
    changes_df = diff_snapshots(snapshots_df, "week", "id", ["name"], "record")
    assert collect_sorted_rows(changes_df, "week", "id", "change_type") == [
        (1, "skips", "added"),
        (1, "steady", "added"),
        (2, "changes", "added"),
        (2, "skips", "removed"),
        (3, "changes", "changed"),
        (3, "skips", "added"),
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_nodes = list(range(64))
    random.Random(4).shuffle(chain_nodes)
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges[:3],
        (300, 300),
        (301, None),
    ]

    components_df = connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )

    expected = dict.fromkeys(range(1, 64), 0) | dict.fromkeys(range(101, 200), 100)
    assert_same_rows(components_df.collect(), expected.items())
