"""Tests for the Jaccard similarity join against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, run_reference_sql
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    work_done,
)
from tiermart.llm.jaccard.groups import JaccardJoin
from tiermart.llm.jaccard.join import choose_boundary
from tiermart.llm.queries import near_duplicate_groups


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_groups(rows, width=5, percent=80):
    shingle_sets, groups = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if groups[i] != groups[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]

    def get_min_doc_id(target_group):
        ids = (row[0] for row, group in zip(rows, groups) if group == target_group)
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(s), get_min_doc_id(group))
        for row, s, group in zip(rows, shingle_sets, groups)
    ]


def generate_near_duplicates(seed):
    """Generate texts that differ by small edits, so many pairs are near the Jaccard threshold."""
    rng = Random(seed)
    texts = []
    footer = prose("footer", 12).split()
    for cluster_id, length in enumerate((3, 8, 12, 20, 35, 60, 60, 90, 150)):
        variants = [
            prose(f"{seed}/{cluster_id}", length).split() + footer * (cluster_id % 2)
        ]
        for _ in range(17):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = [f"w{rng.randrange(9)}"] * rng.randint(0, 2)
            words[position : position + rng.randint(0, 1)] = inserted
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(boundary=40, postings_per_task=2_000, hot_frequency=10),
        JaccardJoin(width=2, percent=60),
    ],
    ids=["mixed", "by cost"],
)
def test_groups_match_brute_force_connected_components(spark, join):
    rows = generate_near_duplicates(join.percent)
    expected = brute_force_groups(rows, join.width, join.percent)
    assert_same_rows(join.groups(documents(spark, rows)).collect(), expected)


@pytest.mark.parametrize("boundary", [0, 55, 10**6], ids=["heavy", "mixed", "light"])
def test_finds_all_similar_pairs_regardless_of_boundary(spark, boundary):
    rows = generate_near_duplicates(boundary)
    min_ids = {shingles(text): doc_id for doc_id, text in reversed(rows) if text}
    expected = [
        (
            *sorted((min_ids[left], min_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_ids, 2)
        if meets_jaccard_threshold(left, right, 80)
    ]
    pairs, members = JaccardJoin(boundary=boundary).pairs(documents(spark, rows))
    assert_same_rows(pairs.collect(), expected)
    assert dict(members.collect()) == {
        n: min_ids.get(shingles(text), n) for n, text in rows
    }


def test_handles_edge_case_rows_and_exact_threshold(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a b c d e f g h"),
        (11, "A\tB\nC  d e f g h i"),
        (12, "a b c d e f g"),
        (13, "É short"),
        (14, "é short"),
        (15, "É SHORT"),
        (16, prose(8)),
    ]
    groups = JaccardJoin().groups(documents(spark, rows))
    assert_same_rows(groups.collect(), brute_force_groups(rows))


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (2, ""), (20, prose(8)), (21, prose(6) + " more")]
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(deduplicated)
    )
    expected = set(EDGE_CASE_ROWS) - {(None, prose(8))} | {(20, prose(8))}
    assert_same_rows(collect_sorted_rows(deduplicated, "doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0


def test_large_near_duplicate_cluster_scales_linearly(spark):
    text = concat(lit(prose(0, 40) + " "), col("id").cast("string"))
    docs = spark.range(3_000).select(col("id").alias("doc_id"), text.alias("text"))
    with work_done(spark) as metrics:
        assert collect_sorted_rows(
            JaccardJoin().groups(docs).select("component_id").distinct()
        ) == [(0,)]
    assert metrics.rows_written < 100 * 3_000


def test_pairs_just_below_threshold_are_not_materialised(spark):
    rng, rows = Random(0), []
    for doc_id in range(1_000):
        words = prose(0, 150).split()
        for position in rng.sample(range(10, 140), 3):
            words[position] = f"w{doc_id}"
        rows.append((doc_id, " ".join(words)))
    with work_done(spark) as metrics:
        groups = JaccardJoin(boundary=0).groups(documents(spark, rows)).collect()
    assert_same_rows(groups, brute_force_groups(rows))
    assert metrics.rows_written < 100 * len(rows)


def test_choose_boundary_minimises_total_cost():
    assert choose_boundary([(300, 90, 10), (10, 1, 5), (20, 9, 8), (40, 4, 20)]) == 41
    assert choose_boundary([(10, 5, 1)]) == choose_boundary([]) == 0


def test_query_matches_reference_sql(spark, small_data):
    columns, expected = run_reference_sql(small_data, "near_duplicate_groups")
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(spark, small_data), *columns),
        expected,
    )
