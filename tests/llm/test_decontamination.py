"""Tests for spaced-seed decontamination against a brute-force comparison of all alignments."""

import re
from random import Random

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tiermart.llm.decontamination import Decontaminator
from tiermart.session import create_literal_df


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def overlaps(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"\w+", text.lower()) for text in (doc_text, item_text)
    )
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= n + shift < len(doc_words) and doc_words[n + shift] == w
            for n, w in enumerate(item_words)
        ]
        if any(
            sum(matches[n : n + 13]) >= max(7, min(11, len(item_words)))
            for n in range(len(matches))
        ):
            return True
    return False


def test_overlaps_within_tolerance_match_brute_force(spark, either_route):
    rng, rows = Random(0), []
    items = [
        (length, prose(f"item {length}", length))
        for length in (6, 7, 10, 12, 13, 14, 20)
    ]
    for doc_id in range(500):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 0, 1, 3]) :]
        for position in rng.sample(range(len(words)), rng.randint(0, 3)):
            words[position] = "other"
        prefix, suffix = (prose(f"{doc_id}{side}", rng.choice([0, 5])) for side in "<>")
        rows.append(
            (
                doc_id,
                f"{prefix} {rng.choice([' ', ',\n']).join(words).upper()} {suffix}",
            )
        )

    actual = Decontaminator().overlaps(
        documents(spark, rows), make_benchmark(spark, items)
    )

    expected = {
        (n, item_id)
        for n, text in rows
        for item_id, item in items
        if overlaps(text, item)
    }
    assert 100 < len(expected) < 400
    assert set(collect_sorted_rows(actual, "doc_id", "item_id")) == expected


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, suffix),
        (5, prose(6)),
        (4, prose(6)),
        (None, prose(8)),
    ]
    benchmark = make_benchmark(spark, items)
    decontaminator = Decontaminator()

    report = decontaminator.report(docs, benchmark).collect()
    passages = [(4, 20, 3), (6, 60, 4), (6, 60, 4), (None, 60, None)]
    expected_leaks = [
        (doc_id, True, 1, n_words, item_id) for doc_id, n_words, item_id in passages
    ]
    assert len(report) == len(EDGE_CASE_ROWS)
    assert_same_rows([row for row in report if row.contaminated], expected_leaks)
    clean_docs = decontaminator.keep_clean(docs, benchmark)
    expected_clean = [
        row for row in EDGE_CASE_ROWS if row[1] not in (LONG_TEXT, prose(6), prose(8))
    ]
    assert clean_docs.columns == docs.columns
    assert_same_rows(collect_sorted_rows(clean_docs, "doc_id", "text"), expected_clean)


def test_handles_empty_tables(spark):
    decontaminator = Decontaminator()
    rows = [(1, prose(1))]
    report = decontaminator.report(documents(spark, rows), make_benchmark(spark, []))
    assert collect_sorted_rows(report) == [(1, False, 0, 0, None)]
    assert (
        decontaminator.report(documents(spark, []), make_benchmark(spark, rows)).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        Decontaminator(substitutions=3)
