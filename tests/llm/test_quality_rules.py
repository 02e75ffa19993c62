"""Tests for text statistics (against a brute-force reference) and quality rule learning."""

import re
from collections import Counter
from random import Random

import numpy as np

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_labels,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tiermart.llm.learners.decision_list import Condition, covered_by, learn_rules
from tiermart.llm.quality_rules import QualityRules, fit_quality_rules
from tiermart.llm.queries import quality_held_out, quality_rule_results, read_table
from tiermart.llm.text_statistics import WORD

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_statistics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng, fragments = Random(0), ["a ", "a ", "a ", "b\n", "#\r\n", " \n"]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
    ]
    result = QualityRules([]).apply(documents(spark, rows))
    expected = [(doc_id, *brute_force_statistics(text or "")) for doc_id, text in rows]
    assert_same_rows(collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS), expected)
    assert result.where("kept = base_failed").count() == 0


def test_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6_000))))
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6_000) < 0.03), 16, 4, 3)
    predictions = np.any([covered_by(rule, features) for rule in rules], axis=0)
    assert len(rules) <= 4 and np.mean(predictions == true_labels) > 0.99


def test_rejection_reason_is_first_matching_rule(spark):
    rules = QualityRules([(Condition("n_words", True, limit),) for limit in (50, 30)])
    docs = documents(
        spark, [(n_words, prose(0, n_words)) for n_words in (19, 30, 31, 51)]
    )
    reasons = ["too few words", None, "n_words > 30", "n_words > 50"]
    assert [row.reason for row in rules.apply(docs).sort("doc_id").collect()] == reasons


def test_handles_invalid_labels_and_empty_tables(spark):
    invalid_labels = make_labels(
        spark, "quality", [(4, None), (None, 0), (5, 0), (5, 1), (6, 7), (99, 0)]
    )
    assert (
        fit_quality_rules(documents(spark, EDGE_CASE_ROWS), invalid_labels).rules == []
    )
    empty_df = documents(spark, [])
    assert (
        fit_quality_rules(empty_df, make_labels(spark, "quality", []))
        .apply(empty_df)
        .count()
        == 0
    )


def test_query_matches_reference_is_accurate_and_tokenizes_once(spark, small_data):
    result = quality_rule_results(spark, small_data)
    columns, expected = run_reference_sql(small_data, "text_statistics")
    assert_same_rows(collect_sorted_rows(result, *columns), expected)
    held_out_labels = read_table(spark, small_data, "labels").where(quality_held_out())
    predictions = (
        result.where("NOT base_failed").join(held_out_labels, "doc_id").toPandas()
    )
    assert (predictions.kept == (predictions.quality == 1)).mean() > 0.95
    plan = get_physical_plan(result.where("kept"))
    assert plan.count(f"{WORD}, 0)") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )
