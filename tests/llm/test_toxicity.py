"""Tests for the FTRL learner and the toxicity classifier. The insults are synthetic."""

import numpy as np
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_held_out_rows,
    make_labels,
    prose,
)
from tests.support import collect_sorted_rows
from tiermart.llm.learners.ftrl import Ftrl
from tiermart.llm.queries import toxicity_scores
from tiermart.llm.toxicity import fit_toxicity, hashed_features, extract_words


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    learner = Ftrl(6, alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    weights = np.zeros(6)
    squared_grad_sums = np.zeros(6)
    for _ in range(200):
        indices = rng.permutation(6)[:3]
        values = rng.random(3)
        label = rng.integers(2)
        learner.update(indices, values.astype(np.float32), int(label))
        gradient = (1 / (1 + np.exp(-weights[indices] @ values)) - label) * values
        squared_grad_sums[indices] += gradient**2
        weights[indices] -= 0.5 / (1 + np.sqrt(squared_grad_sums[indices])) * gradient
    assert learner.sparse_weights()[1] == pytest.approx(weights, abs=1e-4)


def test_detects_skip_gram_with_any_middle_word(spark):
    def make_text(n):
        phrase = f"you w{n} turnip" if n % 2 else f"turnip w{n} you"
        return f"{prose(n, 10)} {phrase} {prose(f'{n}.', 10)}"

    docs = documents(spark, [(n, make_text(n)) for n in range(400)])
    model = fit_toxicity(
        docs, make_labels(spark, "toxic", [(n, n % 2) for n in range(400)])
    )
    test_ids = range(1000, 1100)
    assert [model.probability(make_text(n).encode()) >= 0.5 for n in test_ids] == [
        n % 2 for n in test_ids
    ]
    train_features = set().union(
        *(hashed_features(extract_words(make_text(n).encode()))[0] for n in range(400))
    )
    assert len(model.slots) < len(train_features) / 20
    long_texts = (
        f"{LONG_TEXT}{suffix}".encode() for suffix in ("", " you utter turnip" * 50)
    )
    baseline_score, toxic_score = map(model.probability, long_texts)
    assert toxic_score > max(baseline_score, 0.9)


def test_scores_edge_case_rows_and_defaults_to_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    model = fit_toxicity(
        docs, make_labels(spark, "toxic", [(1, 0), (4, 0), (6, 1), (6, 1), (None, 1)])
    )
    scores = collect_sorted_rows(docs.select(model.score()))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for (score,) in scores
    )
    untrained_model = fit_toxicity(empty_df, make_labels(spark, "toxic", []))
    assert set(collect_sorted_rows(docs.select(untrained_model.score()))) == {(0.5,)}
    assert collect_sorted_rows(empty_df.select(model.score())) == []


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    predictions = collect_held_out_rows(spark, folder, toxicity_scores(spark, folder))
    positive_rates = predictions.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
