"""Tests for the CRF (against brute force) and the quality classifier. Junk text is synthetic."""

import textwrap
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_held_out_rows,
    make_labels,
    prose,
)
from tests.support import collect_sorted_rows
from tiermart.llm.learners.crf import LinearChainCrf, ChainBatch, log_loss
from tiermart.llm.line_quality import fit_line_quality
from tiermart.llm.queries import quality_scores

LENGTHS = np.array([3, 0, 1, 5, 2])


def junk(seed, words=60):
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(n, (prose if n % 3 else junk)(n)) for n in range(150)])
    labels = make_labels(spark, "quality", [(n, int(n % 3 > 0)) for n in range(150)])
    return fit_line_quality(docs, labels)


def test_crf_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    chains = ChainBatch(LENGTHS)
    features = rng.random((11, 2))
    parameters = rng.normal(size=10)
    design = chains.with_neighbours(features)
    labels = rng.integers(2, size=11)
    marginals = []
    expected_loss = 0
    splits = np.cumsum(LENGTHS)[:-1]
    for emissions, true_labels in zip(
        np.split(design @ parameters[:-1], splits), np.split(labels, splits)
    ):
        labellings = list(product((0, 1), repeat=len(emissions)))
        self_transitions = np.array(
            [sum(a == b for a, b in pairwise(labelling)) for labelling in labellings]
        )
        potentials = np.exp(
            np.array(labellings) @ emissions + parameters[-1] * self_transitions
        )
        marginals.extend(potentials @ np.array(labellings) / potentials.sum())
        expected_loss -= np.log(
            potentials[labellings.index(tuple(true_labels))] / potentials.sum()
        )

    crf = LinearChainCrf(parameters[:-1], parameters[-1])
    assert crf.marginals(features, LENGTHS) == pytest.approx(marginals)
    loss, gradient = log_loss(parameters, design, labels, chains)
    perturbed_losses = [
        log_loss(parameters + step, design, labels, chains)[0]
        for step in 1e-6 * np.eye(10)
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_mixed_text_is_scored_per_line_and_weighted_by_length(spark, model):
    text = f"{prose(500)}\n\n{junk(501)}\n{prose(502)}"
    line_scores, score = (
        documents(spark, [(1, text)]).select(model.line_scores(), model.score()).first()
    )
    assert [round(line_score) for line_score in line_scores] == [
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    lengths = [len(line) for line in text.split("\n") if line]
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_keeps_good_text_regardless_of_line_wrapping(spark, model):
    wrapped = [
        (width, textwrap.fill(prose(500, 205)[8:], width)) for width in (50, 100, 5_000)
    ]
    assert model.keep_good(documents(spark, wrapped)).count() == 3


def test_scores_edge_case_rows_and_drops_blank_texts(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = [score for (score,) in docs.select(model.score()).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] > 0.9 and scores[5] == scores[6]
    filtered = model.keep_good(docs)
    assert (filtered.columns, filtered.count()) == (
        docs.columns,
        sum(score >= 0.5 for score in scores),
    )


def test_keeps_all_texts_when_fitted_without_labels(spark):
    empty_docs = documents(spark, [])
    untrained_model = fit_line_quality(
        empty_docs, make_labels(spark, "quality", [(1, None)])
    )
    assert collect_sorted_rows(
        documents(spark, [(1, junk(1))]).select(untrained_model.score())
    ) == [(0.5,)]
    assert untrained_model.keep_good(empty_docs).count() == 0


def test_classifies_held_out_documents_accurately(spark, small_data):
    held_out = collect_held_out_rows(
        spark, small_data, quality_scores(spark, small_data)
    )
    keep_rates = held_out.groupby("quality").predicted.mean()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
