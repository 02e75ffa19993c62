"""Tests for the window network's numerics and for masked language model training and scoring."""

import tracemalloc
from random import Random

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_sorted_rows
from tiermart.llm.hashing import hash_words
from tiermart.llm.learners.window_network import OUTPUTS, PARAMETERS, WindowNetwork
from tiermart.llm.masked_lm import count_vocabulary, fit_masked_lm
from tiermart.llm.queries import read_table


def make_sequential_text(seed):
    start = Random(seed).randrange(40)
    return " ".join(f"w{(start + step) % 40}" for step in range(100))


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, PARAMETERS))


def test_output_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([5, 1, 7, 7], (OUTPUTS, 1)), np.arange(OUTPUTS)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(9, size=(50, 4)), rng.integers(OUTPUTS, size=50)
    for step in rng.normal(0, 1e-8, (5, PARAMETERS)):
        perturbed_log_probs = WindowNetwork(
            network.parameters + step
        ).log_probabilities(*batch)
        loss_delta = network.log_probabilities(*batch).sum() - perturbed_log_probs.sum()
        assert network.gradient(*batch) @ step == pytest.approx(loss_delta, rel=1e-3)


def test_training_step_reuses_buffers(network):
    rng = np.random.default_rng(2)
    float32_network = WindowNetwork(network.parameters.astype(np.float32))
    batch = rng.integers(900, size=(2048, 4)), rng.integers(OUTPUTS, size=2048)
    tracemalloc.start()
    gradient = float32_network.gradient(*batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3_200_000
    assert np.allclose(gradient, network.gradient(*batch), atol=1e-3)


@pytest.mark.parametrize("words", [[], [b"a", "été".encode(), b"x" * 300, b""]])
def test_batch_hashing_matches_per_word_hashing(words):
    assert hash_words(words).tolist() == [xxh3_64_intdigest(word) for word in words]


def test_context_window_is_bidirectional_and_excludes_target_and_other_texts(spark):
    vocabulary = count_vocabulary(documents(spark, [(1, "a a a a b b b c c")]), 10)
    pad_id = 8191
    windows = vocabulary.tokens([b"a b c", b"", b"c"]).windows(slice(None))
    first_text_windows = [
        [pad_id, pad_id, 1, 2],
        [pad_id, 0, 2, pad_id],
        [0, 1, pad_id, pad_id],
    ]
    assert windows.tolist() == [*first_text_windows, [pad_id] * 4]


def test_sharded_training_learns_word_order_reproducibly(spark):
    docs = documents(spark, [(n, make_sequential_text(n)) for n in range(2_000)])
    model, refitted_model = (
        fit_masked_lm(df, shard_bytes=70_000) for df in (docs, docs.repartition(3))
    )
    reversed_text = " ".join(reversed(make_sequential_text("new").split()))
    scores = model.score(
        documents(spark, [(1, make_sequential_text("new")), (2, reversed_text)])
    )
    (_, ordered_perplexity), (_, reversed_perplexity) = collect_sorted_rows(
        scores, "doc_id", "pseudo_perplexity"
    )
    assert ordered_perplexity < 1.5 and reversed_perplexity > 20
    assert model.parameters == pytest.approx(refitted_model.parameters, abs=1e-4)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    docs = read_table(spark, small_data, "documents")
    model = fit_masked_lm(docs.filter("doc_id % 10 > 0"))
    baseline = model._replace(
        parameters=WindowNetwork.untrained(model.vocabulary.output_counts).parameters
    )
    held_out = [
        text.encode()
        for (text,) in collect_sorted_rows(docs.filter("doc_id % 10 = 0"), "text")
    ]
    model_score, baseline_score = (
        sum(s for _, s in lm.score_texts(held_out)) for lm in (model, baseline)
    )
    assert model_score > baseline_score


def test_scores_are_independent_of_in_memory_vocabulary_size(spark):
    # Synthetic corpus of 9,000 words that occur two to six times each.
    words = [f"w{n}" for n in range(9_000) for _ in range(2 + min(4, n // 500))]
    Random(0).shuffle(words)
    docs = documents(
        spark, [(n % 90 or None, " ".join(words[n::100])) for n in range(100)]
    )
    capped_model, full_model = (
        fit_masked_lm(docs, size, steps=2, shard_bytes=50_000)
        for size in (7_200, 9_000)
    )
    texts = ["w8000 w600 w8001", "w8000 w0 w8001", "w8000 unseen w8001", None]

    def collect_likelihoods(model, df):
        return sorted(row.pseudo_log_likelihood for row in model.score(df).collect())

    for df in (docs, documents(spark, list(enumerate(texts)))):
        assert collect_likelihoods(capped_model, df) == pytest.approx(
            collect_likelihoods(full_model, df)
        )
    encoded = [(text or "").encode() for text in texts]
    assert np.allclose(
        capped_model.score_texts(encoded), full_model.score_texts(encoded)
    )
    assert len(set(capped_model.score_texts(encoded))) == len(texts)
    assert (
        len(capped_model.vocabulary.words),
        capped_model.vocabulary.rare.count(),
    ) == (7_200, 1_800)


@pytest.mark.parametrize("learned_from", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_edge_case_rows_without_truncation(spark, learned_from):
    model = fit_masked_lm(documents(spark, learned_from), steps=1)
    scores = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    lengths = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in scores], lengths)
    for _, n_tokens, likelihood, perplexity in scores:
        assert (
            (1 <= perplexity < np.inf)
            if n_tokens
            else (likelihood, perplexity) == (0, None)
        )
    assert collect_sorted_rows(model.score(documents(spark, []))) == []
