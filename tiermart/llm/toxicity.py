"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

The features are unigrams, stems, bigrams, and skip-grams that skip one or two words. They are hashed
into a fixed number of buckets. The L1 penalty leaves few non-zero weights, so the model shipped to
tasks is small and never exceeds `HASH_BUCKETS` entries.

A text's score is the maximum over its passages, so a long benign text cannot dilute an abusive
passage. Null or wordless text is scored on the bias alone. Texts are scored row by row, without
truncation or a shuffle, so null and duplicate ids do not affect the result.
"""

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

from tiermart.llm.batches import make_text_udf
from tiermart.llm.corpus import labelled_sample
from tiermart.llm.hashing import combine_hashes, hash_words, find_runs, lookup_sorted
from tiermart.llm.learners.ftrl import Ftrl
from tiermart.llm.learners.numerics import sigmoid

HASH_BUCKETS = 2**22
# Distances between the two words of a pair; 1 is an ordinary bigram.
SKIP_GRAM_DISTANCES = (1, 2, 3)
# Words are stemmed to a prefix of this length so that inflected forms share a feature.
STEM_LETTERS = 5
PASSAGE_WORDS = 400
_BIAS_SLOT, _BIAS_VALUE = 0, 0.3
_WORD = re.compile(r"\w+")


def extract_words(text: bytes) -> list[str]:
    """Extract the alphanumeric words from a text, in lower case."""
    return _WORD.findall(text.decode(errors="replace").lower())


def split_passages(words: list[str]) -> list[list[str]]:
    """Split words into evenly sized passages that overlap just enough to preserve every pair."""
    n_passages = len(words) // PASSAGE_WORDS + 1
    bounds = (len(words) * i // n_passages for i in range(n_passages + 1))
    return [
        words[start : end + max(SKIP_GRAM_DISTANCES)] for start, end in pairwise(bounds)
    ]


def hashed_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted feature indices and their values: the bias, then an L2-normalised vector."""
    hashes = hash_words(list(map(str.encode, words)))
    stems = hash_words(
        [word[:STEM_LETTERS].encode() for word in words if len(word) > STEM_LETTERS]
    )
    pairs = (
        combine_hashes(combine_hashes(hashes[:-gap], gap), hashes[gap:])
        for gap in SKIP_GRAM_DISTANCES
    )
    indices = np.sort(
        (np.concatenate([hashes, stems, *pairs]) % (HASH_BUCKETS - 1) + 1).astype(
            np.int32
        )
    )
    starts, counts = find_runs(indices)
    values = np.append(_BIAS_VALUE, np.sqrt(counts / max(1, len(indices)))).astype(
        np.float32
    )
    return np.append(np.int32(_BIAS_SLOT), indices[starts]), values


class ToxicityModel(NamedTuple):
    """A sparse model: sorted feature indices (`slots`) and their non-zero `weights`."""

    slots: np.ndarray
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that a single text is toxic."""
        return float(
            sigmoid(max(map(self._log_odds, split_passages(extract_words(text)))))
        )

    def _log_odds(self, words: list[str]) -> float:
        indices, values = hashed_features(words)
        return np.sum(
            lookup_sorted(self.slots, self.weights, indices) * values, dtype=float
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the toxicity probability of the full text, from 0 to 1."""
        return make_text_udf(
            lambda texts: list(map(self.probability, texts)), "double"
        )(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 20_000,
    epochs: int = 4,
    alpha: float = 50.0,
    beta: float = 0.02,
    l1: float = 0.15,
    l2: float = 0.0,
) -> ToxicityModel:
    """Fit the model on documents labelled toxic (1) or non-toxic (0) in `labels`.

    Online learning is sequential, so training uses a deterministic sample of at most
    `max_documents`. Features are computed in Spark and streamed to the learner one partition at a
    time. With no labels, every text scores 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: [
            tuple(map(bytes, hashed_features(extract_words(text)))) for text in texts
        ],
        "struct<slots: binary, values: binary>",
    )
    sample = labelled_sample(docs, labels, label, max_documents).select(
        features_udf("text"), "label"
    )
    learner = Ftrl(HASH_BUCKETS, alpha, beta, l1, l2)
    sample.persist(StorageLevel.DISK_ONLY).count()
    try:
        for _ in range(epochs):
            for (indices, values), target in sample.toLocalIterator(
                prefetchPartitions=True
            ):
                features = np.frombuffer(indices, np.int32), np.frombuffer(
                    values, np.float32
                )
                learner.update(*features, target)
    finally:
        sample.unpersist()
    return ToxicityModel(*learner.sparse_weights())
