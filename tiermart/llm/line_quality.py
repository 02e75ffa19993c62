"""A quality classifier that labels each line good or bad with a conditional random field (CRF).

A document's quality is the mean probability that its lines are good, weighted by line length.
Blank lines are skipped, and a null or blank text scores 0. Texts are never truncated and are scored
row by row without a shuffle, so null and duplicate ids do not affect the result.
"""

import string
from collections.abc import Sequence
from itertools import batched
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tiermart.llm.batches import make_text_udf
from tiermart.llm.corpus import labelled_sample
from tiermart.llm.learners.crf import LinearChainCrf, fit_crf

# Byte classes whose proportions in a line are used as features: uppercase letters, digits, prose
# punctuation, exclamation and question marks, symbols, and the lead bytes of non-ASCII characters.
_BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
_KIND_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_KINDS, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_LEXICAL_FEATURES = 5
_FEATURES = len(_BYTE_KINDS) + _LEXICAL_FEATURES

# Labels are per document. Concatenating a few documents into one chain gives the CRF examples of
# label transitions; otherwise it would learn that quality never changes within a text.
_DOCUMENTS_PER_CHAIN = 3


def _split_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.split(b"\n")) if line]


def _lexical_features(lines: Sequence[bytes]) -> list[tuple]:
    """Compute line length, word length and three repetition features for each line.

    Line-start and line-end features are omitted because they would penalise hard-wrapped prose.
    """
    features, seen = [], set()
    for line in lines:
        words = line.split()
        features.append(
            (
                len(line) / (len(line) + 80),
                len(line) / (len(line) + 6 * len(words)),
                1 - len(set(words)) / len(words),
                sum(map(eq, words, words[1:])) / len(words),
                line in seen,
            )
        )
        seen.add(line)
    return features


def line_features(documents: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Return a feature matrix with one row per line of the documents and values from 0 to 1."""
    lines = [line for document in documents for line in document]
    lengths = np.fromiter(map(len, lines), np.int64)
    num_classes = len(_BYTE_KINDS) + 1
    bin_indices = np.repeat(np.arange(len(lines)) * num_classes, lengths)
    bin_indices += np.frombuffer(b"".join(lines).translate(_KIND_OF_BYTE), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    lexical_features = np.array(
        [row for document in documents for row in _lexical_features(document)], float
    )
    byte_features = np.sqrt(counts[:, 1:] / lengths[:, None])
    return np.hstack([byte_features, lexical_features.reshape(-1, _LEXICAL_FEATURES)])


class LineQualityModel(NamedTuple):
    """A fitted CRF for scoring text columns."""

    field: LinearChainCrf

    def _judged(self, texts: list[bytes]) -> list[tuple[list[bytes], np.ndarray]]:
        documents = [_split_lines(text) for text in texts]
        lengths = np.fromiter(map(len, documents), np.int64)
        marginals = self.field.marginals(line_features(documents), lengths)
        return list(zip(documents, np.split(marginals, np.cumsum(lengths)[:-1])))

    def line_scores(self, text: Column | str = "text") -> Column:
        """Return the probability that each non-blank line is good, in line order."""
        scores_udf = make_text_udf(
            lambda texts: [s for _, s in self._judged(texts)], "array<double>"
        )
        return scores_udf(text)

    def score(self, text: Column | str = "text") -> Column:
        """Return the document-level quality score, from 0 to 1."""

        def score_texts(texts: list[bytes]) -> list[float]:
            return [
                np.average(scores, weights=list(map(len, lines))) if lines else 0.0
                for lines, scores in self._judged(texts)
            ]

        return make_text_udf(score_texts, "double")(text)

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to the rows that score at least `min_score`, preserving all columns."""
        return docs.filter(self.score() >= min_score)


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    l2: float = 0.1,
) -> LineQualityModel:
    """Fit the CRF on the documents that `labels` marks as good (1) or bad (0).

    Training uses a deterministic sample of at most `max_documents` documents and `max_lines` lines,
    in which each line inherits its document's label. With no labels, every line scores 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: [
            line_features([_split_lines(t)[:max_lines]]).tobytes() for t in texts
        ],
        "binary",
    )
    sample_df = labelled_sample(docs, labels, label, max_documents).select(
        features_udf("text"), "label"
    )
    features = [np.empty((0, _FEATURES))]
    lengths = []
    doc_labels = []
    remaining_lines = max_lines
    for feature_bytes, doc_label in sample_df.toLocalIterator(prefetchPartitions=True):
        doc_features = np.frombuffer(feature_bytes).reshape(-1, _FEATURES)
        if len(doc_features) <= remaining_lines:
            features.append(doc_features)
            lengths.append(len(doc_features))
            doc_labels.append(doc_label)
            remaining_lines -= len(doc_features)
    chain_lengths = np.fromiter(
        map(sum, batched(lengths, _DOCUMENTS_PER_CHAIN)), np.int64
    )
    line_labels = np.repeat(np.array(doc_labels, float), np.array(lengths, int))
    return LineQualityModel(
        fit_crf(np.vstack(features), line_labels, chain_lengths, l2)
    )
