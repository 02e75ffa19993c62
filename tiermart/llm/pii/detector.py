"""Classify candidate spans with boosted trees and redact the detected PII."""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when, xxhash64

from tiermart.llm.batches import make_text_udf
from tiermart.llm.learners.boosting import BoostedTrees, fit_trees
from tiermart.llm.learners.numerics import minimise, sigmoid
from tiermart.llm.pii.candidates import (
    describe,
    find_candidate_spans,
    find_candidate_lines,
)
from tiermart.llm.pii.certain import KINDS, Span, find_certain_spans, listing_order

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double, certain: boolean>>"
_CANDIDATES_PER_BATCH = 4_096
_CALIBRATION_FOLDS = 4


class Finding(NamedTuple):
    """A span to redact and its PII probability. `certain` marks a rule-based match."""

    kind: str
    start: int
    end: int
    score: float
    certain: bool


def _candidates(text: str, lines: Iterable[tuple[int, int]]) -> Iterator[Span]:
    return (span for line in lines for span in find_candidate_spans(text, *line))


def _resolve_overlaps(
    certain: list[Finding], predicted: list[Finding], text_length: int
) -> list[Finding]:
    """Keep all certain findings, then add non-overlapping predictions by descending score."""
    if not predicted:
        return certain
    selected, covered = [], bytearray(text_length)
    for finding in certain + sorted(
        predicted, key=lambda f: (-f.score, f.start, -f.end)
    ):
        if finding.certain or covered.find(1, finding.start, finding.end) < 0:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
            selected.append(finding)
    return selected


def redacted(text: str, findings: Iterable[Finding]) -> str:
    """Replace sorted findings with tags such as `[EMAIL]`, merging overlaps under the first tag."""
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += text[cursor : finding.start], f"[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


class PiiDetector(NamedTuple):
    """A boosted-tree PII classifier with a decision threshold per kind.

    `calibration` holds the slope and intercept that convert tree margins to log-odds.

    Null or empty text has no spans. Rows are scanned independently, without truncation or a
    shuffle, so null and duplicate ids do not affect the result. Score ties between overlapping
    candidates are broken by earliest start, then longest span.
    """

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find(self, texts: list[str]) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then kind."""
        lines_by_text = [list(find_candidate_lines(text)) for text in texts]
        candidates = (
            (i, s)
            for i, text in enumerate(texts)
            for s in _candidates(text, lines_by_text[i])
        )
        predicted_by_text, (slope, intercept) = [[] for _ in texts], self.calibration
        for batch in batched(candidates, _CANDIDATES_PER_BATCH):
            margins = self.trees.margins(
                np.array([describe(texts[i], s) for i, s in batch], float)
            )
            for (i, span), score in zip(
                batch, sigmoid(slope * margins + intercept).tolist()
            ):
                if score >= self.thresholds[span.kind]:
                    predicted_by_text[i].append(Finding(*span, score, False))
        results = []
        for text, lines, predicted in zip(texts, lines_by_text, predicted_by_text):
            certain = [
                Finding(*s, 1.0, True)
                for line in lines
                for s in find_certain_spans(text, *line)
            ]
            results.append(
                sorted(
                    _resolve_overlaps(certain, predicted, len(text)), key=listing_order
                )
            )
        return results

    def spans(self, text: Column | str = "text") -> Column:
        """Return the findings in a text column as an array of structs."""
        return make_text_udf(lambda texts: self.find(_decode_texts(texts)), SPANS_TYPE)(
            text
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Redact PII in the `text` column, preserving nulls."""

        def redact_batch(encoded_texts: list[bytes]) -> list[str]:
            texts = _decode_texts(encoded_texts)
            return list(map(redacted, texts, self.find(texts)))

        redacted_text = when(
            isnotnull("text"), make_text_udf(redact_batch, "string")("text")
        )
        return docs.withColumn("text", redacted_text)


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, with label smoothing to keep the slope finite on separable data."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    num_samples = max(1, len(margins))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ parameters
        total_loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        return (
            total_loss / num_samples,
            (sigmoid(log_odds) - targets) @ design_matrix / num_samples,
        )

    return tuple(minimise(loss_and_gradient, np.array([1.0, 0.0])).tolist())


def threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float, min_score: float
) -> float:
    """Return the lowest threshold, at or above `min_score`, that meets the target `precision`."""
    false_positive_scores = np.unique(scores[(scores >= min_score) & (labels == 0)])
    for threshold in (min_score, *np.nextafter(false_positive_scores, 2)):
        selected_labels = labels[scores >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            break
    return float(threshold)


def fit_pii_detector(
    annotated_df: DataFrame,
    max_texts: int = 20_000,
    num_trees: int = 60,
    max_depth: int = 6,
    precision: float = 0.95,
    min_score: float = 0.4,
) -> PiiDetector:
    """Fit the detector to rows of `text` and `spans`, an array of (kind, start, end).

    Uses a deterministic sample of at most `max_texts` texts, which should be short. A quarter are
    held out to calibrate the scores and to raise each kind's threshold from `min_score` until it
    meets the target `precision`. Texts without candidate spans contribute no training examples.
    """
    sample = annotated_df.select("text", "spans").dropna(subset="text")
    sample = sample.orderBy(xxhash64("text"), "spans").limit(max_texts).collect()
    examples = [
        (describe(text, span), span in map(tuple, spans or ()), span.kind, text_index)
        for text_index, (text, spans) in enumerate(sample)
        for span in _candidates(text, find_candidate_lines(text))
    ]
    is_holdout = np.array(
        [text_index % _CALIBRATION_FOLDS == 1 for *_, text_index in examples]
    )
    if is_holdout.all():
        raise ValueError("the annotated texts hold no candidate spans to learn from")
    features, labels, kinds, _ = map(np.array, zip(*examples))
    labels = labels.astype(float)
    model = fit_trees(
        features[~is_holdout], labels[~is_holdout], num_trees, max_depth, rate=0.3
    )
    margins, labels, kinds = (
        model.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = _fit_platt_scaling(margins, labels)
    scores = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: threshold_for_precision(
            scores[kinds == kind], labels[kinds == kind], precision, min_score
        )
        for kind in KINDS
    }
    return PiiDetector(model, (slope, intercept), thresholds)
