"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, collect_sorted_rows
from tiermart.llm.learners.boosting import fit_trees
from tiermart.llm.pii.candidates import find_candidate_spans, find_candidate_lines
from tiermart.llm.pii.certain import CERTAIN_KINDS, find_certain_spans, listing_order
from tiermart.llm.pii.detector import (
    fit_pii_detector,
    redacted,
    threshold_for_precision,
)
from tiermart.llm.pii.examples import generate_synthetic_examples, inject_synthetic_pii
from tiermart.llm.queries import personal_data_spans, read_table

FRAGMENTS = [*"a_@.-+ (\n😀0", "a@b.c", "1.2.", "256", "4111", "000000", "+49 "]
OBFUSCATED_FRAGMENTS = [
    *" .-+/é\n",
    "jo",
    " at ",
    " dot ",
    " at b",
    ".org",
    "AKIA",
    "QwErTyUi",
]


def is_valid_card_number(digits):
    checksum = sum(
        sum(map(int, str(int(d) << n % 2))) for n, d in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def brute_force_spans(text):
    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda value: max(map(int, value.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda value: is_valid_card_number(
            re.sub(r"\D", "", value)
        ),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda value: 9
        <= len(re.sub(r"\D", "", value))
        <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in zip(CERTAIN_KINDS, validators)
        for match in re.finditer(pattern, text)
        if validators[pattern](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(
        generate_synthetic_examples(
            documents(spark, [(n, prose(n)) for n in range(500)])
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_certain_spans_are_leftmost_valid_matches(fragments):
    text = "".join(fragments)
    actual = [
        span
        for line in find_candidate_lines(text)
        for span in find_certain_spans(text, *line)
    ]
    assert sorted(actual, key=listing_order) == brute_force_spans(text)


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS), min_size=5)
    | st.lists(st.sampled_from(FRAGMENTS))
)
def test_line_prefilter_keeps_all_candidates(fragments):
    text = "".join(fragments)
    expected = [
        span
        for line in re.finditer(".+", text)
        for span in find_candidate_spans(text, *line.span())
    ]
    assert [
        span
        for line in find_candidate_lines(text)
        for span in find_candidate_spans(text, *line)
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to jane at example.com", "write to [EMAIL]"),
        ("the password is QwErTyUiOpAsDfGhJk", "the password is [SECRET]"),
    ],
)
def test_scores_candidates_on_lines_without_digits_or_symbols(detector, text, expected):
    permissive_detector = detector._replace(
        thresholds=dict.fromkeys(detector.thresholds, 0)
    )
    without_digit, with_digit = permissive_detector.find(
        [f"{text} today", f"{text} today or in 2 days"]
    )
    assert without_digit == with_digit
    assert redacted(text, without_digit) == expected


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(3_000, 4)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = fit_trees(
        features[:2_000], labels[:2_000].astype(float), trees=20, depth=3, rate=0.5
    )
    assert np.array_equal(trees.margins(features[2_000:]) > 0, labels[2_000:])


def test_threshold_increases_to_meet_target_precision():
    scores = np.array([0.1, 0.5, 0.6, 0.7, 0.9])
    labels = np.array([0, 0, 1, 0, 1])
    thresholds = [
        threshold_for_precision(scores, labels, precision, 0.3)
        for precision in (0.5, 0.6, 0.9)
    ]
    assert thresholds == pytest.approx([0.3, 0.5, 0.7])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to jo [at] example [dot] org soon", "Write to [EMAIL] soon"),
        ("Ring (415) 555-0132 or +44 20 7946 0958.", "Ring [PHONE] or [PHONE]."),
        ("My phone: 4155550132", "My phone: [PHONE]"),
        ("They were born 1984-03-12 here", "They were born [BIRTH_DATE] here"),
        ("Pay GB82 WEST 1234 5698 7654 32 now", "Pay [IBAN] now"),
        ("so password=9f3c1a7be204d6c851 works", "so password=[SECRET] works"),
        ("or +1 (415) 555-0132 4111111111111111 too", "or [PHONE] [CARD] too"),
        ("My order: 4155550132", None),
        ("It was published 1984-03-12 here", None),
        ("See commit 9f3c1a7be204d6c851aa of version 2.14.1003.20117", None),
        ("It cost 1 250 000 in 1998-2004, at 12:30:15", None),
    ],
)
def test_redacts_based_on_format_and_context(detector, text, expected):
    assert redacted(text, *detector.find([text])) == (expected or text)


def test_recall_and_precision_on_unseen_synthetic_pii(detector):
    texts, spans = zip(
        *(inject_synthetic_pii(prose(f"p{n}", 15), f"unseen {n}") for n in range(500))
    )
    expected = {
        (n, *span) for n, injected_spans in enumerate(spans) for span in injected_spans
    }
    findings = [
        (n, finding)
        for n, doc_findings in enumerate(detector.find(texts))
        for finding in doc_findings
    ]
    model_spans = {(n, *finding[:3]) for n, finding in findings if not finding.certain}
    assert len(expected & {(n, *finding[:3]) for n, finding in findings}) > 0.9 * len(
        expected
    )
    assert len(expected & model_spans) > 0.93 * len(model_spans)


def test_scans_edge_case_and_adversarial_texts_without_truncation(spark, detector):
    adversarial_texts = [
        unit * 100_000 + suffix
        for unit in ("a", "7", "=", "a-")
        for suffix in ("@", ".1.1.9")
    ]
    clean_rows = [*EDGE_CASE_ROWS, *enumerate(adversarial_texts)]
    docs = documents(spark, [*clean_rows, (7, LONG_TEXT + " 😀 jo@example.org")])
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(redacted_df, "doc_id", "text"),
        [*clean_rows, (7, LONG_TEXT + " 😀 [EMAIL]")],
    )
    assert detector.redact(documents(spark, [])).count() == 0


def test_query_returns_all_certain_spans(spark, small_data):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, small_data, "documents"), "doc_id", "text"
        )
    )
    for doc_id, *counts, digest, spans in personal_data_spans(
        spark, small_data
    ).collect():
        expected = brute_force_spans(texts.pop(doc_id))
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in CERTAIN_KINDS
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
    assert not texts
