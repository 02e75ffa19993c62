"""Quality filtering with a learned, interpretable decision list, applied as one Spark expression.

Two fixed rules run first: a text needs at least `MIN_WORDS` words, and at most
`MAX_REPEATED_PERCENT` percent of them may be in repeated passages. The learned rules follow in
order, each a conjunction of thresholds on the text statistics. The first matching rule rejects the
text and is reported as the reason.

Null text is treated as empty, so it fails the minimum word count. Texts are processed row by row,
without truncation or a shuffle, so null and duplicate ids do not affect the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from tiermart.llm.corpus import labelled_sample, text_or_empty
from tiermart.llm.learners.decision_list import Rule, learn_rules
from tiermart.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Features available to rules besides the word count, as (numerator, denominator) pairs. They are
# independent of text length, so rules learned on short texts generalise to long ones.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _features() -> dict[str, Column]:
    ratios = {
        name: col(num) / greatest(den, lit(1)) for name, (num, den) in RATIOS.items()
    }
    return {**ratios, "n_words": col("n_words")}


def _fixed_rules() -> tuple[Column, Column]:
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return n_words < MIN_WORDS, 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


class QualityRules(NamedTuple):
    """An ordered list of rejection rules."""

    rules: Sequence[Rule]

    def describe(self) -> list[str]:
        """Return a human-readable description of each rule."""
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, statistics, `base_failed`, `kept` and rejection `reason`."""
        too_short, repetitive = _fixed_rules()
        reason = when(too_short, "too few words").when(repetitive, "repeated passages")
        features = _features()
        for rule, description in zip(self.rules, self.describe()):
            reason = reason.when(
                reduce(and_, (cond.holds(features) for cond in rule)), description
            )
        results = {
            "base_failed": too_short | repetitive,
            "kept": reason.isNull(),
            "reason": reason,
        }
        return docs.select("doc_id", text_statistics(text_or_empty())).withColumns(
            results
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 20_000,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 3,
) -> QualityRules:
    """Learn rejection rules from documents labelled bad (0) or good (1) in `labels`.

    Training uses a deterministic sample of at most `max_documents`, excluding documents that fail
    the fixed rules. If there are no bad examples, nothing is learned and only the fixed rules apply.
    """
    features = _features()
    sample = labelled_sample(docs, labels, label, max_documents)
    stats_df = sample.select("label", text_statistics(col("text")))
    train_df = stats_df.filter(~or_(*_fixed_rules())).select(
        "label", *features.values()
    )
    targets, *columns = (
        np.array(train_df.collect(), float).reshape(-1, len(features) + 1).T
    )
    limits = max_rules, max_conditions, min_support
    return QualityRules(
        learn_rules(dict(zip(features, columns)), targets == 0, *limits)
    )
