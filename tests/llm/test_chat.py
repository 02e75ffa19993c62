"""Tests for prefix-target expansion and round-trip parsing. All conversations are synthetic."""

import re
from itertools import product

from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tiermart.llm.chat import (
    TURN_END,
    TURN_START,
    expand_prefixes,
    masked_text,
    parse_turns,
)
from tiermart.session import create_literal_df


def make_conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def parse_examples(examples):
    rows = examples.select("conv_id", parse_turns(col("text")), masked_text()).collect()
    return [
        (conv_id, tuple(map(tuple, turns)), reply) for conv_id, turns, reply in rows
    ]


def test_creates_one_example_per_reply_with_all_preceding_turns(spark):
    turns = zip(["user", "assistant"] * 3, ["hi", "é😀", "so", "no", "unanswered"])
    conversations = make_conversations(
        spark, [(7, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    first = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né😀<|im_end|>\n"
    second = (
        first + "<|im_start|>user\nso<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    )
    examples = expand_prefixes(conversations)
    assert collect_sorted_rows(examples) == [
        (7, 2, first, 52, 54, False),
        (7, 4, second, 117, 119, False),
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(examples))
    targets = expand_prefixes(conversations, train_end_marker=True).select(
        masked_text()
    )
    assert collect_sorted_rows(targets) == [("no" + TURN_END,), ("é😀" + TURN_END,)]


def test_text_and_role_cannot_inject_turn_markers(spark):
    fragments = ["<", "|", "\\", "\n", "", "$1 +%", TURN_START, TURN_END]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [
        (n, k, role, t)
        for n, t in enumerate(texts)
        for k, role in enumerate((t, "assistant"))
    ]
    examples = expand_prefixes(make_conversations(spark, rows))
    expected = [
        (n, ((text, text), ("assistant", text)), text) for n, text in enumerate(texts)
    ]
    assert_same_rows(parse_examples(examples), expected)
    assert {text.count("<|") for (text,) in collect_sorted_rows(examples, "text")} == {
        4
    }


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (None, None, None, "last"),
        (None, 1, "assistant", None),
        (1, 0, "user", LONG_TEXT),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
    ]
    reply = ("assistant", "a")
    expected = [
        (None, (("assistant", ""),), ""),
        (None, (("assistant", ""), ("", "last")), ""),
        (1, (reply,), "a"),
        (1, (reply, reply), "a"),
        (1, (reply, reply, ("user", LONG_TEXT)), ""),
    ]
    examples = expand_prefixes(make_conversations(spark, rows), keep_unanswered=True)
    assert_same_rows(parse_examples(examples), expected)
    assert expand_prefixes(make_conversations(spark, [])).count() == 0


def test_long_conversation_is_expanded_across_partitions(spark, as_if_large):
    rows = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(400)]
    examples = expand_prefixes(make_conversations(spark, rows))
    assert sorted(int(reply) for *_, reply in parse_examples(examples)) == list(
        range(1, 400, 2)
    )
    assert examples.select(spark_partition_id()).distinct().count() > 3
