"""Tests for best-fit decreasing packing (against a linear search) and token id round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, collect_sorted_rows
from tiermart.llm.packing import best_fit_decreasing, pack, assemble_sequences
from tiermart.llm.queries import TOKENIZER_FILE, packing_plan, read_table
from tiermart.llm.tokens import ID_TYPE


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, window):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), np.array(
                ids[start : start + window], ID_TYPE
            ).tobytes()


def count_sequence_tokens(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(chunks, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(st.integers(1, 33), st.lists(st.integers(0, 99), max_size=60))
def test_best_fit_decreasing_matches_linear_search(capacity, raw_lengths):
    lengths = [1 + n % capacity for n in raw_lengths]
    bin_loads = []
    offsets = {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        offsets[item] = max(
            (load for load in bin_loads if load + lengths[item] <= capacity), default=0
        )
        if offsets[item]:
            bin_loads.remove(offsets[item])
        bin_loads.append(offsets[item] + lengths[item])
    placements = best_fit_decreasing(lengths, capacity)
    assert {item: offset for _, offset, item in placements} == offsets
    assert len({bin_id for bin_id, _, _ in placements}) == len(bin_loads)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "it 's<|endoftext|> e \u0301 ΟΔΟΣ a\x1fb\x85c \x7f"),
        (10, "a " * 99),
    ]
    path = tokenizer_path(name)
    docs = documents(spark, rows)
    chunks = pack(
        docs, path, 1, 100, by_word=name == TOKENIZER_FILE, pool_bytes=200_000
    )
    actual = collect_sorted_rows(chunks, "doc_id", "start", "doc_tokens", "ids")
    assert_same_rows(actual, expected_pieces(rows, path, 100))
    assert max(count_sequence_tokens(chunks)) == 100


def test_packs_all_blank_input_and_invalid_utf8(spark):
    blank_docs = documents(spark, [(1, None), (2, "")])
    assert collect_sorted_rows(
        pack(blank_docs, tokenizer_path(), 1, by_word=True), "length"
    ) == [(1,), (1,)]
    invalid_utf8_docs = blank_docs.withColumn("text", lit(b"a\xff").cast("string"))
    assert pack(invalid_utf8_docs, tokenizer_path(), 1, by_word=True).count() == 2


def test_packing_is_independent_of_input_partitioning(spark):
    docs = documents(spark, [(n, prose(n, n % 30)) for n in range(200)])
    inputs = docs.repartition(1), docs.repartition(7)
    first, second = (
        pack(df, tokenizer_path(), 1, 64, pool_bytes=5000) for df in inputs
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_assemble_sequences_concatenates_and_pads(spark):
    chunks = pack(documents(spark, [(1, "a a"), (2, None)]), tokenizer_path(), 1, 6)
    ((_, ids, lengths),) = assemble_sequences(chunks, pad_id=9, window=6).collect()
    assert (np.frombuffer(ids, ID_TYPE).tolist()[2:], lengths) == ([1, 1, 9, 9], [3, 1])
    assert pack(documents(spark, []), tokenizer_path(), 1).count() == 0


def test_query_packs_all_documents_with_little_padding(spark, small_data):
    plan = packing_plan(spark, small_data)
    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    chunks = expected_pieces(rows, tokenizer_path(), 2048)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_same_rows(
        collect_sorted_rows(plan, "doc_id", "start", "doc_tokens", "ids_crc32"),
        expected,
    )
    assert np.mean(count_sequence_tokens(plan)) > 0.99 * 2048
