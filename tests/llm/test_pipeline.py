"""End-to-end tests for the corpus pipeline. The PII and low-quality text are synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, make_labels, prose
from tests.support import assert_same_rows, collect_sorted_rows
from tiermart.llm.queries import TOKENIZER_FILE
from tiermart.llm.tokens import ID_TYPE
from tiermart.session import create_literal_df

GOOD_DOCS = [(n, prose(n)) for n in range(100, 160)]
LOW_QUALITY_DOCS = [(n, prose(n).replace(" ", "### ")) for n in range(200, 230)]
INJECTED_DOCS = [
    (300, prose(100)),
    (301, prose(101) + " Nubasi."),
    (302, f"{prose(302)}\n{prose('question', 20)}"),
    (303, f"{prose(303)} Tobace jo@example.org keli."),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [
            *GOOD_DOCS,
            *LOW_QUALITY_DOCS,
            *INJECTED_DOCS,
            *EDGE_CASE_ROWS[:4],
            *EDGE_CASE_ROWS[5:10],
        ],
    )
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in (*GOOD_DOCS, *LOW_QUALITY_DOCS)
    ]
    tables = {
        "documents": docs.withColumn("n_chars", length("text")),
        "labels": make_labels(spark, "quality", labels),
        "benchmark": create_literal_df(
            spark, [(1, prose("question", 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packed_tokens_reflect_all_stages(spark, folder):
    first_chunks = corpus_pipeline.run(spark, folder).filter("start = 0")
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    edge_cases = [(4, LONG_TEXT), (6, prose(6)), (6, prose(7)), (None, prose(8))]
    expected = [
        (doc_id, np.array([*tokenizer.encode(text).ids, 1][:2048], ID_TYPE).tobytes())
        for doc_id, text in (
            *GOOD_DOCS,
            *edge_cases,
            (303, f"{prose(303)} Tobace [EMAIL] keli."),
        )
    ]
    assert_same_rows(collect_sorted_rows(first_chunks, "doc_id", "ids"), expected)


def test_redaction_updates_n_chars(spark, folder):
    docs = documents(spark, [(1, "jo@example.org"), (2, None)]).withColumn(
        "n_chars", lit(14)
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [
        ("[EMAIL]", 7),
        (None, None),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows_and_preserves_schema(spark, folder, name, stage):
    empty_df = documents(spark, [])
    result = stage(spark, empty_df, folder)
    assert result.collect() == []
    assert name == "packing" or result.dtypes == empty_df.dtypes
