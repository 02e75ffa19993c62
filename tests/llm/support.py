"""Small test corpora and helpers. All texts are synthetic."""

from random import Random

import duckdb
from pyspark.sql.functions import lit

from tiermart.llm.sql import load_statement
from tiermart.session import create_literal_df

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "score label draw row_key set_id size group words seed place mask n_words kept reason start "
    "length ids payload content first end n_turns scored line spans component_id _piece count"
).split()


def prose(seed, words=60):
    """Generate sentences of random pseudo-words, two sentences per line."""
    rng, text = Random(seed), ""
    for position in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        text += word.capitalize() if position % 10 == 0 else word
        text += " " if position % 10 < 9 else ".\n" if position % 20 == 19 else ". "
    return text.rstrip()


LONG_TEXT = prose("long", 60_000)
# Nulls, blanks, a very long text, a very long word, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, LONG_TEXT),
    (5, "x" * 300_000),
    (6, prose(6)),
    (6, prose(6)),
    (6, prose(7)),
    (None, prose(8)),
    (None, None),
    (-(2**63), "É😀\u00a0\u2028 \x00 end"),
]


def with_conflicting_columns(df):
    """Add extra columns whose names conflict with those used by the operators."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) pairs, with extra conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def make_labels(spark, label_column, rows):
    """Create a labels DataFrame from (id, value) pairs."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, f"doc_id long, {label_column} int")
    )


def run_reference_sql(data_dir, query_name):
    """Run a query in DuckDB on the documents in `data_dir`, returning column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(load_statement(query_name))
        return result.columns, result.fetchall()


def collect_held_out_rows(spark, data_dir, scores):
    """Join the held-out scored rows to their labels and return a pandas DataFrame."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return scores.where("held_out").join(labels, "doc_id").toPandas()
