"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other
tables. All but the last preserve the input columns, including any extra ones. Every stage returns
an empty result for empty input and processes texts of any length without truncation.

    python corpus_pipeline.py /data/corpus /data/packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tiermart.llm.decontamination import Decontaminator
from tiermart.llm.jaccard.groups import JaccardJoin
from tiermart.llm.line_quality import fit_line_quality
from tiermart.llm.pii.detector import fit_pii_detector
from tiermart.llm.pii.examples import generate_synthetic_examples
from tiermart.llm.queries import pack_with_checksums, quality_held_out, read_table
from tiermart.session import build_session
from tiermart.storage.scratch import pin, release_checkpoints


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including null and blank texts.

    The classifier is trained on labelled documents in `sf_dir`. Null and duplicate ids are allowed.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_line_quality(corpus, labels.filter(~quality_held_out())).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows with null text are kept."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII in every row and recompute `n_chars` if present. Null texts stay null."""
    redacted = fit_pii_detector(generate_synthetic_examples(docs)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every document, returning the packed chunks with their token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in shared scratch storage, so losing an executor
    does not recompute earlier stages. Each checkpoint is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs, previous_docs = pin(stage(spark, docs, sf_dir)), docs
        if stage_index:
            release_checkpoints(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
