"""Entry points that run the corpus operators on a dataset folder.

The folder contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from tiermart.llm.corpus import fold_id
from tiermart.llm.decontamination import Decontaminator
from tiermart.llm.jaccard.groups import JaccardJoin
from tiermart.llm.line_quality import fit_line_quality
from tiermart.llm.masked_lm import fit_masked_lm
from tiermart.llm.packing import pack
from tiermart.llm.pii.certain import CERTAIN_KINDS
from tiermart.llm.pii.detector import fit_pii_detector
from tiermart.llm.pii.examples import generate_synthetic_examples
from tiermart.llm.quality_rules import fit_quality_rules
from tiermart.llm.toxicity import fit_toxicity
from tiermart.llm.warc.archives import read_archives, write_archives
from tiermart.operators.joins import lookup
from tiermart.sources.datasets import DatasetFolder
from tiermart.storage.scratch import pin, create_scratch_folder

# The word-level tokenizer file under TOKENIZER_DIR, and its end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset folder."""
    return DatasetFolder(spark, sf_dir).read_as_delivered(name)


def quality_held_out() -> Column:
    """Return whether a document is in the third held out from quality model training."""
    return fold_id(3).eqNullSafe(1)


def toxicity_held_out() -> Column:
    """Return whether a document is in the fifth held out from toxicity model training."""
    return fold_id(5).eqNullSafe(0)


def _predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its group at 80% Jaccard similarity."""
    return JaccardJoin().groups(read_table(spark, sf_dir, "documents"))


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, fixed and learned rule results, and rejection reason."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    rules = fit_quality_rules(docs, labels.filter(~quality_held_out()))
    return rules.apply(docs).select(
        "doc_id", *stat_cols, "base_failed", "kept", "reason"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.filter(~toxicity_held_out()))
    return _predictions(docs, toxicity_held_out(), model.score())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraction of each document in good lines and whether its label was held out."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = fit_line_quality(docs, labels.filter(~quality_held_out()))
    return _predictions(docs, quality_held_out(), model.score())


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and add the CRC-32 of each chunk's token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack(docs, tokenizer_path, END_OF_DOCUMENT, by_word=True).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_with_checksums(read_table(spark, sf_dir, "documents")).drop("ids")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read them back, and resolve each record to its payload size and digest."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder.path, datetime.now(UTC))
    records = pin(
        read_archives(spark, folder.path).select(
            "page_id",
            "record_type",
            coalesce("refers_to_record", "record_id").alias("holder"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    folder.remove()
    payload_cols = ["payload_bytes", "payload_digest"]
    is_response = col("record_type") == "response"
    responses = records.filter(is_response)
    originals = responses.select(
        "holder", col("page_id").alias("refers_to"), *payload_cols
    ).distinct()
    revisits = lookup(
        records.filter(~is_response).drop(*payload_cols), originals, ["holder"]
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked LM trained on the same corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return fit_masked_lm(docs).score(docs)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those flagged `certain`."""

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_certain_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, sf_dir, "documents")
    spans_df = docs.select(
        "doc_id",
        fit_pii_detector(generate_synthetic_examples(docs)).spans().alias("found"),
    )
    certain_spans = F.filter("found", lambda span: span["certain"])
    return spans_df.select(
        "doc_id",
        *map(count_certain_spans, CERTAIN_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and its longest match."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(docs, benchmark)
