"""Shared helpers for splitting a corpus into folds, samples and shards."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tiermart.operators.skew import SALT, find_hot_keys

_EXAMPLES_PER_PARTITION = 1_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a join key from the id and a text hash, so null and duplicate ids can be joined."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    )


def fold_id(n_folds: int) -> Column:
    """Return a row's holdout fold: the CRC-32 of its id as a string, modulo `n_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def bounded_sample(
    df: DataFrame, sampling_hash: Column, size: int, total_rows: int
) -> DataFrame:
    """Sample the `size` rows with the smallest 64-bit `sampling_hash` out of `total_rows`.

    Rows whose hash is far too high are filtered out first, so each task doesn't send `size` rows.
    """
    fraction = min(1, (2 * size + 50) / max(1, total_rows))
    return (
        df.filter(sampling_hash <= int(fraction * (2**64 - 1)) - 2**63)
        .orderBy(sampling_hash)
        .limit(size)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample `text` and `label` for up to `max_rows` documents, in a reproducible random order.

    A document counts as labelled if its non-null labels are all 0 or all 1. For duplicate ids, the
    lexicographically smallest text is used. Partitions are small enough to fetch one at a time.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter((col("label") == col("highest")) & col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    sampled_labels = broadcast(valid_labels.orderBy("draw", "doc_id").limit(max_rows))
    n_partitions = max(1, ceil(min(max_rows, labels.count()) / _EXAMPLES_PER_PARTITION))
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.min("text").alias("text"))
        .repartitionById(n_partitions, pmod("draw", lit(n_partitions)).cast("int"))
        .sortWithinPartitions("draw", "doc_id")
        .select("text", "label")
    )


def count_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed at about `shard_bytes` of text each (at least one)."""
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0]
    return max(1, ceil((total_bytes or 0) / shard_bytes))


def with_sampling_hash(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a reproducible sampling hash (`draw`), salted for hot keys."""
    df = docs.select("doc_id", text_or_empty().alias("text"))
    hot_keys = find_hot_keys(df, ["doc_id"])
    df = hot_keys.scatter(df) if hot_keys else df.withColumn(SALT, lit(0))
    sampling_hash = shiftrightunsigned(xxhash64("doc_id", "text", SALT), 1)
    return df.select("doc_id", "text", sampling_hash.alias("draw"))


def repartition_into_shards(hashed_docs: DataFrame, n_shards: int) -> DataFrame:
    """Repartition the output of `with_sampling_hash` into evenly sized shards.

    Each shard's content and row order are stable across task retries.
    """
    sharded = hashed_docs.repartitionById(
        n_shards, (col("draw") % n_shards).cast("int")
    )
    return sharded.sortWithinPartitions("draw", "doc_id")
