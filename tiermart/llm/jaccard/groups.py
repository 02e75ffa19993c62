"""Near-duplicate detection and removal."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    row_number,
    struct,
    to_json,
    when,
)

from tiermart.llm.corpus import row_key
from tiermart.llm.jaccard.join import SizeAwareJoin, with_group
from tiermart.llm.jaccard.sets import describe_set, find_candidate_sets
from tiermart.operators.joins import lookup, lookup_all
from tiermart.storage.scratch import pin, release_checkpoints
from tiermart.storage.sizing import compact_partitions


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `width`-word shingles have Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words is a single shingle; a null or blank text has none and never matches. Long texts
    are not truncated. Matching uses only the text, so null and duplicate ids need no special
    handling: a repeated row is an ordinary duplicate. Empty input produces empty results.

    There are no false negatives. Shingles and sets are identified by 64-bit hashes, so about one in
    10**19 pairs of sets collides and is treated as identical. `boundary`, `postings_per_task` and
    `hot_frequency` affect only how the work is distributed.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None
    postings_per_task: int = 1_500_000
    hot_frequency: int = 10_000

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 50 and at most 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each row.

        `component_id` is the smallest document id in the row's connected component.
        """
        grouped = self._grouped(docs)
        aggregates = F.min("doc_id").alias("least"), count("*").alias("n")
        group_stats = grouped.groupBy("group").agg(*aggregates)
        return lookup(grouped, pin(group_stats.filter(col("n") > 1)), ["group"]).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("least", "doc_id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each group, preserving all columns.

        Rows with the same id and text are deduplicated even if the text is blank.
        """
        fallback_key = when(col("group").isNull(), col("row_key"))
        survivor_key = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))[
            "row_key"
        ]
        survivors = (
            self._grouped(docs)
            .groupBy("group", fallback_key)
            .agg(survivor_key.alias("row_key"))
        )
        dedup_window = Window.partitionBy("row_key").orderBy(
            to_json(col("row").dropFields("text"))
        )
        # Avoid a semi join: Spark would push it below the window and shuffle all of a hot row's
        # duplicates.
        return (
            docs.select(struct("*").alias("row"), row_key().alias("row_key"))
            .withColumn("place", row_number().over(dedup_window))
            .filter(col("place") == 1)
            .join(survivors, "row_key")
            .select("row.*")
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets and a document-to-representative mapping.

        Pairs are (`doc_id`, `other_id`, `similarity`), with each set represented by its smallest
        document id. The mapping is (`doc_id`, `representative_id`). A cluster of n near duplicates
        produces O(n**2) pairs, whereas `groups` stays linear.
        """
        with self._joining(docs) as (doc_sets, join):
            links = join.all_links()
        representatives = pin(
            doc_sets.groupBy("set_id").agg(F.min("doc_id").alias("representative_id"))
        )
        lookups = (
            (representatives.toDF(side, f"{side}_id"), [side])
            for side in ("one", "other")
        )
        links = lookup_all(links, *lookups).select(
            least("one_id", "other_id").alias("doc_id"),
            greatest("one_id", "other_id").alias("other_id"),
            "similarity",
        )
        representative_id = coalesce("representative_id", "doc_id").alias(
            "representative_id"
        )
        return links, lookup(doc_sets, representatives, ["set_id"]).select(
            "doc_id", representative_id
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        with self._joining(docs) as (doc_sets, join):
            grouped = pin(with_group(doc_sets, join.components()))
        release_checkpoints(doc_sets)
        return grouped

    @contextmanager
    def _joining(self, docs: DataFrame) -> Iterator[tuple[DataFrame, SizeAwareJoin]]:
        """Yield per-row set metadata and a join over the distinct sets, checkpointed until exit."""
        columns = row_key().alias("row_key"), describe_set(self.width).alias("set")
        df = docs.select("doc_id", *columns).select("doc_id", "row_key", "set.*")
        doc_sets = pin(compact_partitions(df))
        settings = self.width, self.percent, self.postings_per_task, self.hot_frequency
        sets = pin(find_candidate_sets(docs.select("text"), doc_sets, *settings))
        try:
            yield doc_sets, SizeAwareJoin(sets, self.percent, self.boundary)
        finally:
            release_checkpoints(sets)
