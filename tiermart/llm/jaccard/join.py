"""Size-aware set similarity join with prefix filtering, based on Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees" (2018).

Two distinct sets with similarity above 50% share at least two shingles in their prefixes (their
rarest shingles). Light sets generate candidates by enumerating every two-shingle subset of their
prefix. Heavy sets have too many subsets, so they scan the inverted list of each prefix shingle for
sets that appear at least twice. The size boundary between light and heavy minimises the total cost.
Subsets and inverted lists both serve as a `bucket` of sets, and every candidate pair is verified
against the full sets.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tiermart.llm.jaccard.sets import BITMAP_WORDS, LEVEL_SHIFT
from tiermart.operators.components import connected_components
from tiermart.operators.joins import lookup, lookup_all
from tiermart.storage.scratch import pin, release_checkpoints

SUBSET_SIZE = 2
# Shuffling one row costs about as much as scanning this many inverted list entries.
ROW_COST = 64
# Buckets are scanned in tiles of about this many sets, each of which may go to a different task.
TILE_SETS = 512


def choose_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Return the heavy-set size threshold that minimises the total cost.

    `costs` holds (largest size, light cost, heavy cost) for each size class.
    """
    size_classes = sorted(costs)
    cost_deltas = accumulate(
        (light - heavy for _, light, heavy in size_classes), initial=0
    )
    return min(zip(cost_deltas, [0, *(size + 1 for size, _, _ in size_classes)]))[1]


def _overlap_bound() -> Column:
    """Return an upper bound on the overlap between an entry's set and its partner's.

    Each differing bitmap bit implies a shingle that is in only one set (Sandes et al., 2020).
    This prunes most false positives inside the join, before they are materialised as rows.
    """
    left = col("bitmap")
    right = col("partner.bitmap")
    hamming_distance = sum(
        bit_count(left[n].bitwiseXOR(right[n])) for n in range(BITMAP_WORDS)
    )
    return shiftright(col("n_shared") + col("partner.n_shared") - hamming_distance, 1)


def with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `group` column with the smallest `set_id` in each row's connected component."""
    joined = lookup(df, components.withColumnRenamed("node", "set_id"), ["set_id"])
    return joined.withColumn("group", coalesce("component", "set_id")).drop("component")


@dataclass(frozen=True)
class SizeAwareJoin:
    """Similarity self-join over the checkpointed output of `find_candidate_sets`.

    `boundary` overrides the cost-based size threshold between light and heavy sets.
    """

    sets: DataFrame
    percent: int
    boundary: int | None = None

    def all_links(self) -> DataFrame:
        """Return every matching pair as `one`, `other` and `similarity`."""
        entries = self._entries_in_company()
        links = self._links_across_groups(
            entries.withColumn("group", col("set_id")), entries
        )
        release_checkpoints(entries)
        return links

    def components(self) -> DataFrame:
        """Compute the similarity graph's connected components without enumerating all pairs.

        Each set is first compared with the leader (most typical set) of each of its buckets, which
        connects a cluster of near duplicates in linear time. Only pairs still in different
        components remain candidates.
        """
        entries = self._entries_in_company()
        leader_links = self._verified(entries.withColumnRenamed("leader", "partner"))
        components = connected_components(leader_links, "one", "other")
        cross_links = self._links_across_groups(
            with_group(entries, components), entries
        )
        if not cross_links.isEmpty():
            edges = components.toDF("one", "other").union(
                cross_links.select("one", "other")
            )
            components = connected_components(edges, "one", "other")
        release_checkpoints(entries, leader_links, cross_links)
        return components

    def _prefixes(self) -> DataFrame:
        min_overlap = ceil(col("size") * self.percent / 100)
        prefix_length = (F.size("shared") - min_overlap + SUBSET_SIZE).cast("int")
        prefix_cols = {
            "n_shared": F.size("shared"),
            "prefix": F.slice("shared", 1, prefix_length),
        }
        return self.sets.withColumns(prefix_cols).drop("shared")

    def cheapest_boundary(self) -> int:
        """Choose the boundary from light and heavy cost estimates, four size classes per doubling.

        An inverted list's cost is capped at one tile, since longer lists are mostly resolved by
        the leader comparison.
        """

        def add_scan_cost(acc: Column, rank: Column) -> Column:
            return acc + least(
                F.pow(2, shiftright(rank, LEVEL_SHIFT) / 2), lit(TILE_SETS)
            )

        prefix_length = F.size("prefix").cast("double")
        light_cost = ROW_COST * prefix_length * (prefix_length - 1) / 2
        heavy_cost = aggregate("prefix", ROW_COST * prefix_length, add_scan_cost)
        size_classes = self._prefixes().groupBy(
            floor(4 * log2("size")).alias("size_class")
        )
        costs = size_classes.agg(
            F.max("size"), F.sum(light_cost), F.sum(heavy_cost)
        ).drop("size_class")
        return choose_boundary(costs.collect())

    def _entries(self) -> DataFrame:
        """Return one row per set and bucket; `reach` bounds any overlap starting at that bucket."""
        boundary = self.cheapest_boundary() if self.boundary is None else self.boundary
        shingles = self._prefixes().select(
            "*", posexplode("prefix").alias("place", "rank")
        )
        entry_cols = [
            "set_id",
            "size",
            "typicality",
            (col("size") >= boundary).alias("heavy"),
            (col("n_shared") - col("place") + SUBSET_SIZE - 1).alias("reach"),
        ]
        subsets = (
            shingles.filter(col("size") < boundary)
            .withColumn("rarer", explode(F.slice("prefix", 1, col("place"))))
            .select(*entry_cols, xxhash64("rarer", "rank").alias("bucket"))
        )
        can_match_heavy = 100 * col("size") >= self.percent * boundary
        postings = shingles.filter(can_match_heavy).select(
            *entry_cols, col("rank").alias("bucket")
        )
        return subsets.withColumn("is_subset", lit(True)).unionByName(
            postings.withColumn("is_subset", lit(False))
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )

    def _entries_in_company(self) -> DataFrame:
        """Return the entries that could match another set in their bucket, with its `leader`."""
        entries = self._entries()
        size = col("size")
        max_overlap = col("reach")
        can_be_smaller_set = self._suffices(max_overlap, size, size)
        buckets = pin(
            entries.groupBy("bucket")
            .agg(
                count("*").alias("members"),
                F.min(when(can_be_smaller_set, size)).alias("least_size"),
                F.max(struct("typicality", "set_id", "size", "heavy", "reach")).alias(
                    "leader"
                ),
            )
            .filter((col("members") > 1) & col("least_size").isNotNull())
            .drop("members")
        )
        can_match = self._suffices(max_overlap, size, col("least_size"))
        candidates = lookup(entries, buckets, ["bucket"]).filter(can_match)
        candidates = pin(candidates.drop("least_size", "typicality"))
        release_checkpoints(buckets)
        return candidates

    def _links_across_groups(self, grouped: DataFrame, entries: DataFrame) -> DataFrame:
        """Find cross-group matches. Only sets outside a bucket's largest group probe the bucket."""
        mixed_buckets = pin(
            grouped.groupBy("bucket", "group")
            .count()
            .groupBy("bucket")
            .agg(
                count("*").alias("groups"),
                ceil(F.sum("count") / TILE_SETS).alias("tiles"),
                F.max(struct("count", "group"))["group"].alias("largest"),
            )
            .filter(col("groups") > 1)
        )
        mixed_entries = lookup(
            grouped.drop("leader"), mixed_buckets, ["bucket"], keys_from=entries
        )
        mixed_entries = mixed_entries.filter(col("tiles").isNotNull())
        sketches = self.sets.select(
            "set_id", "bitmap", F.size("shared").alias("n_shared")
        )
        members = pin(lookup(mixed_entries, sketches, ["set_id"], keys_from=entries))
        partner = struct(
            "set_id", "size", "heavy", "reach", "group", "bitmap", "n_shared"
        )
        is_probe = col("group") != col("largest")
        probes = members.filter(is_probe).select(
            "bucket",
            explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
            partner.alias("partner"),
        )
        bucket_pairs = (
            members.withColumn("tile", pmod("set_id", "tiles"))
            .join(probes, ["bucket", "tile"])
            .filter(~is_probe | (col("group") < col("partner.group")))
            .filter(self._suffices(_overlap_bound(), col("size"), col("partner.size")))
        )
        links = self._verified(bucket_pairs)
        release_checkpoints(mixed_buckets, members)
        return links

    def _verified(self, bucket_pairs: DataFrame) -> DataFrame:
        """Verify the pairs that share one subset or two inverted lists, and return the matches."""
        size, partner = col("size"), col("partner")
        max_overlap = least("reach", partner["reach"], size, partner["size"])
        candidates = pin(
            bucket_pairs.filter(col("set_id") != partner["set_id"])
            .filter(col("is_subset") | col("heavy") | partner["heavy"])
            .filter(self._suffices(max_overlap, size, partner["size"]))
            .groupBy(
                least("set_id", partner["set_id"]).alias("one"),
                greatest("set_id", partner["set_id"]).alias("other"),
            )
            .agg((bool_or("is_subset") | (count("*") >= SUBSET_SIZE)).alias("met"))
            .filter("met")
            .drop("met")
        )
        sets = self.sets.select("set_id", "size", "shared")
        lookups = (
            (sets.toDF(s, f"{s}_size", f"{s}_shared"), [s]) for s in ("one", "other")
        )
        overlap = F.size(array_intersect("one_shared", "other_shared"))
        one_size = col("one_size")
        other_size = col("other_size")
        similarity = overlap / (one_size + other_size - overlap)
        links = pin(
            lookup_all(candidates, *lookups)
            .filter(self._suffices(overlap, one_size, other_size))
            .select("one", "other", similarity.alias("similarity"))
        )
        release_checkpoints(candidates)
        return links
