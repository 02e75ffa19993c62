"""Benchmark contamination detection with spaced seeds, using only DataFrame functions.

Based on Ma, Tromp and Li, "PatternHunter" (2002), and Burkhardt and Kärkkäinen, "Better Filtering
with Gapped q-Grams" (2003). A seed hashes the words at a mask's 1 positions and skips those at its
0 positions, so it tolerates substitutions there. Corpus seeds are joined to benchmark seeds, and
each hit is verified by comparing the surrounding words.

The corpus isn't shuffled. Its seeds are prefiltered with a fixed-size Bloom filter, and only the
few that pass enter the join with their context words.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count_distinct,
    exists,
    explode,
    get,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tiermart.llm.corpus import row_key, text_or_empty
from tiermart.operators.joins import lookup
from tiermart.operators.skew import SALT, find_hot_keys
from tiermart.storage.scratch import pin, release_checkpoints
from tiermart.storage.sizing import compact_partitions

WORD = r"[\p{L}\p{M}\p{N}]+"
# The Bloom filter has at most 2**21 blocks of 64 bits, regardless of benchmark size.
BLOOM_BLOCK_INDEX_BITS = 21


def _bloom_block_index(seed: Column) -> Column:
    return shiftrightunsigned(seed, 64 - BLOOM_BLOCK_INDEX_BITS)


def _bloom_bit_mask(seed: Column) -> Column:
    positions = (shiftright(seed, shift).bitwiseAND(63).cast("int") for shift in (0, 6))
    first, second = (
        call_function("shiftleft", lit(1).cast("long"), p) for p in positions
    )
    return first.bitwiseOR(second)


@dataclass(frozen=True)
class Decontaminator:
    """Finds approximate matches of `window` aligned words between documents and benchmark items.

    Words are lowercased runs of letters and digits. At most `substitutions` words in a window may
    differ or extend past the item's end. The masks are validated to detect every such overlap.
    Shorter items match if they occur in full, except those shorter than every mask, which are too
    short to distinguish contamination from coincidence.

    Null and empty texts never match, and long texts are not truncated. Items with identical words
    are deduplicated to their smallest id. Rows are keyed by id and text, so null ids are handled
    normally and duplicate rows get the same result. An empty benchmark flags nothing.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, `first_word` and exclusive `end_word` per matched passage."""
        return self._passages(docs, benchmark).drop("row_key")

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Summarise contamination for each input row.

        Returns `doc_id`, `contaminated`, `n_items`, and the longest passage's length and item.
        """
        longest_first = struct(
            (col("first_word") - col("end_word")).alias("minus"), "item_id"
        )
        matches = self._passages(docs, benchmark).groupBy("row_key")
        matches = matches.agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min(longest_first).alias("longest"),
        )
        doc_keys = pin(
            compact_partitions(docs.select("doc_id", row_key().alias("row_key")))
        )
        return lookup(doc_keys, pin(matches), ["row_key"]).select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce(-col("longest.minus"), lit(0)).cast("long").alias("overlap_words"),
            col("longest.item_id").alias("item_id"),
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows with no benchmark overlap, preserving all columns."""
        matches = self._passages(docs, benchmark).select(
            "row_key", lit(True).alias("leaked")
        )
        keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
        flagged = lookup(keyed_docs, pin(matches.distinct()), ["row_key"])
        return flagged.filter(isnull("leaked")).select("row.*")

    @property
    def _lead(self) -> int:
        """Maximum number of words by which a window can start before its seed."""
        return self.window - min(map(len, self.masks))

    def _words(self) -> Column:
        """Return word hashes, left-padded with nulls so the first seed has a full context."""
        words = regexp_extract_all(lower(text_or_empty()), lit(WORD), 0)
        padding = array_repeat(lit(None).cast("int"), self._lead)
        return concat(padding, transform(words, lambda word: F.hash(word)))

    def _seeds(self, df: DataFrame) -> DataFrame:
        """Generate one seed row per `mask` and position (`place`) in `words`."""
        last_position = size("words") - self.window
        start = col("place") + self._lead
        mask_offsets = (
            [i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        )
        seeds = (
            xxhash64(
                lit(mask_index), *(get("words", start + offset) for offset in offsets)
            )
            for mask_index, offsets in enumerate(mask_offsets)
        )
        exploded = df.withColumn(
            "place", explode(when(last_position >= 0, sequence(lit(0), last_position)))
        )
        return exploded.select("*", posexplode(array(*seeds)).alias("mask", "seed"))

    def _surroundings(self) -> Column:
        return F.slice("words", col("place") + 1, self._lead + self.window)

    def _item_seeds(self, benchmark: DataFrame) -> DataFrame:
        items = benchmark.select("item_id", self._words().alias("words"))
        items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
        length = size("words") - self._lead
        span = get(lit([len(mask) for mask in self.masks]), "mask")
        return (
            self._seeds(items)
            .filter(col("place") + span <= length)
            .select(
                "seed",
                "item_id",
                span.alias("span"),
                col("place").alias("item_place"),
                self._surroundings().alias("item_words"),
                least(length, lit(self.window - self.substitutions)).alias("needed"),
            )
        )

    def _sieved_seeds(self, docs: DataFrame, item_seeds: DataFrame) -> DataFrame:
        seed = col("seed")
        bloom_filter = item_seeds.groupBy(_bloom_block_index(seed).alias("cell"))
        bloom_filter = bloom_filter.agg(bit_or(_bloom_bit_mask(seed)).alias("bits"))
        might_contain = col("bits").bitwiseAND(
            _bloom_bit_mask(seed)
        ) == _bloom_bit_mask(seed)
        tokenized = docs.select(
            "doc_id", row_key().alias("row_key"), self._words().alias("words")
        )
        return (
            self._seeds(tokenized)
            .join(
                broadcast(bloom_filter),
                (_bloom_block_index(seed) == col("cell")) & might_contain,
            )
            .select(
                "doc_id",
                "row_key",
                "seed",
                "place",
                self._surroundings().alias("doc_words"),
            )
        )

    def _passages(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        item_seeds = pin(self._item_seeds(benchmark))
        doc_seeds = pin(compact_partitions(self._sieved_seeds(docs, item_seeds)))
        if hot_keys := find_hot_keys(doc_seeds, ["seed"]):
            hits = hot_keys.scatter(doc_seeds).join(
                hot_keys.replicate(item_seeds), ["seed", SALT]
            )
        else:
            hits = doc_seeds.join(item_seeds, "seed")

        def window_matches(start: Column) -> Column:
            doc_window, item_window = (
                F.slice(f"{side}_words", start, self.window) for side in ("doc", "item")
            )
            matches = F.filter(
                zip_with(doc_window, item_window, lambda a, b: a == b),
                lambda is_equal: is_equal,
            )
            return size(matches) >= col("needed")

        alignment = (col("place") - col("item_place")).alias("alignment")
        passages = pin(
            hits.filter(exists(sequence(lit(1), lit(self._lead + 1)), window_matches))
            .groupBy("doc_id", "row_key", "item_id", alignment)
            .agg(
                F.min("place").alias("first_word"),
                F.max(col("place") + col("span")).alias("end_word"),
            )
            .drop("alignment")
        )
        release_checkpoints(item_seeds, doc_seeds)
        return passages
