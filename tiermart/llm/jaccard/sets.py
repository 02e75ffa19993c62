"""Build the distinct shingle sets that are candidates for a Jaccard similarity join.

Every shingle in the corpus is counted. A shingle that occurs in only one set cannot be part of an
intersection, so each set is reduced to its size and its shared shingles, and is pruned if it shares
too few. This eliminates most of a corpus in one shuffle, with postings packed into arrays instead
of individual rows.
"""

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, pmod
from xxhash import xxh3_64_intdigest

from tiermart.llm.batches import iter_text_chunks, make_text_udf
from tiermart.llm.hashing import combine_hashes, hash_words, find_runs, lookup_sorted

# A shingle's rank packs its level, 2 * log2(frequency), above this many low bits of its hash.
# Ranks therefore both identify shingles and sort them from rare to common.
LEVEL_SHIFT = 57
_TOP_LEVEL = 63
# Size of a set's bitmap in 64-bit words. Each shared shingle flips one bit.
BITMAP_WORDS = 8

# Caps the lookup table sent to every task. Shingles over the limit are partitioned without salting.
MAX_HOT_SHINGLES = 500_000
_SAMPLES_PER_HOT_SHINGLE = 50
_MAX_SEEN_SETS = 500_000
_POSTINGS_CHUNK_BYTES = 4 << 20
# Few sets per partition remain after pruning, so coalesce partitions to avoid small files.
_PARTS_PER_FILE = 16
_POSTINGS_SCHEMA = "part int, set_ids array<long>, items array<long>"
_SETS_SCHEMA = (
    "set_id long, size long, typicality double, shared array<long>, bitmap array<long>"
)


class HotShingles(NamedTuple):
    """Sorted shingles that are too frequent to count in one task, with estimated frequencies."""

    shingles: np.ndarray
    estimates: np.ndarray

    def frequency(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated frequency of each shingle, or 0 if it is not hot."""
        return lookup_sorted(self.shingles, self.estimates, shingles)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. Text under `width` words is one shingle."""
    word_hashes = hash_words(text.lower().split())
    num_shingles = max(len(word_hashes) - width, 0) + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = combine_hashes(shingles, word_hashes[offset : offset + num_shingles])
    shingles = np.sort(shingles.view(np.int64))
    return shingles[find_runs(shingles)[0]]


def _set_id(shingles: np.ndarray) -> int | None:
    return xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def describe_set(width: int) -> Column:
    """Return the `set_id` and `size` of the shingle set of `text`. An empty set has a null id."""

    def describe(texts: list[bytes]) -> list[tuple]:
        sets = (shingle_set(text, width) for text in texts)
        return [(_set_id(shingles), len(shingles)) for shingles in sets]

    return make_text_udf(describe, "struct<set_id: long, size: long>")("text")


def find_hot_shingles(texts: DataFrame, width: int, hot_frequency: int) -> HotShingles:
    """Find very frequent shingles by sampling. Estimates only affect partitioning and ordering."""
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_SHINGLE / hot_frequency)
    shingles_udf = make_text_udf(
        lambda chunk: [shingle_set(t, width) for t in chunk], "array<long>"
    )
    hot_df = (
        texts.sample(fraction=sample_fraction, seed=0)
        .select(explode(shingles_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.ceil(count("*") / sample_fraction).alias("estimate"))
        .filter(col("estimate") >= hot_frequency)
        .orderBy(desc("estimate"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    return HotShingles(
        *(column.to_numpy() for column in hot_df.toArrow().sort_by("shingle"))
    )


def _partition_postings(
    keys: np.ndarray, num_partitions: int, set_ids: np.ndarray, items: np.ndarray
):
    """Group postings into one row per target partition, using `keys` as the partition keys."""
    partition_ids = (keys % num_partitions).astype(np.min_scalar_type(num_partitions))
    order = np.argsort(partition_ids, kind="stable")
    starts, _ = find_runs(partition_ids[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.record_batch(
        {
            "part": pa.array(partition_ids[order[starts]], pa.int32()),
            "set_ids": pa.ListArray.from_arrays(offsets, set_ids[order]),
            "items": pa.ListArray.from_arrays(offsets, items[order]),
        }
    )


def _concat_postings(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    set_ids = [np.empty(0, np.int64)]
    items = [np.empty(0, np.int64)]
    for batch in batches:
        set_ids.append(batch["set_ids"].flatten().to_numpy())
        items.append(batch["items"].flatten().to_numpy())
    return np.concatenate(set_ids), np.concatenate(items)


class _ShingleCounter(NamedTuple):
    """The three `mapInArrow` stages of shingle counting. Postings are shuffled between them."""

    width: int
    percent: int
    parts: int
    hot: HotShingles

    def post(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition postings by shingle, deduplicating sets per task and salting hot shingles."""
        seen_ids: set[int] = set()
        for chunk in (
            c
            for batch in batches
            for c in iter_text_chunks(batch["text"], _POSTINGS_CHUNK_BYTES)
        ):
            sets = {
                _set_id(s): s
                for text in chunk
                if len(s := shingle_set(text, self.width))
            }
            new_sets = {
                set_id: sets[set_id] for set_id in sets if set_id not in seen_ids
            }
            if not new_sets:
                continue
            if len(seen_ids) > _MAX_SEEN_SETS:
                seen_ids.clear()
            seen_ids.update(new_sets)
            shingles = np.concatenate(list(new_sets.values()))
            set_ids = np.repeat(
                np.fromiter(new_sets, np.int64), list(map(len, new_sets.values()))
            )
            keys = np.where(
                self.hot.frequency(shingles) > 0, shingles ^ set_ids, shingles
            )
            yield _partition_postings(keys, self.parts, set_ids, shingles)

    def rank(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a partition's shingles and emit the shared ones' ranks, partitioned by set id."""
        set_ids, shingles = _concat_postings(batches)
        order = np.argsort(shingles)
        shingles = shingles[order]
        is_shared = self.hot.frequency(shingles) > 0
        equals_next = shingles[:-1] == shingles[1:]
        is_shared[:-1] |= equals_next
        is_shared[1:] |= equals_next
        set_ids = set_ids[order[is_shared]]
        shingles = shingles[is_shared]

        order = np.lexsort((set_ids, shingles))
        distinct_indices = order[find_runs(shingles[order], set_ids[order])[0]]
        set_ids = set_ids[distinct_indices]
        shingles = shingles[distinct_indices]
        _, set_counts = find_runs(shingles)
        frequencies = np.maximum(
            np.repeat(set_counts, set_counts), self.hot.frequency(shingles)
        )
        levels = np.minimum(2 * np.log2(frequencies), _TOP_LEVEL).astype(np.int64)
        ranks = (levels << LEVEL_SHIFT) | (shingles & (2**LEVEL_SHIFT - 1))
        by_set = np.argsort(set_ids)
        by_set = by_set[levels[by_set] > 0]
        yield _partition_postings(
            set_ids[by_set], self.parts, set_ids[by_set], ranks[by_set]
        )

    def assemble(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rebuild each set from its size and ranks. The size always sorts before the ranks."""
        set_ids, items = _concat_postings(batches)
        if not len(items):
            return
        order = np.lexsort((items, set_ids))
        set_ids, items = set_ids[order], items[order]
        starts, lengths = find_runs(set_ids)
        sizes = items[starts]
        offsets = pa.array(np.append(0, np.cumsum(lengths - 1)), pa.int32())
        ranks = np.delete(items, starts)
        set_indices = np.repeat(np.arange(len(starts)), lengths - 1)
        bitmaps = np.zeros(len(starts) * BITMAP_WORDS, np.int64)
        word_indices = set_indices * BITMAP_WORDS + (ranks >> 6) % BITMAP_WORDS
        np.bitwise_xor.at(bitmaps, word_indices, 1 << (ranks & 63))
        sets = {
            "set_id": set_ids[starts],
            "size": sizes,
            "typicality": np.add.reduceat(items >> LEVEL_SHIFT, starts) / sizes,
            "shared": pa.ListArray.from_arrays(offsets, ranks),
            "bitmap": pa.ListArray.from_arrays(
                np.arange(len(offsets)) * BITMAP_WORDS, bitmaps
            ),
        }
        yield pa.record_batch(sets).filter(100 * (lengths - 1) >= self.percent * sizes)


def find_candidate_sets(
    texts: DataFrame,
    set_metadata: DataFrame,
    width: int,
    percent: int,
    postings_per_task: int,
    hot_frequency: int,
) -> DataFrame:
    """Return the distinct sets that share at least `percent` of their shingles with other sets.

    `set_metadata` holds the `set_id` and `size` of every text. The result adds `shared` (the ranks
    of the shared shingles, from rare to common), their `bitmap`, and `typicality` (the mean level
    of all shingles in the set).
    """
    num_postings = set_metadata.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(1, ceil(num_postings / postings_per_task))
    counter = _ShingleCounter(
        width, percent, num_partitions, find_hot_shingles(texts, width, hot_frequency)
    )
    sizes_df = (
        set_metadata.filter(col("set_id").isNotNull())
        .select("set_id", "size")
        .distinct()
        .coalesce(num_partitions)
        .select(
            pmod("set_id", lit(num_partitions)).cast("int").alias("part"),
            array("set_id").alias("set_ids"),
            array("size").alias("items"),
        )
    )
    return (
        texts.mapInArrow(counter.post, _POSTINGS_SCHEMA)
        .repartitionById(num_partitions, "part")
        .mapInArrow(counter.rank, _POSTINGS_SCHEMA)
        .unionByName(sizes_df)
        .repartitionById(num_partitions, "part")
        .mapInArrow(counter.assemble, _SETS_SCHEMA)
        .coalesce(ceil(num_partitions / _PARTS_PER_FILE))
    )
