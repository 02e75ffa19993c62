"""Deduplication and top-N selection by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc_nulls_last,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tiermart.storage.scratch import pin
from tiermart.storage.sizing import is_small

# Maximum number of 64-bit words in the Bloom filter of new keys. Bounds the broadcast size.
_FILTER_WORDS = 1 << 20


def window_by_key(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys`, with a leading hash for faster sorting.

    Spark sorts on an eight-byte prefix and compares whole rows only on ties. IDs such as
    'SO000001234' nearly always tie on that prefix, so the key's hash goes first.
    """
    return Window.partitionBy(F.hash(*keys), *keys)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
    *,
    for_join: bool = False,
) -> DataFrame:
    """Return the top `count` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit in each map task before the shuffle (a partial WindowGroupLimit), so
    even a hot key shuffles at most `count` rows per input partition. `for_join` sorts on the
    unhashed keys, which is slower but lets a downstream join on them reuse the shuffle and sort.
    """
    key_window = Window.partitionBy(*keys) if for_join else window_by_key(keys)
    row_number = F.row_number().over(key_window.orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    *,
    for_join: bool = False,
) -> DataFrame:
    """Return the latest row per key by the `recency` columns, treating nulls as oldest.

    `recency` should end with a tiebreaker column to make the result deterministic.
    """
    newest_first = [desc_nulls_last(column) for column in recency]
    return top_n_per_key(
        rows, keys, newest_first, 1, "_recency", for_join=for_join
    ).drop("_recency")


def deduplicate_incremental(
    rows: DataFrame, new: DataFrame | None, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_by_key`, assuming only keys in `new` (if given) have duplicates.

    Only rows that match a Bloom filter of those keys are shuffled; the rest are already unique.
    A saturated filter increases the shuffle size but does not affect the result.
    """
    if new is None or is_small(rows):
        return latest_by_key(rows, keys, recency)
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_df = pin(
        new.groupBy(word_index.alias("_word")).agg(bit_or(key_mask).alias("_bits"))
    )
    probed_df = rows.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    is_candidate = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    candidates_df, unique_df = (
        probed_df.filter(condition).drop("_word", "_bits")
        for condition in (is_candidate, ~is_candidate)
    )
    return latest_by_key(candidates_df, keys, recency).union(unique_df)
