"""Data skew handling: hot key detection, salting and balanced range partitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tiermart.functions.arrays import literal_array
from tiermart.schemas import quoted
from tiermart.session import create_literal_df
from tiermart.storage.sizing import is_small

# Approximate minimum rows per salt bucket, unless overridden in the session config.
ROWS_PER_SALT_BUCKET = 10_000
ROWS_PER_SALT_BUCKET_SETTING = "spark.tiermart.rowsPerPiece"
# Sampling about this many rows per bucket estimates its size to within 10%.
_SAMPLES_PER_SALT_BUCKET = 100
# Bounds the broadcast size. Any key outside the top 1,000 accounts for under 0.1% of the rows
# and is left unsalted.
MAX_HOT_KEYS = 1_000

SALT = "_piece"
_SALT_BUCKETS = "_pieces"
_KEY_SET = "_key_set"


@dataclass(frozen=True)
class HotKeys:
    """Up to `MAX_HOT_KEYS` values of the `keys` columns, each with its salt bucket count."""

    keys: Sequence[str]
    pieces: DataFrame

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        aliases = {key: f"_hot_{key}" for key in self.keys}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        hot_keys_df = broadcast(self.pieces.withColumnsRenamed(aliases))
        return df.join(hot_keys_df, join_condition, "left").drop(*aliases.values())

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one `SALT` bucket of its key; keys that aren't hot use bucket 0.

        The salt is derived from the input partition ID. This distributes even identical rows and
        is deterministic across task retries.
        """
        salt = coalesce(pmod(spark_partition_id(), col(_SALT_BUCKETS)), lit(0))
        return self._with_pieces(df).withColumn(SALT, salt).drop(_SALT_BUCKETS)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every `SALT` bucket of its key."""
        salts = sequence(lit(0), coalesce(col(_SALT_BUCKETS), lit(1)) - 1)
        return (
            self._with_pieces(df).withColumn(SALT, explode(salts)).drop(_SALT_BUCKETS)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with hot keys and all remaining rows."""
        joined_df = self._with_pieces(df)
        is_hot = col(_SALT_BUCKETS).isNotNull()
        return joined_df.filter(is_hot).drop(_SALT_BUCKETS), joined_df.filter(
            ~is_hot
        ).drop(_SALT_BUCKETS)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys frequent enough to salt, including null keys, or None if there are none."""
    return find_all_hot_keys(df, [keys])[0]


def find_all_hot_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys | None]:
    """Detect hot keys for every key set in a single scan of the key columns.

    Frequencies are estimated from a sample. They affect only partitioning, never query results.
    """
    if not key_sets or is_small(df):
        return [None] * len(key_sets)
    spark = df.sparkSession
    rows_per_bucket = int(
        spark.conf.get(ROWS_PER_SALT_BUCKET_SETTING, None) or ROWS_PER_SALT_BUCKET
    )
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, rows_per_bucket)
    # Buckets are hash-partitioned, so allow several per partition to even out collisions.
    max_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = least(ceil(col("count") / samples_per_bucket), lit(max_buckets))
    key_cols = list(dict.fromkeys(key for keys in key_sets for key in keys))
    masked = (
        [when(lit(c in keys), col(c)).alias(c) for c in key_cols] for keys in key_sets
    )
    key_structs = (
        struct(lit(i).alias(_KEY_SET), *values) for i, values in enumerate(masked)
    )
    hot_keys_df = (
        df.select(*key_cols)
        .sample(fraction=samples_per_bucket / rows_per_bucket, seed=0)
        .select(inline(array(*key_structs)))
        .groupBy(_KEY_SET, *key_cols)
        .count()
        .filter(col("count") > samples_per_bucket)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .withColumn(_SALT_BUCKETS, num_buckets.cast("int"))
    )
    hot_key_rows = hot_keys_df.collect()

    def build_hot_keys(index: int, keys: Sequence[str]) -> HotKeys | None:
        schema = hot_keys_df.select(*keys, _SALT_BUCKETS).schema
        records = [
            [row[name] for name in schema.names]
            for row in hot_key_rows
            if row[_KEY_SET] == index
        ]
        return (
            HotKeys(keys, create_literal_df(spark, records, schema))
            if records
            else None
        )

    return [build_hot_keys(index, keys) for index, keys in enumerate(key_sets)]


def repartition_by_balanced_range(
    df: DataFrame,
    column: str,
    num_partitions: int,
    value_counts: Mapping[Any, int] | None = None,
) -> DataFrame:
    """Range-partition `df` by `column` into `num_partitions` evenly sized partitions.

    A value with too many rows for one partition is split by input partition ID and row hash, both
    of which are stable across task retries.

    Spark needs an extra scan to find the range boundaries. For low-cardinality columns such as
    dates, pass `value_counts` to avoid it. Null or unlisted values may then go to any partition.
    """
    tiebreakers = {
        "_origin": spark_partition_id(),
        "_hash": F.hash(*map(quoted, df.columns)),
    }
    values = sorted(value for value in value_counts or () if value is not None)
    if not values:
        return (
            df.withColumns(tiebreakers)
            .repartitionByRange(num_partitions, column, *tiebreakers)
            .drop(*tiebreakers)
        )
    sizes = [value_counts[value] for value in values]
    *offsets, total_rows = accumulate(sizes, initial=0)
    value_index = array_position(
        literal_array(values, dict(df.dtypes)[column]), col(column)
    )
    # Array positions are 1-based. Null and unlisted values get index 0, which spans all rows.
    offset = get(literal_array([0, *offsets], "bigint"), "_nth")
    size = get(literal_array([total_rows, *sizes], "bigint"), "_nth")
    position = offset + pmod(xxhash64(*tiebreakers.values()), size)
    return (
        df.withColumn("_nth", coalesce(value_index, lit(0)).cast("int"))
        .select(
            *map(quoted, df.columns),
            (position * num_partitions / total_rows).cast("int").alias("_part"),
        )
        .repartitionById(num_partitions, "_part")
        .drop("_part")
    )
