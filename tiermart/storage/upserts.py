"""Upserts that rewrite only the buckets containing a batch's keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tiermart.storage.pointers import Batch
from tiermart.storage.scratch import pin, release_checkpoints
from tiermart.storage.table import BUCKET, Table

# Target bucket size, bounded because a single task sorts each bucket.
_ROWS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class UpsertTable:
    """A bucketed table that has exactly one row per key after every batch, regardless of size.

    `combine(df, keys)` reduces any mix of existing and new rows to one per key, for instance by
    keeping the latest or by summing. Rows are hash-bucketed by their keys, or by `together`,
    expressions derived from the keys such as their date. A table starts with one bucket per shuffle
    partition. A batch that would exceed the target bucket size rehashes all rows into at least
    twice as many buckets, which keeps full rewrites rare.
    """

    table: Table
    keys: Sequence[str]
    combine: Callable[[DataFrame, Sequence[str]], DataFrame]
    together: Sequence[Column | str] = ()

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.table.read()

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `df` hash to."""
        return self.table.read_buckets(self._rows_by_bucket(df))

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert a batch of changes exactly once."""
        if self.table.missing(batch):
            combined_df = pin(self.combine(df, self.keys))
            self.merge(combined_df, batch)
            release_checkpoints(combined_df)

    def merge(self, df: DataFrame, batch: Batch) -> None:
        """Upsert changes that already have one row per key and are cheap to read twice."""
        if not self.table.missing(batch):
            return
        incoming_counts = self._rows_by_bucket(df)
        num_buckets = self._buckets()
        affected_buckets = set(incoming_counts)
        exists = self.table.exists()
        total_rows = sum(incoming_counts.values()) + (
            self.table.current().rows if exists else 0
        )
        if (min_buckets := ceil(total_rows / _ROWS_PER_BUCKET)) > num_buckets:
            affected_buckets = set(range(num_buckets))
            num_buckets = max(min_buckets, 2 * num_buckets)
        if exists:
            existing_df = self.table.read_buckets(affected_buckets)
            df = existing_df.unionByName(df, allowMissingColumns=True)
        bucketed_df = df.withColumn(BUCKET, self._bucket(num_buckets)).repartitionById(
            num_buckets, BUCKET
        )
        merged_df = self.combine(bucketed_df, [BUCKET, *self.keys])
        self.table.replace_buckets(merged_df, affected_buckets, num_buckets, batch)

    def _buckets(self) -> int:
        if self.table.exists():
            return self.table.current().buckets
        return int(self.table.spark.conf.get("spark.sql.shuffle.partitions"))

    def _bucket(self, num_buckets: int) -> Column:
        key_hash = xxhash64(*(self.together or self.keys))
        return pmod(key_hash, lit(num_buckets)).cast("int")

    def _rows_by_bucket(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(self._buckets())).count().collect())
