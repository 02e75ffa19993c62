"""Table maintenance: compaction, clustering and operation history."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tiermart.operators.clustering import z_order
from tiermart.storage.table import Table

# About 128 MB of fact rows.
ROWS_PER_FILE = 4_000_000
# With fewer files, data skipping is ineffective for a filter on one of two clustering columns.
MIN_CLUSTERED_FILES = 32


def clustered_file_count(row_count: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Return the target number of files for a clustered table with `row_count` rows."""
    return max(ceil(row_count / rows_per_file), MIN_CLUSTERED_FILES)


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact small files into files of up to `rows_per_file` rows, without a shuffle."""

    def coalesce_partitions(df: DataFrame, row_count: int) -> DataFrame:
        return df.coalesce(max(1, ceil(row_count / rows_per_file)))

    table.rearrange(f"compact({rows_per_file})", coalesce_partitions, rows_per_file)


def recluster(
    table: Table, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Z-order the table so that a filter on any one of `columns` can skip most files."""

    def cluster(df: DataFrame, row_count: int) -> DataFrame:
        return z_order(
            df, columns, row_count, clustered_file_count(row_count, rows_per_file)
        )

    table.rearrange(f"z_order({', '.join(columns)}; {rows_per_file})", cluster)


def with_file_name(df: DataFrame) -> DataFrame:
    """Add each row's data file name. `df` must come directly from a table scan."""
    return df.withColumn("file_name", col("_metadata.file_name"))


def get_recent_operations(table: Table, limit: int) -> DataFrame:
    """Return the table's last `limit` operations, newest first."""
    is_recent = col("version") > table.current().version - limit
    return table.operations().filter(is_recent).orderBy(desc("version"))
