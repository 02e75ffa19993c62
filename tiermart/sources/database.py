"""Parallel JDBC reads and writes of SQL database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_OPTIONS = {
    "fetchsize": 10_000,
    "batchsize": 10_000,
    "preferTimestampNTZ": True,
}


@dataclass(frozen=True)
class Database:
    """A JDBC database accessed through at most `connections` concurrent connections.

    `options` are passed to Spark's JDBC source and may contain credentials, so they are excluded
    from the repr.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @property
    def takes_null_varchars(self) -> bool:
        """False for Derby, where Spark binds null strings as CLOBs, which VARCHAR rejects."""
        return not self.url.startswith("jdbc:derby")

    def _settings(self, **options) -> dict:
        return {"url": self.url, **_DEFAULT_OPTIONS, **self.options, **options}

    def _load(self, **options) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._settings(**options))

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the indexed integer column `split_by`.

        Filters on the result, such as a watermark, are pushed down to the database.
        """
        if split_by is None:
            return self._load(dbtable=table)
        bounds_sql = (
            f"SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._load(query=bounds_sql).first()
        return self._load(
            dbtable=table,
            partitionColumn=split_by,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )

    def replace(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Overwrite a table with `df`. An existing table is truncated and keeps its definition.

        A new table is created with the given `column_types`, such as `name VARCHAR(50)`.

        Each task commits independently, so a task retried after its commit inserts duplicates.
        The row count is therefore verified; retry the call if it fails.
        """
        options = self._settings(
            dbtable=table, truncate=True, numPartitions=self.connections
        )
        if column_types:
            options["createTableColumnTypes"] = column_types
        df.write.save(format="jdbc", mode="overwrite", **options)
        (actual_count,) = self._load(
            query=f"SELECT COUNT(*) AS stored FROM {table}"
        ).first()
        if actual_count != (expected_count := df.count()):
            raise OSError(
                f"{table} has {actual_count} rows after {expected_count} were written"
            )
