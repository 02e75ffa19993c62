"""Read source datasets exported as Parquet to a single folder."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiermart.schemas import get_dataset_schema
from tiermart.storage.files import encode_path_segment

# Source interface for jobs: maps a dataset name from the control table to its DataFrame.
DatasetReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DatasetFolder:
    """A folder with one `<name>.parquet` file or folder per dataset; `only` is a name allowlist."""

    spark: SparkSession
    path: str
    only: Collection[str] | None = None

    def _location(self, name: str) -> str:
        if name != encode_path_segment(name) or (
            self.only is not None and name not in self.only
        ):
            raise LookupError(f"unknown dataset {name!r}")
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a known dataset with its declared schema."""
        return self.spark.read.schema(get_dataset_schema(name)).parquet(
            self._location(name)
        )

    def read_as_delivered(self, name: str) -> DataFrame:
        """Read any dataset with its inferred schema, so that ingestion can detect schema drift."""
        return self.spark.read.parquet(self._location(name))
