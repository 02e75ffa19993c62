"""Connection settings that map the control table's datasets to their physical locations.

Settings are stored in a TOML file with one section per dataset. In string values, `${LOAD_DATE}`
expands to the run's load date and `${NAME}` to an environment variable, which keeps secrets out of
the file.

    [order_events]
    type = "api_pages"
    path = "s3a://inbox/order-pages/${LOAD_DATE}"

    [crm_customers]
    type = "database"
    url = "jdbc:postgresql://crm.example/sales"
    table = "customers"
    split_by = "record_id"
    options = { user = "loader", password = "${CRM_PASSWORD}" }

The other types, "flat_files" and "parquet", take a `path`.
"""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any, Self

from pyspark.sql import DataFrame

from tiermart.functions.dates import timestamp_literal
from tiermart.plans import intake
from tiermart.plans.run import Run
from tiermart.sources.api_pages import read_saved_pages
from tiermart.sources.database import Database
from tiermart.sources.flat_files import read_drop_folder
from tiermart.storage.lake import Lake


def _substitute_variables(setting: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(setting, Mapping):
        return {
            name: _substitute_variables(value, variables)
            for name, value in setting.items()
        }
    return (
        Template(setting).substitute(variables) if isinstance(setting, str) else setting
    )


@dataclass(frozen=True)
class Connections:
    """Connection settings for one run. Pass `open` to jobs as their `DatasetReader`."""

    lake: Lake
    run: Run
    sections: Mapping[str, Mapping[str, Any]]

    @classmethod
    def from_file(cls, lake: Lake, run: Run, path: str) -> Self:
        """Load connection settings from a TOML file on the machine that submits the job."""
        return cls(lake, run, tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def _section(self, name: str) -> dict[str, Any]:
        if name not in self.sections:
            raise LookupError(f"there is no connection for {name!r}")
        variables = {**os.environ, "LOAD_DATE": self.run.load_date.isoformat()}
        try:
            return _substitute_variables(self.sections[name], variables)
        except KeyError as error:
            raise LookupError(
                f"the connection for {name!r} needs the variable {error}"
            ) from None

    def database(self, name: str) -> Database:
        """Create a `Database` from the named section's `url` and `options`."""
        section = self._section(name)
        return Database(self.lake.spark, section["url"], section.get("options", {}))

    def open(self, dataset: str) -> DataFrame:
        """Read a typed dataset, using the run's start time if it has no `landed_at` column."""
        df = self._read(dataset)
        if "landed_at" in df.columns:
            return df
        return df.withColumn("landed_at", timestamp_literal(self.run.started_at))

    def _read(self, dataset: str) -> DataFrame:
        spark = self.lake.spark
        section = self._section(dataset)
        match section:
            case {"type": "parquet", "path": path}:
                return spark.read.parquet(path)
            case {"type": "api_pages", "path": path}:
                return intake.ingest_as_order_events(
                    self.lake, read_saved_pages(spark, path), self.run
                )
            case {"type": "flat_files", "path": path}:
                return intake.ingest_as_stock_records(
                    self.lake, read_drop_folder(spark, path), self.run
                )
            case {"type": "database", "table": table}:
                return self.database(dataset).read(table, section.get("split_by"))
        raise ValueError(
            f"the connection for {dataset!r} lacks a known type or its path or table"
        )
