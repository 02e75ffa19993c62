"""Incremental Bronze reads, so that only the first Silver load scans the full history.

A superseded row can never become the latest again. The previous load's Silver rows, its quarantined
rows and the Bronze rows added since therefore give the same result as a full read of Bronze.

Each load writes a checkpoint of the Bronze versions it read, keyed by the resulting Silver table
versions. If those tables have been modified since, the rules have changed, or a compaction has
merged processed and unprocessed runs, the next load falls back to a full read.
"""

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tiermart.plans.control import CATALOGUE, CRM, INVENTORY, ORDERS, Source
from tiermart.plans.run import Run
from tiermart.storage import files
from tiermart.storage.lake import Lake

_SILVER_TABLES = {
    ORDERS: "orders",
    INVENTORY: "inventory",
    CRM: "customers",
    CATALOGUE: "products",
}


def _as_events(orders: DataFrame) -> DataFrame:
    """Cast dates back to strings. An unparseable order date must not be treated as missing."""
    return orders.withColumns(
        {
            "order_date": coalesce(col("order_date").cast("string"), lit("")),
            "delivery_date": col("delivery_date").cast("string"),
        }
    )


class SilverInput:
    """Bronze input for one Silver load, fixed at the Bronze versions current at construction."""

    def __init__(self, lake: Lake, run: Run):
        self._lake = lake
        systems = (source.source_system for source in _SILVER_TABLES)
        self._note = {
            "load_date": run.load_date.isoformat(),
            "rules": asdict(run.rules),
            "bronze": {
                system: lake.bronze(system).current().version for system in systems
            },
        }
        self._last_note = self._usable_note()

    def records(self, source: Source) -> DataFrame:
        """Return the rows of a standard source needed for this load, with the Bronze columns."""
        system = source.source_system
        df = self.new_records(source)
        if df is None:
            return self._lake.bronze(system).read(self._note["bronze"][system])
        for previous_df in self._carried_over(source):
            df = df.union(previous_df.select(df.columns))
        return df

    def new_records(self, source: Source) -> DataFrame | None:
        """Return the records added since the previous load, or None if a full read is needed."""
        system = source.source_system
        bronze = self._lake.bronze(system)
        end_version = self._note["bronze"][system]
        return self._last_note and bronze.read_runs(
            self._last_note["bronze"][system], end_version
        )

    def note_loaded(self) -> None:
        """Write a checkpoint marking this input as loaded into the current Silver versions."""
        files.write_text_atomically(
            self._lake.spark, self._note_path(), json.dumps(self._note)
        )

    def _note_path(self) -> str:
        layers = (self._lake.silver, self._lake.quarantine)
        names = _SILVER_TABLES.values()
        tables = (layer(name) for layer in layers for name in names)
        versions = (
            str(table.current().version) if table.exists() else "x" for table in tables
        )
        return f"{self._lake.checkpoint('silver')}/{'-'.join(versions)}"

    def _usable_note(self) -> dict | None:
        spark, path = self._lake.spark, self._note_path()
        checkpoint = (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else None
        )
        return (
            checkpoint
            if checkpoint and checkpoint["rules"] == self._note["rules"]
            else None
        )

    def _carried_over(self, source: Source) -> list[DataFrame]:
        name = _SILVER_TABLES[source]
        load_date = date.fromisoformat(self._last_note["load_date"])
        if source in (CRM, CATALOGUE):
            return [self._lake.silver(name).read()]
        silver_df = self._lake.silver(name).read_load_date(load_date)
        quarantined_df = self._lake.quarantine(name).read_load_date(load_date)
        return [
            _as_events(silver_df) if source == ORDERS else silver_df,
            quarantined_df,
        ]
