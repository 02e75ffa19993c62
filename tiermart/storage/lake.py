"""Data lake layout: the folders and tables under one storage root."""

from datetime import date

from pyspark.sql import SparkSession

from tiermart.storage.files import encode_path_segment
from tiermart.storage.table import Table

# Partition columns of tables downstream of Bronze. Tables partitioned by load date hold a full
# snapshot per partition; never sum across load dates.
PARTITIONED_BY = {
    "silver/orders": "load_date",
    "silver/inventory": "load_date",
    "quarantine/orders": "load_date",
    "quarantine/inventory": "load_date",
    "gold/fact_sales": "load_date",
    "gold/fact_inventory": "load_date",
    "silver/order_events": "landed_on",
}


def landing_folder(source_system: str, day: date | None = None) -> str:
    """Return a source's path relative to the landing zone; `source/yyyy/MM/dd` for a given day."""
    folder = encode_path_segment(source_system)
    return f"{folder}/{day.isoformat().replace('-', '/')}" if day else folder


class Lake:
    """A catalog of the tables in each layer, caching one shared instance per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    def table(self, layer: str, name: str) -> Table:
        """Return the table `name` in the given layer."""
        table_path = f"{encode_path_segment(layer)}/{encode_path_segment(name)}"
        partition_by = (
            "source_system" if layer == "bronze" else PARTITIONED_BY.get(table_path)
        )
        table = Table(self.spark, f"{self.root}/{table_path}", partition_by)
        return self._tables.setdefault(table_path, table)

    def bronze(self, source_system: str) -> Table:
        """Return a source's append-only Bronze table of raw records with audit columns."""
        return self.table("bronze", source_system)

    def silver(self, name: str) -> Table:
        """Return a Silver table of validated, deduplicated and standardised records."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return a Gold dimension, fact or KPI table."""
        return self.table("gold", name)

    def serving(self, name: str) -> Table:
        """Return a table of Gold data conformed to the serving warehouse's types and constraints."""
        return self.table("serving", name)

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table of rejected records and their reject reasons."""
        return self.table("quarantine", name)

    def control(self) -> Table:
        """Return the control table: one row per source with its ingestion config and watermark."""
        return self.table("control", "sources")

    def audit_log(self) -> Table:
        """Return the audit log: one row per source and ingestion run."""
        return self.table("control", "audit_log")

    def landing(self, source_system: str, day: date | None = None) -> str:
        """Return the full path of a source's landing folder, optionally for a single day."""
        return f"{self.root}/landing/{landing_folder(source_system, day)}"

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of a streaming or batch job."""
        return f"{self.root}/checkpoints/{encode_path_segment(job)}"
