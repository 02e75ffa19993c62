"""Run settings, input datasets and scratch storage shared by the built-in queries."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tiermart.functions.dates import timestamp_literal
from tiermart.plans import cleansing
from tiermart.plans.run import Run
from tiermart.sources.datasets import DatasetFolder
from tiermart.storage.lake import Lake
from tiermart.storage.scratch import create_scratch_folder

LOAD_DATE = date(2024, 1, 1)
RUN = Run.on(LOAD_DATE, "run-1")

# Initial load dates for queries that run two loads.
MID_YEAR = date(2023, 7, 1)
LAST_MONTH = date(2023, 12, 1)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch storage accessible to all executors."""
    return Lake(spark, create_scratch_folder(spark, "lake").path)


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder's datasets, raw or cleansed, optionally filtered by landing time."""

    spark: SparkSession
    folder: str
    landed: Column | None = None

    def before(self, cutoff_date: date) -> Self:
        """Return a copy that reads only rows landed before `cutoff_date`."""
        return replace(self, landed=col("landed_at") < timestamp_literal(cutoff_date))

    def since(self, cutoff_date: date) -> Self:
        """Return a copy that reads only rows landed on or after `cutoff_date`."""
        return replace(self, landed=col("landed_at") >= timestamp_literal(cutoff_date))

    def two_loads(self, first_load_date: date) -> list[tuple[date, Self]]:
        """Return (date, inputs) pairs for a load as of `first_load_date` and a load of all rows."""
        return [(first_load_date, self.before(first_load_date)), (LOAD_DATE, self)]

    def raw(self, name: str) -> DataFrame:
        """Read a raw dataset, applying the landing time filter if set."""
        df = DatasetFolder(self.spark, self.folder).read(name)
        return df if self.landed is None else df.filter(self.landed)

    def orders(self) -> DataFrame:
        """Return one standardised row per order."""
        return cleansing.get_current_orders(self.raw("order_events"))

    def stock(self) -> DataFrame:
        """Return one stock record per product, warehouse and day."""
        return cleansing.current_stock(self.raw("inventory_snapshots"))

    def customers(self) -> DataFrame:
        """Return the current record for each customer."""
        return cleansing.get_current_customers(self.raw("crm_customers"))

    def products(self) -> DataFrame:
        """Return the current record for each product."""
        return cleansing.get_current_products(self.raw("product_catalogue"))

    def warehouses(self) -> DataFrame:
        """Return the current record for each warehouse."""
        return cleansing.get_current_warehouses(self.raw("warehouse_sites"))
