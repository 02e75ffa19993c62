"""Backfill Bronze from a source's full history of dated landing folders.

Each day is recorded as a separate run, but all days are loaded by the same few Spark jobs. Only
the list of runs, one per calendar day, is collected to the driver.
"""

import re
from collections.abc import Mapping
from contextlib import suppress
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, regexp_extract
from pyspark.sql.types import StructType

from tiermart.functions.dates import day_of
from tiermart.operators.skew import repartition_by_balanced_range
from tiermart.plans.bronze import AuditEntry, with_audit_columns, write_audit_log
from tiermart.plans.maintenance import clustered_file_count
from tiermart.session import create_literal_df
from tiermart.sources.landing import staged_groups
from tiermart.storage import files
from tiermart.storage.lake import Lake, landing_folder
from tiermart.storage.pointers import Batch

# Matches only files directly under a date folder. Nightly runs write to subfolders.
_DAY_FOLDER = r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+\Z"


class DayTotals(NamedTuple):
    """The maximum `landed_at`, row count and `landed_at` checksum for one day."""

    latest: datetime
    rows: int
    checksum: int


def _checksum() -> Column:
    """Build a checksum that detects added or removed rows and changed `landed_at` values.

    The checksum is additive across days.
    """
    return F.sum(pmod(F.hash("landed_at"), 2**20) + 1).alias("checksum")


def _collect_daily_totals(
    records: DataFrame, day: Column
) -> dict[date | str, DayTotals]:
    daily_df = records.groupBy(day).agg(F.max("landed_at"), count("*"), _checksum())
    return {day_key: DayTotals(*totals) for day_key, *totals in daily_df.collect()}


def by_landed_date(
    records: DataFrame, name: str, counts: Mapping[date, int] | None = None
) -> DataFrame:
    """Add the date of `landed_at` as column `name` and range-partition by it.

    Each date spans as few partitions as its size allows. Passing the per-date row `counts` avoids
    two scans.
    """
    dated_df = records.withColumn(name, day_of("landed_at"))
    row_count = records.count() if counts is None else sum(counts.values())
    return repartition_by_balanced_range(
        dated_df, name, clustered_file_count(row_count), counts
    )


def land_history(
    lake: Lake, source_system: str, records: DataFrame
) -> dict[str, DayTotals]:
    """Write records to their dated landing folders, skipping folders that already exist.

    Returns the totals for the new folders, keyed by `yyyy/MM/dd`, or an empty dict if the source
    changed between the count and the write.
    """
    totals = _collect_daily_totals(records, day_of("landed_at"))
    metrics = Observation()
    new_days = []
    counts = {day: total.rows for day, total in totals.items()}
    partitioned_df = by_landed_date(records, "_day", counts).observe(
        metrics, _checksum()
    )
    with staged_groups(partitioned_df, "_day", f"{lake.root}/staging") as staging_paths:
        for day, staging_path in staging_paths.items():
            folder = lake.landing(source_system, date.fromisoformat(day))
            with suppress(FileExistsError):
                files.publish(lake.spark, staging_path, folder)
                new_days.append(day)
    if new_days and metrics.get["checksum"] != sum(
        total.checksum for total in totals.values()
    ):
        return {}
    return {day.replace("-", "/"): totals[date.fromisoformat(day)] for day in new_days}


def backfill_bronze(
    lake: Lake,
    source_system: str,
    schema: StructType | str,
    known_totals: Mapping[str, DayTotals] | None = None,
) -> None:
    """Backfill Bronze and the audit log with any landed days they are missing.

    Pass the result of `land_history` as `known_totals` to avoid recomputing those days' totals.
    """
    spark = lake.spark
    bronze = lake.bronze(source_system)
    root = lake.landing(source_system)
    if not files.exists(spark, root):
        return
    raw_df = (
        spark.read.schema(schema)
        .parquet(root, recursiveFileLookup=True)
        .withColumn("_day", regexp_extract("_metadata.file_path", _DAY_FOLDER, 1))
        .filter(col("_day") != "")
    )
    folders = {
        match[1]
        for path in raw_df.inputFiles()
        if (match := re.search(_DAY_FOLDER, path))
    }
    totals = dict(known_totals or {})
    if uncounted := folders - totals.keys():
        totals |= _collect_daily_totals(
            raw_df.filter(col("_day").isin(uncounted)), col("_day")
        )
    runs = {
        day: AuditEntry(
            source_system,
            f"run-{day.replace('/', '')}",
            f"{landing_folder(source_system)}/{day}",
            total.latest,
            total.rows,
        )
        for day, total in totals.items()
    }

    missing_batches = bronze.missing(*(Batch(run.run_id) for run in runs.values()))
    if missing_batches:
        run_rows = [
            (day, run.run_id, run.ingestion_timestamp)
            for day, run in runs.items()
            if Batch(run.run_id) in missing_batches
        ]
        runs_df = create_literal_df(
            spark, run_rows, "_day string, _run_id string, _time timestamp_ntz"
        )
        joined_df = raw_df.join(broadcast(runs_df), "_day")
        bronze_df = with_audit_columns(
            joined_df, source_system, col("_run_id"), col("_time")
        )
        bronze.append(bronze_df.drop(*runs_df.columns), *missing_batches)
    write_audit_log(lake, list(runs.values()))
