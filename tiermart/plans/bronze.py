"""Ingest the sources in the control table into their Bronze tables.

Ingestion has four steps: land a raw copy, append it to Bronze, log the run and advance the
watermark. Each step is idempotent: it persists a marker and is skipped if that marker exists. An
interrupted run can therefore be restarted without losing or duplicating rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import chain
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit

from tiermart.functions.dates import timestamp_literal
from tiermart.plans.control import Source, get_active_sources, record_successes
from tiermart.plans.run import Run
from tiermart.session import create_literal_df, run_concurrently
from tiermart.sources.datasets import DatasetReader
from tiermart.sources.landing import LandingResult, land
from tiermart.sources.watermarks import filter_changed_since
from tiermart.storage.files import encode_path_segment
from tiermart.storage.lake import Lake, landing_folder
from tiermart.storage.pointers import Batch
from tiermart.storage.table import Table

logger = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"
AUDIT_COLUMNS = ("ingestion_timestamp", "source_system", "run_id")
AUDIT_LOG_SCHEMA = (
    "source_system string, run_id string, landing_folder string, "
    "ingestion_timestamp timestamp_ntz, records_written bigint, status string, "
    "control_id bigint, new_watermark timestamp_ntz, error string"
)


class IngestionFailed(RuntimeError):
    """Raised when one or more sources fail to load."""


class AuditEntry(NamedTuple):
    """An audit log row recording the outcome of one run for one source."""

    source_system: str
    run_id: str
    landing_folder: str | None
    ingestion_timestamp: datetime
    records_written: int
    status: str = SUCCESS
    control_id: int | None = None
    new_watermark: datetime | None = None
    error: str | None = None

    def batch(self) -> Batch:
        """Return the batch used as this entry's idempotency key in the audit log."""
        run_key = f"{self.ingestion_timestamp.date()}/{self.run_id}"
        return Batch(f"{self.source_system}/{self.control_id}/{run_key}/{self.status}")


def with_audit_columns(
    df: DataFrame, source_system: str, run_id: Column, ingested_at: Column
) -> DataFrame:
    """Add or replace the ingestion timestamp, source system and run ID columns."""
    audit_columns = dict(zip(AUDIT_COLUMNS, (ingested_at, lit(source_system), run_id)))
    return df.drop(*audit_columns).withColumns(audit_columns)


def read_audit_log(lake: Lake) -> DataFrame:
    """Read the audit log, returning an empty DataFrame if no runs have been logged."""
    return lake.audit_log().read_or_empty(AUDIT_LOG_SCHEMA)


def write_audit_log(lake: Lake, entries: Sequence[AuditEntry]) -> None:
    """Append entries to the audit log, skipping any that are already logged."""
    log = lake.audit_log()
    missing = log.missing(*(entry.batch() for entry in entries))
    if missing:
        new_rows = [entry for entry in entries if entry.batch() in missing]
        log.append(
            create_literal_df(lake.spark, new_rows, AUDIT_LOG_SCHEMA).coalesce(1),
            *missing,
        )


def get_undated_records_table(lake: Lake, source_system: str) -> Table:
    """Return the source's quarantine table for records with a null watermark column."""
    return lake.quarantine(f"undated_{source_system}")


@dataclass(frozen=True)
class Ingestion:
    """A single ingestion run for one source.

    A strict watermark misses late-arriving rows with older timestamps. `overlap` sets a lookback
    window to re-read before the watermark; the resulting duplicates are removed in Silver.
    """

    lake: Lake
    source: Source
    run: Run
    overlap: timedelta = timedelta(0)

    @property
    def _name(self) -> str:
        return f"{encode_path_segment(self.run.run_id)}.{self.source.control_id}"

    @property
    def _bronze(self) -> Table:
        return self.lake.bronze(self.source.source_system)

    def _stamped(self, df: DataFrame) -> DataFrame:
        run_id = lit(self.run.run_id)
        started_at = timestamp_literal(self.run.started_at)
        return with_audit_columns(df, self.source.source_system, run_id, started_at)

    def land(self, dataset: DataFrame) -> LandingResult:
        """Write an incremental or full extract to the run's dated landing folder.

        Schema drift is rejected before writing, because a restart would reuse the landed copy.
        Rows with a null timestamp can't be compared with a watermark and are written separately
        for quarantine.
        """
        self._bronze.require_same_columns(self._stamped(dataset))
        watermark_column = self.source.watermark_column
        watermark = self.source.watermark()
        if watermark_column is not None:
            lower_bound = watermark and watermark - self.overlap
            dataset = filter_changed_since(
                dataset, watermark_column, lower_bound, or_undated=True
            )
        folder = self.lake.landing(self.source.source_system, self.run.load_date)
        tagged_df = dataset.withColumn("run_id", lit(self.run.run_id))
        is_undated = isnull(watermark_column) if watermark else False
        return land(tagged_df, f"{folder}/{self._name}", watermark_column, is_undated)

    def append(self, landing: LandingResult) -> None:
        """Append the landed files to Bronze with audit columns and quarantine undated records."""
        spark = self.lake.spark
        batch = Batch(f"{self.run.load_date}/{self._name}")
        system = self.source.source_system
        self._bronze.append(self._stamped(landing.read(spark)), batch, partition=system)
        if landing.rows_set_aside:
            table = get_undated_records_table(self.lake, system)
            table.append(self._stamped(landing.read(spark, set_aside=True)), batch)
            logger.warning(
                "%d records have no time; see %s", landing.rows_set_aside, table.path
            )

    def log(self, landing: LandingResult) -> None:
        """Record the successful run in the audit log."""
        write_audit_log(self.lake, [self._success(landing)])

    def advance(self, landing: LandingResult) -> None:
        """Advance the watermark to the latest ingested change. It never moves backwards."""
        watermarks = {self.source: self._success(landing).new_watermark}
        record_successes(self.lake, watermarks, self.run.started_at)

    def load(self, dataset: DataFrame) -> None:
        """Run the four ingestion steps, skipping any that have already completed."""
        landing = self.land(dataset)
        self.append(landing)
        self.log(landing)
        self.advance(landing)

    def attempt(self, open_dataset: DatasetReader) -> AuditEntry:
        """Read, land and append the source, returning an audit entry for the caller to write."""
        try:
            landing = self.land(open_dataset(self.source.source_dataset))
            self.append(landing)
            return self._success(landing)
        except (LookupError, ValueError, PySparkException, Py4JJavaError) as error:
            logger.error("Source %s failed: %s", self.source.source_system, error)
            return self._entry(None, 0)._replace(status=FAILED, error=str(error))

    def _success(self, landing: LandingResult) -> AuditEntry:
        folder = landing_folder(self.source.source_system, self.run.load_date)
        watermark = max(
            filter(None, (self.source.watermark(), landing.latest_change)), default=None
        )
        return self._entry(folder, landing.rows)._replace(new_watermark=watermark)

    def _entry(self, folder: str | None, row_count: int) -> AuditEntry:
        system, run = self.source.source_system, self.run
        return AuditEntry(
            system,
            run.run_id,
            folder,
            run.started_at,
            row_count,
            control_id=self.source.control_id,
        )


def ingest_sources(
    lake: Lake,
    open_dataset: DatasetReader,
    run: Run,
    only_due: bool = False,
    overlap: timedelta = timedelta(0),
) -> list[AuditEntry]:
    """Ingest the active sources concurrently, starting them in execution order.

    A failed source does not stop the others. Sources that share a Bronze table run sequentially.
    Once all have finished, the audit log and the watermarks are each updated in a single write.
    """
    sources = get_active_sources(lake, run.started_at if only_due else None)

    def ingest_source_system(system: str) -> list[tuple[Source, AuditEntry]]:
        group = (source for source in sources if source.source_system == system)
        return [
            (s, Ingestion(lake, s, run, overlap).attempt(open_dataset)) for s in group
        ]

    systems = dict.fromkeys(source.source_system for source in sources)
    jobs = (partial(ingest_source_system, system) for system in systems)
    entries = dict(chain.from_iterable(run_concurrently(lake.spark, *jobs)))
    write_audit_log(lake, list(entries.values()))
    watermarks = {
        s: entry.new_watermark
        for s, entry in entries.items()
        if entry.status == SUCCESS
    }
    record_successes(lake, watermarks, run.started_at)
    return [entries[source] for source in sources]


def require_success(entries: Sequence[AuditEntry]) -> None:
    """Raise `IngestionFailed` if any run failed, listing the failed sources and their errors."""
    failures = [f"{e.source_system}: {e.error}" for e in entries if e.status != SUCCESS]
    if failures:
        raise IngestionFailed("; ".join(failures))
