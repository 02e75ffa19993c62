"""Run batch loads, streaming jobs, table maintenance and queries from a shell or scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tiermart.functions.dates import utc_now
from tiermart.plans import control, gold, maintenance, serving
from tiermart.plans.backfill import backfill_bronze
from tiermart.plans.bronze import IngestionFailed, ingest_sources, require_success
from tiermart.plans.connections import Connections
from tiermart.plans.nightly import run_nightly_load
from tiermart.plans.rules import Rules
from tiermart.plans.run import Run
from tiermart.queries.registry import get_all_queries
from tiermart.schemas import get_dataset_schema
from tiermart.session import build_session
from tiermart.sources.datasets import DatasetFolder, DatasetReader
from tiermart.sources.watermarks import parse_watermark
from tiermart.storage.lake import Lake
from tiermart.storage.table import MIN_RETENTION, Table
from tiermart.streaming.feed import Feed
from tiermart.streaming.jobs import STREAMS


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _resolve_table(spark: SparkSession, lake: str, table: str) -> Table:
    layer, _, name = table.partition("/")
    return Lake(spark, lake).table(layer, name)


def _make_dataset_reader(lake: Lake, run: Run, sources: str) -> DatasetReader:
    if sources.endswith(".toml"):
        return Connections.from_file(lake, run, sources).open
    return DatasetFolder(lake.spark, sources).read_as_delivered


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def nightly(
    spark: SparkSession,
    lake: str,
    sources: str,
    load_date: date,
    run_id: str,
    overlap: timedelta = timedelta(0),
    rules: Sequence[str] = (),
    only_due: bool = False,
) -> None:
    """Load Bronze, Silver and Gold, or resume an interrupted load."""
    read_dataset = _make_dataset_reader(
        Lake(spark, lake), Run.on(load_date, run_id), sources
    )
    options = overlap, Rules(**dict.fromkeys(rules, True)), only_due
    summary = run_nightly_load(spark, lake, load_date, run_id, read_dataset, *options)
    summary.show(truncate=False)


def ingest_due(
    spark: SparkSession,
    lake: str,
    sources: str,
    at: datetime,
    run_id: str,
    overlap: timedelta = timedelta(0),
) -> None:
    """Run Bronze ingestion for sources that are due based on their load frequency."""
    storage, run = Lake(spark, lake), Run(run_id, at)
    read_dataset = _make_dataset_reader(storage, run, sources)
    entries = ingest_sources(storage, read_dataset, run, only_due=True, overlap=overlap)
    for entry in entries:
        print(entry.source_system, entry.status, entry.records_written)
    require_success(entries)


def backfill(spark: SparkSession, lake: str, system: str, dataset: str) -> None:
    """Backfill missing Bronze load dates from a source's dated landing folders."""
    backfill_bronze(Lake(spark, lake), system, get_dataset_schema(dataset))


def stream(
    spark: SparkSession, lake: str, job: str, inbox: str, interval: str | None = None
) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a folder."""
    dataset, start_stream = STREAMS[job]
    feed = Feed(spark, inbox, get_dataset_schema(dataset), interval)
    start_stream(Lake(spark, lake), feed).awaitTermination()


def add_source(
    spark: SparkSession,
    lake: str,
    system: str,
    dataset: str,
    source_type: str = "parquet",
    watermark_column: str | None = None,
    frequency: str = "daily",
) -> None:
    """Add a source to the control table."""
    storage, now = Lake(spark, lake), utc_now()
    control.seed_control_table(storage, now)
    source = control.Source(
        system, source_type, dataset, watermark_column, None, frequency
    )
    print(*control.register_sources(storage, [source], now))


def watermarks(spark: SparkSession, lake: str) -> None:
    """Show active sources in run order, with their watermarks and whether they are due."""
    sources = control.build_schedule(Lake(spark, lake).control().read(), utc_now())
    columns = [
        "source_system",
        "load_frequency",
        "last_watermark_value",
        "updated_at",
        "is_due",
    ]
    sources.sort("run_position").select(columns).show(sources.count(), truncate=False)


def publish(
    spark: SparkSession,
    lake: str,
    load_date: date,
    unknown_members: bool = False,
    export: str | None = None,
) -> None:
    """Conform Gold to the serving warehouse schema and show published and rejected row counts."""
    storage = Lake(spark, lake)
    serving.publish_gold(storage, load_date, unknown_members)
    if export:
        connections = Connections.from_file(
            storage, Run.on(load_date, "publish"), export
        )
        serving.export_published(storage, connections.database("serving"))
    serving.summarise_publication(storage).sort("table_name").show(100, truncate=False)


def sql(
    spark: SparkSession,
    lake: str,
    statement: str,
    load_date: date | None = None,
    output: str | None = None,
) -> None:
    """Run a SQL statement on the Gold tables, with facts as of a load date (default: latest)."""
    gold.register_views(Lake(spark, lake), load_date)
    _write_or_show(spark.sql(statement), output)


def history(spark: SparkSession, lake: str, table: str, last: int = 5) -> None:
    """Show a table's most recent operations."""
    maintenance.get_recent_operations(_resolve_table(spark, lake, table), last).show(
        last, truncate=False
    )


def compact(spark: SparkSession, lake: str, table: str) -> None:
    """Compact a table's small files."""
    maintenance.compact(_resolve_table(spark, lake, table))


def recluster(
    spark: SparkSession, lake: str, table: str, columns: Sequence[str]
) -> None:
    """Recluster a table to improve data skipping for filters on any of the given columns."""
    maintenance.recluster(_resolve_table(spark, lake, table), columns)


def drop_snapshots(spark: SparkSession, lake: str, table: str, before: date) -> None:
    """Drop a table's snapshots with load dates before the given date."""
    _resolve_table(spark, lake, table).drop_load_dates(before)


def expire(
    spark: SparkSession, lake: str, table: str, retention: timedelta = MIN_RETENTION
) -> None:
    """Expire a table's old versions and list the folders that are now safe to delete."""
    for folder in (
        _resolve_table(spark, lake, table).expire(utc_now(), retention).unused_folders
    ):
        print(folder)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query and show its first rows or write the full result."""
    _write_or_show(get_all_queries()[name](spark, data), output)


COMMANDS = (
    nightly,
    ingest_due,
    backfill,
    stream,
    add_source,
    watermarks,
    publish,
    sql,
    history,
    compact,
    recluster,
    drop_snapshots,
    expire,
    query,
)

# argparse settings for each command parameter, keyed by parameter name.
_OPTIONS = {
    "lake": {"help": "storage root of the tables"},
    "sources": {
        "help": "a .toml file of connections, or a folder of <dataset>.parquet exports"
    },
    "load_date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "at": {
        "type": parse_watermark,
        "metavar": "TIME",
        "help": "the run's time, in ISO 8601",
    },
    "run_id": {"help": "give the same id and date again to resume a run"},
    "overlap": {
        "type": _hours,
        "metavar": "HOURS",
        "help": "read this far behind the watermarks",
    },
    "rules": {"nargs": "+", "choices": [rule.name for rule in fields(Rules)]},
    "only_due": {
        "action": "store_true",
        "help": "skip sources that aren't due by their frequency",
    },
    "system": {"help": "name of the source and of its Bronze table"},
    "job": {"choices": list(STREAMS)},
    "inbox": {"help": "folder in which the files arrive"},
    "interval": {
        "help": "such as '5 minutes'; without it, take what has arrived and end"
    },
    "dataset": {"help": "name of the dataset to read"},
    "source_type": {"help": "kind of system, for the record"},
    "watermark_column": {
        "help": "timestamp column for incremental loads; without it, full loads"
    },
    "frequency": {"choices": list(control.FREQUENCIES)},
    "unknown_members": {"action": "store_true", "help": "publish missing keys as -1"},
    "export": {
        "metavar": "FILE",
        "help": "also load the [serving] database of these connections",
    },
    "statement": {"metavar": "SQL"},
    "table": {"metavar": "LAYER/NAME", "help": "for instance gold/fact_sales"},
    "last": {"type": int},
    "columns": {"nargs": "+"},
    "before": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "retention": {"type": _hours, "metavar": "HOURS"},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "data": {"help": "folder of <dataset>.parquet exports"},
    "output": {"help": "new folder for the result, as Parquet"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("tiermart")
    logger.setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **arguments)
    except (IngestionFailed, FileNotFoundError, LookupError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0
