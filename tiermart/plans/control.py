"""Manage the control table, which stores each source's settings, load frequency and watermark.

Ingestion is metadata-driven, with one row per source. Adding a source requires no code changes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, row_number, when

from tiermart.functions.dates import timestamp_literal
from tiermart.schemas import DATASETS, to_ddl
from tiermart.session import create_literal_df
from tiermart.sources.watermarks import format_watermark, parse_watermark
from tiermart.storage.lake import Lake

CONTROL_COLUMNS = DATASETS["source_control"]

# Interval between runs for each load frequency.
FREQUENCIES = {
    "every_4_hours": timedelta(hours=4),
    "daily": timedelta(hours=24),
    "weekly": timedelta(hours=168),
}

# Initial watermark for a new incremental source.
FIRST_WATERMARK = "2020-01-01T00:00:00Z"


@dataclass(frozen=True)
class Source:
    """A control table row. Sources without a `watermark_column` use full loads."""

    source_system: str
    source_type: str
    source_dataset: str
    watermark_column: str | None = None
    last_watermark_value: str | None = None
    load_frequency: str = "daily"
    execution_order: int = 100
    is_active: bool = True
    control_id: int = 0

    def watermark(self) -> datetime | None:
        """Return the watermark, if any. Raises ValueError if the stored value can't be parsed."""
        if self.watermark_column is None or self.last_watermark_value is None:
            return None
        return parse_watermark(self.last_watermark_value)


# The sources that the star schema is built from.
ORDERS = Source(
    "orders", "rest", "order_events", "order_updated_at", FIRST_WATERMARK, "daily", 1
)
INVENTORY = Source(
    "inventory", "flat_file", "inventory_snapshots", None, None, "daily", 2
)
CRM = Source("crm", "sql", "crm_customers", "updated_at", FIRST_WATERMARK, "daily", 3)
CATALOGUE = Source(
    "product_catalogue", "sql", "product_catalogue", None, None, "weekly", 4
)
STANDARD_SOURCES = (ORDERS, INVENTORY, CRM, CATALOGUE)


def register_sources(
    lake: Lake, sources: Sequence[Source], now: datetime
) -> list[Source]:
    """Insert sources into the control table and return them with their new sequential IDs."""
    table = lake.control()
    with table.lock:
        max_id = (
            table.read().agg(F.max("control_id")).first()[0] if table.exists() else None
        )
        first_id = 1 if max_id is None else max_id + 1
        registered = [
            replace(source, control_id=n) for n, source in enumerate(sources, first_id)
        ]
        records = [
            {**asdict(s), "created_at": now, "updated_at": now} for s in registered
        ]
        rows = [[record[name] for name in CONTROL_COLUMNS] for record in records]
        table.append(
            create_literal_df(lake.spark, rows, to_ddl(CONTROL_COLUMNS)).coalesce(1)
        )
    return registered


def seed_control_table(lake: Lake, now: datetime) -> None:
    """Create the control table with the standard sources if it does not exist."""
    if not lake.control().exists():
        register_sources(lake, STANDARD_SOURCES, now)


def build_schedule(control_df: DataFrame, now: datetime) -> DataFrame:
    """Return the active sources with `run_position`, `load_mode`, `next_run_at` and `is_due`.

    A source with an unknown frequency is never due.
    """
    frequency = col("load_frequency")
    interval = coalesce(
        *(when(frequency == key, delta) for key, delta in FREQUENCIES.items())
    )
    next_run_at = col("updated_at") + interval
    run_order = Window.orderBy("execution_order", "control_id")
    return control_df.filter("is_active").withColumns(
        {
            "run_position": row_number().over(run_order),
            "load_mode": when(isnull("watermark_column"), "full").otherwise(
                "incremental"
            ),
            "next_run_at": next_run_at,
            "is_due": coalesce(next_run_at <= timestamp_literal(now), lit(False)),
        }
    )


def get_active_sources(lake: Lake, due_at: datetime | None = None) -> list[Source]:
    """Return the active sources in execution order, optionally only those due at `due_at`."""
    df = lake.control().read().filter("is_active")
    if due_at is not None:
        df = build_schedule(df, due_at).filter("is_due")
    sources = [
        Source(*row) for row in df.select(*(f.name for f in fields(Source))).collect()
    ]
    return sorted(
        sources, key=lambda source: (source.execution_order, source.control_id)
    )


def record_successes(
    lake: Lake, watermarks: Mapping[Source, datetime | None], run_at: datetime
) -> None:
    """Update the watermark and last run time of successful sources. Other rows are unchanged."""
    if not watermarks:
        return
    control_id = col("control_id")
    watermark_updates = (
        when(control_id == source.control_id, format_watermark(watermark))
        for source, watermark in watermarks.items()
        if watermark != source.watermark()
    )
    last_run_at = when(
        control_id.isin([s.control_id for s in watermarks]), timestamp_literal(run_at)
    )
    updates = {
        "last_watermark_value": coalesce(*watermark_updates, "last_watermark_value"),
        "updated_at": greatest("updated_at", last_run_at),
    }
    table = lake.control()
    with table.lock:
        table.overwrite(table.read().withColumns(updates), operation="UPDATE")
