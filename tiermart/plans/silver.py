"""Silver loads: validate, quarantine, deduplicate, standardise and enrich.

Orders and stock are stored as one full snapshot per load date. Rerunning a load date overwrites
its snapshot and quarantined rows without affecting other dates.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, row_number, when

from tiermart.functions.dates import timestamp_literal
from tiermart.operators.validation import get_incomplete_rows, is_complete
from tiermart.plans import cleansing
from tiermart.plans.currency import STORED_PRICE_TYPE, revalue_orders
from tiermart.plans.run import Run
from tiermart.session import run_concurrently
from tiermart.storage.lake import Lake
from tiermart.storage.pointers import Batch
from tiermart.storage.scratch import pin, release_checkpoints
from tiermart.storage.sizing import compact_partitions
from tiermart.storage.table import Table
from tiermart.storage.upserts import UpsertTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. Valid rows that weren't written were superseded or duplicates."""

    rows_read: int
    rows_valid: int
    rows_quarantined: int
    rows_written: int


@dataclass(frozen=True)
class RawTables:
    """Input DataFrames for a Silver load. `rates` is required only when `daily_rates` is enabled.

    In an incremental load, the inputs combine the previous load's output with new records, and the
    `new_` fields hold only the new records.
    """

    order_events: DataFrame
    stock_records: DataFrame
    crm: DataFrame
    catalogue: DataFrame
    sites: DataFrame
    rates: DataFrame | None = None
    new_order_events: DataFrame | None = None
    new_stock_records: DataFrame | None = None


def write_snapshot(table: Table, rows: DataFrame, run: Run) -> int:
    """Write `rows` as the table's snapshot for the run's load date."""
    snapshot_df = rows.withColumn("load_date", lit(run.load_date))
    return table.replace_load_date(snapshot_df, run.load_date)


def _get_rejected_records(
    records: DataFrame, required: Sequence[str], run: Run
) -> DataFrame:
    """Return records missing a required field. Bronze records keep their ingestion timestamp."""
    from_bronze = "ingestion_timestamp" in records.columns
    ingested_at = (
        col("ingestion_timestamp") if from_bronze else timestamp_literal(run.started_at)
    )
    return compact_partitions(get_incomplete_rows(records, required, ingested_at))


def _warn_if_quarantined(new: int, table: Table) -> None:
    if new > 0:
        logger.warning("%d new records lack a mandatory field; see %s", new, table.path)


def quarantine_snapshot(
    table: Table, records: DataFrame, required: Sequence[str], run: Run
) -> int:
    """Quarantine and count the incomplete records of a full load, and warn if any are new.

    Bronze is append-only, so the new record count is the increase since the previous load date.
    """
    prior_counts = {
        day: rows for day, rows in table.load_dates().items() if day < run.load_date
    }
    rows_quarantined = write_snapshot(
        table, _get_rejected_records(records, required, run), run
    )
    _warn_if_quarantined(
        rows_quarantined - (prior_counts[max(prior_counts)] if prior_counts else 0),
        table,
    )
    return rows_quarantined


def quarantine_order_batch(
    lake: Lake, events: DataFrame, run: Run, batch: Batch
) -> None:
    """Idempotently quarantine an incremental batch's incomplete events; warn if there are any."""
    table = lake.quarantine("order_batches")
    _warn_if_quarantined(
        table.append(
            _get_rejected_records(events, cleansing.ORDER_REQUIRED, run), batch
        ),
        table,
    )


def _load_snapshot(
    lake: Lake,
    name: str,
    raw_df: DataFrame,
    required: Sequence[str],
    cleanse: Callable[[DataFrame], DataFrame],
    run: Run,
) -> LoadReport:
    observation = Observation()
    clean_df = cleanse(
        raw_df.filter(is_complete(required)).observe(
            observation, count("*").alias("rows")
        )
    )
    rows_quarantined, rows_written = run_concurrently(
        lake.spark,
        partial(quarantine_snapshot, lake.quarantine(name), raw_df, required, run),
        partial(write_snapshot, lake.silver(name), clean_df, run),
    )
    # Spark prunes empty stages from the plan, along with their observations.
    rows_valid = observation.get["rows"] if rows_written else 0
    report = LoadReport(
        rows_valid + rows_quarantined, rows_valid, rows_quarantined, rows_written
    )
    logger.info("Silver %s of %s: %s", name, run.load_date, report)
    return report


def load_orders(
    lake: Lake,
    events: DataFrame,
    products: DataFrame,
    run: Run,
    rates: DataFrame | None = None,
    new: DataFrame | None = None,
) -> LoadReport:
    """Write the order snapshot using the run's rules, enriched with product attributes.

    `products` must have one row per product.
    """
    if run.rules.daily_rates and rates is None:
        raise ValueError("a load at daily rates needs the rates")

    def cleanse(valid_events: DataFrame) -> DataFrame:
        orders = cleansing.get_current_orders(valid_events, run.rules.repair_dates, new)
        if run.rules.daily_rates:
            orders = revalue_orders(orders, rates)
        price = col("unit_price_usd").try_cast(STORED_PRICE_TYPE)
        return cleansing.enrich_orders(
            orders.withColumn("unit_price_usd", price), products, events
        )

    return _load_snapshot(
        lake, "orders", events, cleansing.ORDER_REQUIRED, cleanse, run
    )


def load_inventory(
    lake: Lake, records: DataFrame, run: Run, new: DataFrame | None = None
) -> LoadReport:
    """Write the stock snapshot."""
    required = cleansing.STOCK_REQUIRED
    cleanse = partial(cleansing.current_stock, new=new)
    return _load_snapshot(lake, "inventory", records, required, cleanse, run)


def load_products(lake: Lake, catalogue: DataFrame) -> int:
    """Overwrite the product table, flagging products present in the latest extract."""
    max_landed_at = catalogue.select(F.max("landed_at")).scalar()
    products = cleansing.get_current_products(catalogue)
    return lake.silver("products").overwrite(
        products.withColumn("in_latest_extract", col("landed_at") == max_landed_at)
    )


def load_silver(lake: Lake, raw: RawTables, run: Run) -> None:
    """Build all five Silver tables."""

    def load_products_then_orders() -> None:
        load_products(lake, raw.catalogue)
        products = lake.silver("products").read()
        load_orders(
            lake, raw.order_events, products, run, raw.rates, raw.new_order_events
        )

    run_concurrently(
        lake.spark,
        load_products_then_orders,
        partial(load_inventory, lake, raw.stock_records, run, raw.new_stock_records),
        partial(
            lake.silver("customers").overwrite, cleansing.get_current_customers(raw.crm)
        ),
        partial(
            lake.silver("warehouses").overwrite,
            cleansing.get_current_warehouses(raw.sites),
        ),
    )


def _merge_orders(orders: DataFrame, keys: Sequence[str], merge_id: str) -> DataFrame:
    """Keep the latest of each order's existing and incoming rows, and record the merge action."""
    is_incoming = col("merge_id") == merge_id
    order_window = Window.partitionBy(*keys)
    recency_window = order_window.orderBy(
        *map(desc_nulls_last, cleansing.ORDER_RECENCY), is_incoming
    )
    is_matched = count("*").over(order_window) > 1
    action = when(is_incoming, when(is_matched, "updated").otherwise("inserted"))
    merge_cols = {
        "_place": row_number().over(recency_window),
        "previous_event_id": F.max(when(~is_incoming, col("event_id"))).over(
            order_window
        ),
        "merge_action": action.when(is_matched, "ignored").otherwise("untouched"),
        "merge_id": lit(merge_id),
    }
    return orders.withColumns(merge_cols).filter(col("_place") == 1).drop("_place")


def merge_order_batch(lake: Lake, events: DataFrame, run: Run) -> DataFrame:
    """Upsert new events into the current orders, rewriting only the affected buckets.

    Returns all orders. `merge_action` is 'inserted', 'updated', 'ignored' (the incoming event was
    not newer) or 'untouched', and `previous_event_id` is the event stored before this run.
    """
    merge_id = run.batch.part
    merge_fn = partial(_merge_orders, merge_id=merge_id)
    orders = UpsertTable(lake.silver("merged_orders"), ["order_id"], merge_fn)

    def merge() -> None:
        incoming = pin(
            cleansing.get_current_orders(events).withColumn("merge_id", lit(merge_id))
        )
        orders.merge(incoming, run.batch)
        release_checkpoints(incoming)

    run_concurrently(
        lake.spark, partial(quarantine_order_batch, lake, events, run, run.batch), merge
    )
    is_rewritten = col("merge_id") == merge_id
    merge_cols = {
        name: when(is_rewritten, col(name)).otherwise(value)
        for name, value in (
            ("previous_event_id", col("event_id")),
            ("merge_action", "untouched"),
        )
    }
    return orders.read().withColumns(merge_cols).drop("merge_id")
