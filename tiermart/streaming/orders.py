"""Streaming queries over incoming order events.

Late events are always processed, so an event-time watermark cannot be used, and without one
Spark's state store would grow unbounded. State is therefore persisted in tables.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, window
from pyspark.sql.streaming import StreamingQuery

from tiermart.functions.dates import calendar_year_month, day_of, utc_now
from tiermart.operators.joins import lookup
from tiermart.operators.latest import latest_by_key
from tiermart.operators.totals import sum_by
from tiermart.operators.validation import is_complete
from tiermart.plans.cleansing import (
    ORDER_RECENCY,
    ORDER_REQUIRED,
    get_current_orders,
    standardise_orders,
)
from tiermart.plans.facts import with_sales_measures
from tiermart.plans.kpis import REVENUE_GROUP, REVENUE_MEASURES
from tiermart.plans.run import Run
from tiermart.plans.silver import quarantine_order_batch
from tiermart.session import run_concurrently
from tiermart.storage.lake import Lake
from tiermart.storage.pointers import Batch
from tiermart.storage.scratch import pin
from tiermart.storage.table import Table
from tiermart.storage.upserts import UpsertTable
from tiermart.streaming.feed import Feed

_ORDER_KEY = ["order_id"]
_get_latest_events = partial(latest_by_key, recency=ORDER_RECENCY)


def unique_events(lake: Lake) -> Table:
    """Return the deduplicated events table, partitioned by `landed_on` (the `landed_at` date)."""
    return lake.silver("order_events")


def start_event_dedup(lake: Lake, feed: Feed) -> StreamingQuery:
    """Start a query that deduplicates events by `event_id` and appends them to `unique_events`.

    Duplicates are identical in every column, so each micro-batch only needs to be checked against
    the partitions for its own `landed_on` dates.
    """
    table = unique_events(lake)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        dated_events = events.withColumn("landed_on", day_of("landed_at"))
        new_events = latest_by_key(
            dated_events, ["event_id"], ["landed_at"], for_join=True
        )
        if table.exists():
            dates = [
                date
                for (date,) in dated_events.select("landed_on").distinct().collect()
            ]
            existing_events = table.read().filter(col("landed_on").isin(dates))
            new_events = new_events.join(existing_events, "event_id", "left_anti")
        table.append(new_events.hint("rebalance", "landed_on"), batch)

    return feed.start(feed.read(), lake.checkpoint("event_dedup"), process_batch)


def live_orders(lake: Lake) -> UpsertTable:
    """Return the table of standardised orders, holding the latest complete event per order."""
    return UpsertTable(lake.silver("live_orders"), _ORDER_KEY, _get_latest_events)


def start_order_upserts(lake: Lake, feed: Feed) -> StreamingQuery:
    """Start a query that upserts complete events into `live_orders` and quarantines the rest."""

    def process_batch(events: DataFrame, batch: Batch) -> None:
        valid_orders = standardise_orders(events.filter(is_complete(ORDER_REQUIRED)))
        run_concurrently(
            lake.spark,
            partial(
                quarantine_order_batch,
                lake,
                events,
                Run(batch.writer, utc_now()),
                batch,
            ),
            partial(live_orders(lake).upsert, valid_orders, batch),
        )

    return feed.start(feed.read(), lake.checkpoint("order_upserts"), process_batch)


def _aggregate_with_alerts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    seen = col("rows_seen")
    quarantined = col("rows_quarantined")
    totals = sum_by(counts, keys, ["rows_seen", "rows_quarantined"])
    return totals.withColumns(
        {"quarantine_rate": quarantined / seen, "alert": quarantined > 0}
    )


def hourly_quarantine(lake: Lake) -> UpsertTable:
    """Return the table of hourly event and quarantine counts, alerting on any quarantined event."""
    partition_by = [day_of("window_start")]
    return UpsertTable(
        lake.gold("hourly_quarantine"),
        ["window_start"],
        _aggregate_with_alerts,
        partition_by,
    )


def start_quarantine_alerts(lake: Lake, feed: Feed) -> StreamingQuery:
    """Start a query that adds each micro-batch's counts to `hourly_quarantine`.

    Events are windowed by `order_updated_at`, falling back to `landed_at` when it is null.
    """
    hourly_window = window(coalesce("order_updated_at", "landed_at"), "1 hour")
    counts = feed.read().select(
        hourly_window["start"].alias("window_start"),
        lit(1).alias("rows_seen"),
        (~is_complete(ORDER_REQUIRED)).cast("int").alias("rows_quarantined"),
    )
    return feed.start(
        counts, lake.checkpoint("quarantine_alerts"), hourly_quarantine(lake).upsert
    )


def _compute_net_totals(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    has_nonzero_measure = reduce(or_, (col(name) != 0 for name in REVENUE_MEASURES))
    return sum_by(changes, keys, REVENUE_MEASURES).filter(has_nonzero_measure)


def live_monthly_revenue(lake: Lake) -> UpsertTable:
    """Return the table of net revenue, units sold and order count per month and category.

    Groups whose measures all net to zero are dropped.
    """
    partition_by = ["year", "month"]
    return UpsertTable(
        lake.gold("live_monthly_revenue"),
        REVENUE_GROUP,
        _compute_net_totals,
        partition_by,
    )


def _compute_revenue_contributions(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the revenue measures, month and category for each order in a micro-batch."""
    sales = (
        with_sales_measures(get_current_orders(events))
        .withColumns(calendar_year_month(col("date_key")))
        .select(
            "order_id",
            *ORDER_RECENCY,
            "year",
            "month",
            "product_id",
            col("net_revenue").alias("total_net_revenue"),
            col("quantity").cast("bigint").alias("total_units_sold"),
            lit(1).alias("order_count"),
        )
    )
    categories = products.select("product_id", "category")
    return lookup(sales, categories, ["product_id"], keys_from=events).drop(
        "product_id"
    )


def start_monthly_revenue(
    lake: Lake, feed: Feed, products: DataFrame
) -> StreamingQuery:
    """Start a query that incrementally updates `live_monthly_revenue` from each micro-batch.

    Each order's contribution is stored so that an update can retract it exactly, even if the
    order's month, product or product category has since changed.
    """
    contributions = UpsertTable(
        lake.silver("revenue_contributions"), _ORDER_KEY, _get_latest_events
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        changes = incoming = pin(_compute_revenue_contributions(events, products))
        if contributions.table.exists():
            previous = pin(
                contributions.read_near(incoming).join(
                    incoming, "order_id", "left_semi"
                )
            )
            retractions = previous.withColumns(
                {name: -col(name) for name in REVENUE_MEASURES}
            )
            changes = _get_latest_events(
                previous.unionByName(incoming), _ORDER_KEY
            ).unionByName(retractions)
        # Write totals first: a retry can only recompute changes before contributions are merged.
        live_monthly_revenue(lake).upsert(changes, batch)
        contributions.merge(incoming, batch)

    return feed.start(feed.read(), lake.checkpoint("monthly_revenue"), process_batch)
