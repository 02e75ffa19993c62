"""Registry of streaming jobs and their source datasets, keyed by job name."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from tiermart.plans.control import STANDARD_SOURCES
from tiermart.storage.lake import Lake
from tiermart.streaming import bronze, dimensions, inventory, orders
from tiermart.streaming.feed import Feed


class StreamJob(NamedTuple):
    """A streaming job's source dataset and start function."""

    dataset: str
    start: Callable[[Lake, Feed], StreamingQuery]


def _start_monthly_revenue(lake: Lake, feed: Feed) -> StreamingQuery:
    return orders.start_monthly_revenue(lake, feed, lake.silver("products").read())


STREAMS = {
    **{
        f"bronze_{source.source_system}": StreamJob(
            source.source_dataset,
            partial(bronze.start_bronze_ingest, source_system=source.source_system),
        )
        for source in STANDARD_SOURCES
    },
    "event_dedup": StreamJob("order_events", orders.start_event_dedup),
    "order_upserts": StreamJob("order_events", orders.start_order_upserts),
    "quarantine_alerts": StreamJob("order_events", orders.start_quarantine_alerts),
    "monthly_revenue": StreamJob("order_events", _start_monthly_revenue),
    "product_upserts": StreamJob("product_catalogue", dimensions.start_product_upserts),
    "customer_history": StreamJob("crm_customers", dimensions.start_customer_history),
    "stock_positions": StreamJob(
        "inventory_snapshots", inventory.start_stock_positions
    ),
}
