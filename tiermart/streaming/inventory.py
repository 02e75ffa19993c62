"""Streaming updates to current stock positions from incoming inventory records."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tiermart.operators.latest import latest_by_key
from tiermart.operators.validation import is_complete
from tiermart.plans.cleansing import EXTRACT_RECENCY, STOCK_POSITION, STOCK_REQUIRED
from tiermart.plans.facts import stock_vs_threshold
from tiermart.storage.lake import Lake
from tiermart.storage.upserts import UpsertTable
from tiermart.streaming.feed import Feed


def stock_positions(lake: Lake) -> UpsertTable:
    """Return the table holding the latest stock snapshot per product and warehouse.

    Corrections to older snapshot dates have no effect.
    """
    recency = ("snapshot_date", *EXTRACT_RECENCY)
    keep_latest = partial(latest_by_key, recency=recency)
    return UpsertTable(lake.gold("stock_positions"), STOCK_POSITION, keep_latest)


def start_stock_positions(lake: Lake, feed: Feed) -> StreamingQuery:
    """Upsert incoming snapshots into `stock_positions`, flagging those that need reordering."""
    snapshots_df = (
        feed.read()
        .filter(is_complete(STOCK_REQUIRED))
        .select(
            *STOCK_REQUIRED,
            stock_vs_threshold().alias("stock_vs_threshold"),
            (stock_vs_threshold() < 0).alias("needs_reorder"),
            *EXTRACT_RECENCY,
        )
    )
    return feed.start(
        snapshots_df, lake.checkpoint("stock_positions"), stock_positions(lake).upsert
    )
