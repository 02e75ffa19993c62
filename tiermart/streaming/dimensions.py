"""Streaming updates to the product and customer dimensions from incoming extracts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiermart.operators.latest import latest_by_key
from tiermart.operators.scd import MERGE_ACTION
from tiermart.plans import dimensions
from tiermart.plans.cleansing import EXTRACT_RECENCY, get_current_products
from tiermart.storage.lake import Lake
from tiermart.storage.pointers import Batch
from tiermart.storage.table import Table
from tiermart.storage.upserts import UpsertTable
from tiermart.streaming.feed import Feed

# Store the source record's recency columns so that an older record can't overwrite the product.
_PRODUCT_WITH_RECENCY = replace(
    dimensions.PRODUCT, attributes=(*dimensions.PRODUCT.attributes, *EXTRACT_RECENCY)
)


def live_products(lake: Lake) -> Table:
    """Return the product dimension maintained by the catalogue stream."""
    return lake.gold("live_dim_product")


def start_product_upserts(lake: Lake, feed: Feed) -> StreamingQuery:
    """Apply SCD Type 1 upserts to `live_products`. Extracts are full, so each rewrites the table."""
    table = live_products(lake)
    columns = [_PRODUCT_WITH_RECENCY.key, *_PRODUCT_WITH_RECENCY.attributes]

    def write_batch(df: DataFrame, batch: Batch) -> None:
        if table.exists():
            df = df.unionByName(table.read().select(columns))
        merged_df = dimensions.upsert_dimension(
            table, get_current_products(df), _PRODUCT_WITH_RECENCY
        )
        table.overwrite(merged_df.drop(MERGE_ACTION), batch, operation="MERGE")

    stream_df = dimensions.with_default_active_flag(feed.read()).select(columns)
    return feed.start(stream_df, lake.checkpoint("product_upserts"), write_batch)


def live_customer_history(lake: Lake) -> UpsertTable:
    """Return the table of numbered customer versions; a closed version replaces its open row."""
    keys = ["customer_id", "version_no"]
    prefer_closed = partial(latest_by_key, recency=["end_date"])
    return UpsertTable(
        lake.gold("live_dim_customer"), keys, prefer_closed, together=["customer_id"]
    )


def start_customer_history(lake: Lake, feed: Feed) -> StreamingQuery:
    """Apply SCD Type 2 changes to `live_customer_history`.

    Batches must contain complete `landed_at` dates, oldest first. A date earlier than a customer's
    open version fails the stream instead of corrupting the history.
    """
    history = live_customer_history(lake)

    def write_batch(crm_df: DataFrame, batch: Batch) -> None:
        if not history.table.missing(batch):
            return
        existing_df = history.table.read_or_empty(dimensions.NUMBERED_VERSION_SCHEMA)
        if history.table.exists():
            # Only the surrogate keys are needed from the unaffected buckets.
            used_keys_df = existing_df.select("customer_sk")
            existing_df = history.read_near(crm_df).unionByName(
                used_keys_df, allowMissingColumns=True
            )
        history.merge(dimensions.replay_customer_versions(existing_df, crm_df), batch)

    return feed.start(feed.read(), lake.checkpoint("customer_history"), write_batch)
