"""Streaming file ingestion into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tiermart.functions.dates import timestamp_literal, utc_now
from tiermart.plans.bronze import AUDIT_LOG_SCHEMA, AuditEntry, with_audit_columns
from tiermart.session import create_literal_df
from tiermart.storage.lake import Lake
from tiermart.storage.pointers import Batch
from tiermart.streaming.feed import Feed


def start_bronze_ingest(lake: Lake, feed: Feed, source_system: str) -> StreamingQuery:
    """Append incoming records to the source's Bronze table exactly once, and log each batch."""
    bronze = lake.bronze(source_system)

    def write_batch(df: DataFrame, batch: Batch) -> None:
        run_id = f"{batch.writer}-{batch.number}"
        ingested_at = utc_now()
        if bronze.missing(batch):
            bronze_df = with_audit_columns(
                df, source_system, lit(run_id), timestamp_literal(ingested_at)
            )
            rows_written = bronze.append(bronze_df, batch, partition=source_system)
        else:
            existing_df = bronze.read().filter(col("run_id") == run_id)
            max_ingested_at = coalesce(
                F.max("ingestion_timestamp"), timestamp_literal(ingested_at)
            )
            rows_written, ingested_at = existing_df.agg(
                count("*"), max_ingested_at
            ).first()
        entry = AuditEntry(
            source_system, run_id, feed.folder, ingested_at, rows_written
        )
        lake.audit_log().append(
            create_literal_df(lake.spark, [entry], AUDIT_LOG_SCHEMA), batch
        )

    return feed.start(
        feed.read(), lake.checkpoint(f"bronze_{source_system}"), write_batch
    )
