"""Parse raw source data, landing valid records and quarantining invalid ones.

Each input is read and validated once. Rejected records are flagged as they land, then selected by
that flag and copied to the quarantine tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, shiftleft

from tiermart.operators.conform import REJECT_REASON
from tiermart.operators.joins import lookup
from tiermart.operators.ordering import number_rows
from tiermart.plans.control import INVENTORY, ORDERS, Source
from tiermart.plans.run import Run
from tiermart.schemas import ORDER_FIELDS, STOCK_FIELDS
from tiermart.session import run_concurrently
from tiermart.sources.api_pages import ORDER_PAGES
from tiermart.sources.flat_files import DRIFTED_HEADER, STOCK_FILES
from tiermart.sources.landing import land
from tiermart.storage.files import encode_path_segment
from tiermart.storage.lake import Lake

# Number of low-order bits of a record id reserved for the line number.
_LINE_BITS = 36


def _land_records(
    lake: Lake, source: Source, validated_df: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    path = f"{lake.landing(source.source_system, run.load_date)}/{encode_path_segment(run.run_id)}.typed"
    landed = land(validated_df, path, set_aside=isnotnull(REJECT_REASON))
    return landed.read(lake.spark).drop(REJECT_REASON), landed.read(
        lake.spark, set_aside=True
    )


def _quarantine(lake: Lake, name: str, rejects: DataFrame, run: Run) -> None:
    lake.quarantine(name).append(
        rejects.withColumn("run_id", lit(run.run_id)), run.batch
    )


def ingest_order_pages(lake: Lake, pages: DataFrame, run: Run) -> DataFrame:
    """Land and return order events from API responses; quarantine failed or malformed pages."""
    records, rejects = _land_records(lake, ORDERS, ORDER_PAGES.judged(pages), run)
    _quarantine(lake, "order_pages", rejects.drop(*ORDER_FIELDS), run)
    return records.drop("http_status", "body")


def ingest_stock_files(lake: Lake, lines: DataFrame, run: Run) -> DataFrame:
    """Land and return stock records; quarantine files with header drift and invalid lines."""
    records, rejects = _land_records(lake, INVENTORY, STOCK_FILES.judged(lines), run)
    rejects = rejects.drop(*STOCK_FIELDS)
    has_header_drift = col(REJECT_REASON) == DRIFTED_HEADER
    run_concurrently(
        lake.spark,
        partial(
            _quarantine, lake, "stock_files", rejects.filter(has_header_drift), run
        ),
        partial(
            _quarantine, lake, "stock_lines", rejects.filter(~has_header_drift), run
        ),
    )
    return records.drop("line")


def ingest_as_order_events(lake: Lake, pages: DataFrame, run: Run) -> DataFrame:
    """Ingest API responses and return their records with the orders dataset schema."""
    records = ingest_order_pages(lake, pages, run)
    return records.select(*ORDER_FIELDS, col("fetched_at").alias("landed_at"))


def ingest_as_stock_records(lake: Lake, lines: DataFrame, run: Run) -> DataFrame:
    """Ingest flat-file lines and return their records with the inventory dataset schema.

    Record ids increase by drop time, file name, file id and line number, so a recount supersedes
    the earlier count whether it arrives in a later file or later in the same file.
    """
    records = ingest_stock_files(lake, lines, run)
    sort_cols = ["dropped_at", "file_name", "file_id"]
    files = records.groupBy("file_id").agg(
        *(F.max(name).alias(name) for name in sort_cols[:2])
    )
    file_ranks = number_rows(files, sort_cols, "nth_file").select("file_id", "nth_file")
    record_id = shiftleft("nth_file", _LINE_BITS) + col("line_number")
    return lookup(records, file_ranks, ["file_id"]).select(
        record_id.alias("record_id"),
        *STOCK_FIELDS,
        col("dropped_at").alias("landed_at"),
    )
