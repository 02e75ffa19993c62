"""The nightly load: sources to Bronze, Bronze to Silver, Silver to Gold."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiermart.functions.dates import utc_now
from tiermart.plans import control
from tiermart.plans.bronze import ingest_sources, require_success
from tiermart.plans.dimensions import require_chronological_load
from tiermart.plans.gold import compute_control_totals, read_gold_tables, load_gold
from tiermart.plans.increments import SilverInput
from tiermart.plans.rules import PLAIN_RULES, Rules
from tiermart.plans.run import Run
from tiermart.plans.silver import RawTables, load_silver
from tiermart.session import with_aggregate_pushdown
from tiermart.sources.datasets import DatasetReader
from tiermart.storage import files
from tiermart.storage.lake import Lake
from tiermart.storage.scratch import short_lived_pins

logger = logging.getLogger(__name__)

# These small reference datasets keep their own history, so they bypass Bronze and load into Silver.
SITES_DATASET = "warehouse_sites"
RATES_DATASET = "fx_rates"


def _run_bronze_stage(
    lake: Lake,
    open_dataset: DatasetReader,
    run: Run,
    only_due: bool,
    overlap: timedelta,
) -> None:
    control.seed_control_table(lake, run.started_at)
    all_loaded = all(
        lake.bronze(source.source_system).exists()
        for source in control.STANDARD_SOURCES
    )
    require_success(
        ingest_sources(lake, open_dataset, run, only_due and all_loaded, overlap)
    )


def _run_silver_stage(lake: Lake, open_dataset: DatasetReader, run: Run) -> None:
    bronze = SilverInput(lake, run)
    raw = RawTables(
        order_events=bronze.records(control.ORDERS),
        stock_records=bronze.records(control.INVENTORY),
        crm=bronze.records(control.CRM),
        catalogue=bronze.records(control.CATALOGUE),
        sites=open_dataset(SITES_DATASET),
        rates=open_dataset(RATES_DATASET) if run.rules.daily_rates else None,
        new_order_events=bronze.new_records(control.ORDERS),
        new_stock_records=bronze.new_records(control.INVENTORY),
    )
    load_silver(lake, raw, run)
    bronze.note_loaded()


def build_load_summary(lake: Lake, load_date: date) -> DataFrame:
    """Return row counts and control totals for the nightly load's output, read from storage.

    Tables upstream of Gold have no control total, so their counts come from file footers alone.
    The nightly cost of counting Bronze's full history therefore scales with files, not rows.
    """
    pushdown_lake = Lake(with_aggregate_pushdown(lake.spark), lake.root)
    systems = (source.source_system for source in control.STANDARD_SOURCES)
    return compute_control_totals(
        read_gold_tables(lake, load_date),
        **{
            f"bronze_{system}": pushdown_lake.bronze(system).read()
            for system in systems
        },
        quarantine_orders=pushdown_lake.quarantine("orders").read_load_date(load_date),
        silver_orders=pushdown_lake.silver("orders").read_load_date(load_date),
        silver_inventory=pushdown_lake.silver("inventory").read_load_date(load_date),
    )


def run_nightly_load(
    spark: SparkSession,
    root: str,
    load_date: date,
    run_id: str,
    open_dataset: DatasetReader,
    overlap: timedelta = timedelta(0),
    rules: Rules = PLAIN_RULES,
    only_due: bool = False,
) -> DataFrame:
    """Load all layers of the lake at `root` and return the result of `build_load_summary`.

    A new lake is seeded with a control table of the standard sources. Silver starts only if every
    source was ingested. Rerunning with the same load date and run id resumes the run: completed
    stages are skipped, and the interrupted stage is idempotent. A new run id reloads the date,
    unless a later date has been loaded. With `only_due`, runs after the initial load skip sources
    that are not due according to their frequency, such as the weekly catalogue.
    """
    lake = Lake(spark, root)
    run = Run.on(load_date, run_id, rules)
    stages = {
        "bronze": partial(
            _run_bronze_stage, lake, open_dataset, run, only_due, overlap
        ),
        "silver": partial(_run_silver_stage, lake, open_dataset, run),
        "gold": partial(load_gold, lake, run),
    }
    for name, stage in stages.items():
        success_marker = f"{lake.checkpoint('nightly')}/{load_date}/{files.encode_path_segment(run_id)}/{name}"
        if files.exists(spark, success_marker):
            logger.info("Run %s has finished its %s stage already", run_id, name)
            continue
        require_chronological_load(lake.gold("dim_customer"), load_date)
        with short_lived_pins():
            stage()
        files.write_text_atomically(spark, success_marker, utc_now().isoformat())
    return build_load_summary(lake, load_date)
