"""Data quality reports for the source feeds and their downstream loads."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tiermart.functions.dates import day_of, strict_date
from tiermart.functions.money import net_revenue
from tiermart.operators.validation import MISSING_FIELD, is_complete, build_rule_report
from tiermart.plans.cleansing import (
    ORDER_DATES,
    ORDER_RECENCY,
    ORDER_REQUIRED,
    get_current_orders,
)


def order_rule_failures(events: DataFrame, tolerated_rate: float = 0.0) -> DataFrame:
    """Count raw order events that fail each quality rule, flagging rates above `tolerated_rate`."""
    failure_conditions = {MISSING_FIELD: ~is_complete(ORDER_REQUIRED)}
    for name in (*ORDER_REQUIRED, "discount", "order_status"):
        failure_conditions[f"null_{name}"] = isnull(name)
    for name in ORDER_DATES:
        failure_conditions[f"bad_{name}"] = (
            isnotnull(name) & strict_date(col(name)).isNull()
        )
    return build_rule_report(events, failure_conditions, tolerated_rate)


def quarantine_recovery(events: DataFrame) -> DataFrame:
    """Classify each order with a quarantined event as 'recovered', 'stale' or 'lost' in Silver."""
    is_valid = col("valid")
    recency = struct(*ORDER_RECENCY)
    latest_event = col("newest")
    silver_event = col("in_silver")
    state = when(silver_event.isNull(), "lost").when(
        silver_event == latest_event, "recovered"
    )
    return (
        events.filter(isnotnull("order_id"))
        .select("order_id", *ORDER_RECENCY, is_complete(ORDER_REQUIRED).alias("valid"))
        .distinct()
        .groupBy("order_id")
        .agg(
            count_if(~is_valid).alias("quarantined_events"),
            count_if(is_valid).alias("valid_events"),
            F.max(recency).alias("newest"),
            F.max(when(is_valid, recency)).alias("in_silver"),
        )
        .filter(col("quarantined_events") > 0)
        .select(
            "order_id",
            "quarantined_events",
            "valid_events",
            silver_event["event_id"].alias("silver_event_id"),
            state.otherwise("stale").alias("recovery_state"),
        )
    )


def reconcile_orders(events: DataFrame) -> DataFrame:
    """Reconcile raw order events per landing date as quarantined, duplicate, superseded or kept."""
    dated_events = events.withColumn("landed_date", day_of("landed_at"))
    is_valid = is_complete(ORDER_REQUIRED)
    bronze_totals = dated_events.groupBy("landed_date").agg(
        count("*").alias("bronze_rows"),
        count_if(is_valid).alias("valid_rows"),
        count_distinct(when(is_valid, col("event_id"))).alias("valid_events"),
    )
    silver_totals = (
        get_current_orders(dated_events)
        .groupBy("landed_date")
        .agg(
            count("*").alias("kept"),
            F.sum(net_revenue()).cast("double").alias("revenue"),
        )
    )
    silver_count = coalesce("kept", lit(0))
    return bronze_totals.join(silver_totals, "landed_date", "left").select(
        "landed_date",
        "bronze_rows",
        (col("bronze_rows") - col("valid_rows")).alias("quarantined_rows"),
        (col("valid_rows") - col("valid_events")).alias("duplicate_rows"),
        (col("valid_events") - silver_count).alias("superseded_rows"),
        silver_count.alias("kept_rows"),
        coalesce("revenue", lit(0.0)).alias("kept_net_revenue"),
    )


def late_rows(
    records: DataFrame, watermark_column: str, overlap: timedelta
) -> DataFrame:
    """Count the rows a strict watermark would miss and `overlap` would recover, per landing date.

    There is one watermark per calendar day, which keeps the global window and the broadcast small.
    """
    changed_at = col(watermark_column)
    watermark = col("watermark")
    dated_records = records.select(day_of("landed_at").alias("landed_date"), changed_at)
    prior_days_window = Window.orderBy("landed_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        dated_records.groupBy("landed_date")
        .agg(F.max(changed_at).alias("latest"))
        .select(
            "landed_date", F.max("latest").over(prior_days_window).alias("watermark")
        )
    )
    is_late = changed_at <= watermark
    return (
        dated_records.join(broadcast(watermarks), "landed_date")
        .groupBy("landed_date", "watermark")
        .agg(
            count("*").alias("rows_landed"),
            count_if(changed_at.isNull()).alias("rows_without_time"),
            count_if(is_late).alias("rows_late"),
            count_if(is_late & (changed_at > watermark - overlap)).alias(
                "rows_saved_by_overlap"
            ),
        )
    )


def orphan_keys(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys in the fact tables, including nulls, that match no dimension row.

    `dimensions` maps each key column to a DataFrame of its known values. Each fact table is checked
    in one pass on the key columns it has, and its keys are aggregated before the anti join.
    """

    def unpivot_keys(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.unpivot([], columns, "key_column", "key_value")

    fact_key_counts = (
        unpivot_keys(df, [key for key in dimensions if key in df.columns])
        .groupBy(lit(name).alias("fact_name"), "key_column", "key_value")
        .agg(count("*").alias("fact_rows"))
        for name, df in facts.items()
    )
    dim_keys = reduce(
        DataFrame.union, (unpivot_keys(df, [key]) for key, df in dimensions.items())
    )
    return (
        reduce(DataFrame.union, fact_key_counts)
        .join(dim_keys.distinct(), ["key_column", "key_value"], "left_anti")
        .select("fact_name", "key_column", "key_value", "fact_rows")
    )
