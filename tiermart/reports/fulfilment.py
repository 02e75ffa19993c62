"""Fulfilment reports: order status transitions and delivery lead times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, when

from tiermart.functions.dates import hours_between, in_calendar
from tiermart.operators.sequences import value_changes
from tiermart.reports.sales import get_dated_orders

LEAD_TIME_PERCENTILES = {"median_days": 50, "p95_days": 95}


def status_transitions(events: DataFrame) -> DataFrame:
    """Compute the count and duration of each order status transition from raw events."""
    valid_events = events.dropna(
        subset=["order_id", "order_status", "order_updated_at"]
    )
    changes = value_changes(
        valid_events, "order_id", "order_status", "order_updated_at", "event_id"
    )
    hours = hours_between(col("from_time"), col("to_time"))
    return changes.groupBy(
        col("from_value").alias("from_status"), col("to_value").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("order_count"),
        avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def lead_times(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of order-to-delivery days per warehouse and month.

    Percentiles are derived from a histogram of whole days to avoid sorting each group's orders.
    """
    days, order_count = col("days"), col("count")
    histogram = (
        get_dated_orders(orders)
        .withColumn("days", datediff("delivery_date", "order_date"))
        .filter(in_calendar(col("delivery_date")) & (days >= 0))
        .groupBy("warehouse_id", "month_start", "days")
        .count()
    )
    window = Window.partitionBy("warehouse_id", "month_start")
    percentiles = (
        F.min(when(col("so_far") * 100 >= col("in_all") * percent, days)).alias(name)
        for name, percent in LEAD_TIME_PERCENTILES.items()
    )
    return (
        histogram.withColumns(
            {
                "so_far": F.sum(order_count).over(window.orderBy(days)),
                "in_all": F.sum(order_count).over(window),
            }
        )
        .groupBy("warehouse_id", "month_start")
        .agg(
            F.sum(order_count).alias("delivered_orders"),
            (F.sum(days * order_count) / F.sum(order_count)).alias("mean_days"),
            *percentiles,
        )
    )
