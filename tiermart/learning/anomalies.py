"""Anomaly detection on daily load metrics for each source system."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    map_concat,
    map_from_arrays,
    percentile,
    sqrt,
    struct,
    when,
)

from tiermart.functions.dates import day_of

# Number of preceding loads in the baseline. If there are too few, the following loads are used.
BASELINE_LOADS = 28
MIN_BASELINE_LOADS = 7
# A row is late if it lands more than this long after its change timestamp.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_load_metrics(
    records: DataFrame, changed_at_col: str | None = None
) -> DataFrame:
    """Compute a source's row count (`rows`) and `rates` per `landed_date` in a single pass.

    `rates` is a map with a 'null_rate:<column>' entry per column, plus 'late_rate' if
    `changed_at_col` names a change timestamp column.
    """
    checks = {
        f"null_rate:{name}": isnull(name)
        for name in records.columns
        if name != "landed_at"
    }
    if changed_at_col:
        deadline = col(changed_at_col).cast("timestamp_ntz") + LATE_ARRIVAL_THRESHOLD
        checks["late_rate"] = col("landed_at") > deadline
    rates = (count_if(check) / count("*") for check in checks.values())
    return records.groupBy(day_of("landed_at").alias("landed_date")).agg(
        count("*").alias("rows"),
        map_from_arrays(lit(list(checks)), array(*rates)).alias("rates"),
    )


def _baseline_stats(window: WindowSpec) -> Column:
    """Return a metric's `quartiles` and `mean_rows` over `window`, or null with too few loads."""
    quartiles = percentile("observed", [0.25, 0.5, 0.75]).over(window)
    stats = struct(
        quartiles.alias("quartiles"), avg("rows").over(window).alias("mean_rows")
    )
    return when(count("*").over(window) >= MIN_BASELINE_LOADS, stats)


def detect_load_anomalies(
    loads: Mapping[str, DataFrame], threshold: float = 5.0
) -> DataFrame:
    """Compare each load metric with its source's baseline and flag outliers.

    `loads` maps each source name to its `compute_load_metrics` output. `usual` is the rolling
    median of the preceding loads, so it tracks growth and is robust to earlier incidents.
    `deviation` is a robust z-score. Its scale is estimated from the baseline's interquartile range,
    floored at the sampling noise expected for loads of these sizes.
    """
    all_loads = reduce(
        DataFrame.unionByName,
        (df.withColumn("source_system", lit(name)) for name, df in loads.items()),
    )
    by_source = Window.partitionBy("source_system").orderBy("landed_date")
    counts = create_map(lit("rows"), "rows", lit("days_since_last_load"), "pause")
    metrics = (
        all_loads.withColumn(
            "pause", datediff("landed_date", lag("landed_date").over(by_source))
        )
        .select("*", explode(map_concat(counts, "rates")).alias("metric", "observed"))
        .filter(isnotnull("observed"))
    )

    series = Window.partitionBy("source_system", "metric").orderBy("landed_date")
    preceding = series.rowsBetween(-BASELINE_LOADS, -1)
    following = series.rowsBetween(1, BASELINE_LOADS)
    q1, median, q3 = (col("habit.quartiles")[index] for index in range(3))
    row_count = least("rows", "habit.mean_rows")
    metric = col("metric")
    noise_floor = (
        when(metric == "rows", sqrt(median))
        .when(metric == "days_since_last_load", median / 10)
        .otherwise(sqrt(row_count * median * (1 - median) + 1) / row_count)
    )
    deviation = (col("observed") - median) / greatest(
        (q3 - q1) / _NORMAL_IQR, noise_floor
    )
    return metrics.withColumn(
        "habit", coalesce(_baseline_stats(preceding), _baseline_stats(following))
    ).select(
        "source_system",
        "landed_date",
        metric,
        "observed",
        median.alias("usual"),
        deviation.alias("deviation"),
        coalesce(F.abs(deviation) > threshold, lit(False)).alias("is_anomaly"),
    )
