"""Daily dispatch forecasting for reorder planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    get,
    greatest,
    lit,
    try_divide,
)

from tiermart.operators.totals import sum_by
from tiermart.plans.cleansing import STOCK_KEY, STOCK_POSITION
from tiermart.storage.scratch import pin

# Exponential decay: an observation's weight halves after this many days.
HALF_LIFE_DAYS = 14


def dispatch_backtest(stock: DataFrame, cutoff: date) -> DataFrame:
    """Forecast dispatch per stock snapshot from `cutoff` on, with actuals and a mean baseline.

    The forecast is the stock position's level times a weekday seasonal factor. The seven factors
    are pooled across all positions, which stabilises them for slow-moving items. The level is the
    position's deseasonalised, exponentially weighted dispatch. Both are computed from sums, so no
    per-key model is fitted.
    """
    day = col("snapshot_date")
    units = col("units_dispatched")
    stock = stock.withColumn("weekday", F.weekday(day))
    weight = F.pow(0.5, datediff(lit(cutoff), day) / HALF_LIFE_DAYS)
    measures = {
        "days": lit(1),
        "units": units,
        "weight": weight,
        "weighted_units": weight * units,
    }
    history = stock.filter(day < cutoff).withColumns(measures)
    by_position = Window.partitionBy(*STOCK_POSITION)
    weekday_totals = pin(
        sum_by(history, [*STOCK_POSITION, "weekday"], list(measures)).withColumn(
            "mean", F.sum("units").over(by_position) / F.sum("days").over(by_position)
        )
    )

    ratio_to_mean = try_divide(F.sum("units"), F.sum(col("mean") * col("days")))
    factors = dict(
        weekday_totals.groupBy("weekday")
        .agg(ratio_to_mean.alias("factor"))
        .dropna()
        .collect()
    )
    factor = get(lit([factors.get(weekday, 1.0) for weekday in range(7)]), "weekday")
    levels = weekday_totals.groupBy(*STOCK_POSITION).agg(
        F.max("mean").alias("baseline_units"),
        try_divide(F.sum("weighted_units"), F.sum(col("weight") * factor)).alias(
            "level"
        ),
    )

    forecast = greatest(coalesce("level", "baseline_units") * factor, lit(0.0))
    return (
        stock.filter(day >= cutoff)
        .join(levels, list(STOCK_POSITION))
        .select(*STOCK_KEY, units, "baseline_units", forecast.alias("forecast_units"))
    )
