"""Stock reports. `stock` has one row per product, warehouse and day, which bounds window sizes."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    unix_date,
    when,
)

from tiermart.functions.dates import month_start
from tiermart.operators.joins import as_of_join, lookup
from tiermart.operators.totals import sum_by
from tiermart.plans.cleansing import STOCK_KEY, STOCK_POSITION
from tiermart.plans.facts import stock_vs_threshold
from tiermart.reports.sales import get_dated_orders
from tiermart.storage.scratch import pin


def _daily_stock_window() -> WindowSpec:
    return Window.partitionBy(*STOCK_POSITION).orderBy("snapshot_date")


def stock_below_threshold(stock: DataFrame, demand_days: int = 28) -> DataFrame:
    """Return positions whose latest snapshot is below the reorder threshold, with days of cover."""
    window = Window.partitionBy(*STOCK_POSITION)
    age = col("age")
    recent_dispatch = when(age < demand_days, col("units_dispatched"))
    demand = col("mean_daily_dispatch")
    available = greatest("stock_on_hand", lit(0))
    return (
        stock.withColumn(
            "age", datediff(F.max("snapshot_date").over(window), "snapshot_date")
        )
        .withColumn("mean_daily_dispatch", avg(recent_dispatch).over(window))
        .filter((age == 0) & (stock_vs_threshold() < 0))
        .select(
            *STOCK_KEY,
            "stock_on_hand",
            "reorder_threshold",
            (-stock_vs_threshold()).alias("shortfall"),
            demand,
            when(demand > 0, available / demand).alias("days_of_cover"),
        )
    )


def stockout_periods(stock: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock days, flagging those followed by an in-stock day."""
    day = col("snapshot_date")
    return (
        stock.withColumn(
            "counted_next", lead(day).over(_daily_stock_window()).eqNullSafe(day + 1)
        )
        .filter(col("stock_on_hand") <= 0)
        # Gaps and islands: date minus row number is constant across consecutive daily snapshots.
        .withColumn("spell", unix_date(day) - row_number().over(_daily_stock_window()))
        .groupBy(*STOCK_POSITION, "spell")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            count("*").cast("int").alias("spell_days"),
            bool_and("counted_next").alias("restocked"),
        )
        .drop("spell")
    )


def balance_discrepancies(stock: DataFrame) -> DataFrame:
    """Return snapshots that don't equal the previous day's stock plus receipts minus dispatches."""
    day = col("snapshot_date")
    on_hand = col("stock_on_hand")
    expected = col("expected_stock")
    has_previous_day = lag(day).over(_daily_stock_window()) == day - 1
    opening = when(has_previous_day, lag(on_hand).over(_daily_stock_window())).cast(
        "bigint"
    )
    closing = opening + col("units_received") - col("units_dispatched")
    return (
        stock.withColumn("expected_stock", closing)
        .filter(on_hand != expected)
        .select(
            *STOCK_KEY,
            on_hand,
            expected,
            (on_hand - expected).alias("unexplained_units"),
        )
    )


def daily_valuation(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Value each warehouse's stock at list price on every date that has any snapshot.

    Missing snapshots are forward-filled without generating rows for them: each snapshot contributes
    its delta from the position's previous one, and a running sum gives the warehouse total.
    """
    day = col("snapshot_date")
    on_hand = col("stock_on_hand").cast("bigint")
    previous_on_hand = lag(on_hand).over(_daily_stock_window())
    deltas = stock.select(
        *STOCK_KEY,
        lit(1).alias("counted"),
        previous_on_hand.isNull().cast("int").alias("products"),
        (on_hand - coalesce(previous_on_hand, lit(0))).alias("stock_units"),
    )
    prices = products.select("product_id", "unit_price_standard")
    priced = lookup(deltas, prices, ["product_id"], computed=True).withColumn(
        "stock_value", col("stock_units") * coalesce("unit_price_standard", lit(0))
    )
    measure_cols = ["products", "stock_units", "stock_value"]
    daily = pin(
        sum_by(priced, ["warehouse_id", "snapshot_date"], ["counted", *measure_cols])
    )

    warehouse_window = Window.partitionBy("warehouse_id").orderBy(day)
    next_date = col("next_count")
    valuation_date = col("valuation_date")
    fill_dates = F.filter(
        "all_days", lambda d: (d >= day) & (next_date.isNull() | (d < next_date))
    )
    counted_products = when(valuation_date == day, col("counted")).otherwise(0)
    return (
        daily.withColumns(
            {name: F.sum(name).over(warehouse_window) for name in measure_cols}
        )
        .withColumn("next_count", lead(day).over(warehouse_window))
        .withColumn("all_days", daily.select(collect_set(day)).scalar())
        .withColumn("valuation_date", explode(fill_dates))
        .select(
            "warehouse_id",
            valuation_date,
            "products",
            (col("products") - counted_products).alias("carried_products"),
            "stock_units",
            col("stock_value").cast("double").alias("stock_value"),
        )
    )


def ordered_and_dispatched(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Aggregate units ordered, units dispatched and mean stock per product, warehouse and month.

    The two fact tables are unioned and aggregated instead of joined, to avoid join fan-out.
    """
    keys = [*STOCK_POSITION, "month_start"]
    order_quantities = get_dated_orders(orders).select(*keys, "quantity")
    snapshots = stock.withColumn(
        "month_start", month_start(col("snapshot_date"))
    ).select(*keys, "units_dispatched", "stock_on_hand")
    return (
        order_quantities.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            coalesce(F.sum("quantity"), lit(0)).alias("units_ordered"),
            coalesce(F.sum("units_dispatched"), lit(0)).alias("units_dispatched"),
            avg("stock_on_hand").alias("avg_stock"),
        )
    )


def orders_short_of_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Return orders that exceed the warehouse's latest closing stock before the order date."""
    quantity = col("quantity")
    available = greatest("stock_on_hand", lit(0))
    demand = (
        get_dated_orders(orders)
        .filter((quantity > 0) & isnotnull("warehouse_id"))
        .select("order_id", *STOCK_POSITION, "order_date", quantity)
    )
    snapshots = stock.select(*STOCK_KEY, "stock_on_hand")
    return (
        as_of_join(
            demand,
            snapshots,
            STOCK_POSITION,
            "order_date",
            "snapshot_date",
            same_day=False,
        )
        .filter(quantity > col("stock_on_hand"))
        .withColumn("units_short", quantity.cast("bigint") - available)
    )
