"""Sales reports. `orders` is standardised and deduplicated; `products` has one row per id."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile_approx,
    sequence,
    substring,
    try_divide,
    when,
)

from tiermart.functions.dates import in_calendar, month_start, strict_date
from tiermart.functions.money import cast_to_double, net_revenue
from tiermart.operators.joins import as_of_join, lookup, lookup_all
from tiermart.operators.latest import top_n_per_key
from tiermart.operators.ordering import compute_running_totals
from tiermart.operators.profiling import distinct_sketch, fingerprint
from tiermart.operators.snapshots import diff_snapshots
from tiermart.operators.totals import sum_by
from tiermart.operators.validation import is_complete
from tiermart.plans.cleansing import ORDER_REQUIRED, get_end_of_day_states
from tiermart.plans.dimensions import PRODUCT

# A product gets the first class whose cutoff exceeds the revenue share of higher-ranked products.
ABC_CLASSES = (("A", 80), ("B", 95))
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders dated within the calendar range, adding `month_start` and `net_revenue`."""
    day = col("order_date")
    return orders.filter(in_calendar(day)).withColumns(
        {"month_start": month_start(day), "net_revenue": net_revenue()}
    )


def _select_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category")


def _with_category(
    df: DataFrame, products: DataFrame, *columns: Column | str
) -> DataFrame:
    projected = df.select("product_id", *columns)
    return lookup(
        projected, _select_categories(products), ["product_id"], computed=True
    )


def region_category_rollup(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate revenue, units, orders and buyers by region and category, with subtotals and total.

    `grain` distinguishes a subtotal's null from an unknown region or category. Orders are
    pre-aggregated per buyer before the cube expands them into its four grouping sets.
    """
    id_cols = ["customer_id", "product_id", "warehouse_id"]
    enriched_orders = lookup_all(
        orders.select(*id_cols, "quantity", net_revenue().alias("net")),
        (_select_categories(products), ["product_id"]),
        (warehouses.select("warehouse_id", "region"), ["warehouse_id"]),
        computed=True,
    )
    buyer_totals = enriched_orders.groupBy("region", "category", "customer_id").agg(
        F.sum("net").alias("net"),
        F.sum("quantity").alias("units"),
        count("*").alias("n"),
    )
    grains = lit(["region_category", "region", "category", "total"])
    measures = {
        "net_revenue": F.sum("net").cast("double"),
        "units_sold": F.sum("units"),
        "order_count": F.sum("n"),
        "customer_count": count_distinct("customer_id"),
    }
    return (
        buyer_totals.cube("region", "category")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", "region", "category", *measures)
    )


def top_products(orders: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by net revenue for each month and category."""
    monthly = (
        get_dated_orders(orders)
        .groupBy("month_start", "product_id")
        .agg(
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("quantity").alias("units_sold"),
        )
        .join(
            products.select("product_id", "category", "product_name"),
            "product_id",
            "left",
        )
    )
    sort_order = [desc("net_revenue"), asc("product_id")]
    ranked = top_n_per_key(
        monthly, ["month_start", "category"], sort_order, top_n, "sales_rank"
    )
    return cast_to_double(ranked, "net_revenue").select(
        "month_start",
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        "net_revenue",
        "units_sold",
    )


def daily_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily, 7-day and month-to-date revenue per category, zero-filling days between orders.

    The windows run over daily aggregates, so each partition has at most one row per calendar day.
    """
    daily = (
        _with_category(get_dated_orders(orders), products, "order_date", "net_revenue")
        .groupBy("category", "order_date")
        .agg(count("*").alias("order_count"), F.sum("net_revenue").alias("net_revenue"))
    )
    next_sale_date = lead("order_date").over(
        Window.partitionBy("category").orderBy("order_date")
    )
    day = col("full_date")
    gap_filled = (
        daily.withColumn("quiet_until", coalesce(next_sale_date - 1, "order_date"))
        .withColumn("full_date", explode(sequence("order_date", "quiet_until")))
        .select(
            "category",
            day,
            *(
                when(day == col("order_date"), col(name)).otherwise(0).alias(name)
                for name in ("order_count", "net_revenue")
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("category").orderBy(day).rowsBetween(-6, Window.currentRow)
    )
    month_to_date_window = Window.partitionBy("category", month_start(day)).orderBy(day)
    totals = {
        "revenue_7_days": F.sum("net_revenue").over(rolling_window),
        "revenue_month_to_date": F.sum("net_revenue").over(month_to_date_window),
    }
    return cast_to_double(gap_filled.withColumns(totals), "net_revenue", *totals)


def revenue_vs_list_price(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare each product's net revenue with revenue at the list price as of the order date."""
    daily = sum_by(
        get_dated_orders(orders).withColumn("orders", lit(1)),
        ["product_id", "order_date"],
        ["orders", "quantity", "net_revenue"],
    )
    prices = get_end_of_day_states(catalogue, "product_id", "listed_on").select(
        "product_id", "listed_on", "unit_price_standard"
    )
    price = col("unit_price_standard")
    measures = {
        "priced_orders": when(price.isNotNull(), col("orders")),
        "unpriced_orders": when(price.isNull(), col("orders")),
        "list_revenue": when(price.isNotNull(), col("quantity") * price),
        "net_revenue": when(price.isNotNull(), col("net_revenue")),
    }
    product_totals = (
        as_of_join(
            daily,
            prices,
            ["product_id"],
            "order_date",
            "listed_on",
            one_row_per_day=True,
        )
        .groupBy("product_id")
        .agg(
            *(
                F.sum(measure.otherwise(0)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    return cast_to_double(product_totals, "list_revenue", "net_revenue")


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("net_revenue")
    cumulative = col("cumulative")
    product_revenue = orders.groupBy("product_id").agg(
        F.sum(net_revenue()).alias("net_revenue")
    )
    ranked, grand_totals = compute_running_totals(
        product_revenue.filter(revenue > 0),
        [revenue.desc(), asc("product_id")],
        {"revenue_rank": lit(1), "cumulative": revenue},
    )
    total = lit(grand_totals["cumulative"])
    preceding_sum = cumulative - revenue
    classes = (
        when(preceding_sum * 100 < total * percent, name)
        for name, percent in ABC_CLASSES
    )
    return ranked.select(
        "product_id",
        revenue.cast("double").alias("net_revenue"),
        "revenue_rank",
        try_divide(cumulative.cast("double"), total.cast("double")).alias(
            "cumulative_share"
        ),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def estimated_buyers(events: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers per category and month, and for the period 'all'.

    Duplicates don't affect an HLL sketch, so raw events need no deduplication. The monthly sketches
    are merged for 'all' to avoid scanning the events twice.
    """
    valid_events = events.filter(
        is_complete(ORDER_REQUIRED) & strict_date(col("order_date")).isNotNull()
    )
    hashed_ids = (fingerprint(name).alias(name) for name in ("order_id", "customer_id"))
    monthly_sketches = (
        _with_category(valid_events, products, "order_date", *hashed_ids)
        .groupBy("category", substring("order_date", 1, 7).alias("month"))
        .agg(
            count("*").alias("event_rows"),
            distinct_sketch("order_id").alias("orders"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("category", "period")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("orders_estimate"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


def order_value_quantiles(
    orders: DataFrame,
    products: DataFrame,
    quantiles: Mapping[str, float] = ORDER_VALUE_QUANTILES,
) -> DataFrame:
    """Estimate net order value quantiles per category, with at most 0.05% relative rank error."""
    estimates = percentile_approx("net", list(quantiles.values()), 2000)
    return (
        _with_category(orders, products, net_revenue().cast("double").alias("net"))
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def catalogue_changes(catalogue: DataFrame) -> DataFrame:
    """Return the products added, changed or removed in each full catalogue extract."""
    changes = diff_snapshots(
        catalogue, "landed_at", PRODUCT.key, PRODUCT.attributes, "record_id"
    )
    return changes.select(
        "landed_at",
        "product_id",
        "change_type",
        col("old.category").alias("old_category"),
        col("new.category").alias("new_category"),
        col("old.unit_price_standard").alias("old_price"),
        col("new.unit_price_standard").alias("new_price"),
    )
