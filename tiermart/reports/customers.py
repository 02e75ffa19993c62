"""Customer reports. `orders` is standardised and deduplicated; `crm` is the full extract history.

Either table may be heavily skewed towards one customer, such as the guest checkout. Windows
partitioned by customer therefore run only on rows already reduced to one per day or month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    datediff,
    desc,
    explode,
    first,
    inline,
    isnotnull,
    lag,
    last_day,
    lead,
    length,
    lit,
    sequence,
    stack,
    struct,
    trim,
    when,
)

from tiermart.functions.dates import day_of, month_start, calendar_months_between
from tiermart.functions.money import VALUE_BUCKETS, cast_to_double, net_revenue
from tiermart.functions.text import ascii_lower, digits
from tiermart.operators.components import connected_components
from tiermart.operators.joins import as_of_join, lookup
from tiermart.operators.latest import latest_by_key, top_n_per_key
from tiermart.operators.ordering import with_quantile_scores
from tiermart.operators.totals import sum_by
from tiermart.plans.cleansing import EXTRACT_RECENCY, get_end_of_day_states
from tiermart.reports.sales import get_dated_orders
from tiermart.storage.scratch import pin

# Shorter numbers are placeholders or extensions and cannot identify a customer.
MIN_PHONE_DIGITS = 7


def customer_state_as_of_order(orders: DataFrame, crm: DataFrame) -> DataFrame:
    """Enrich orders with the customer's city and tier as of the order date, and the current tier.

    The current tier is added to every history row, including an undated sentinel row that precedes
    the first state, so a single as-of join returns both point-in-time and current values.
    """
    latest_first_window = Window.partitionBy("customer_id").orderBy(desc("known_on"))
    is_oldest = lead("known_on").over(latest_first_window).isNull()
    state = struct(
        "known_on",
        col("city").alias("city_at_order"),
        col("loyalty_tier").alias("tier_at_order"),
    )
    states = when(is_oldest, array(state, lit(None))).otherwise(array(state))
    history = (
        get_end_of_day_states(crm, "customer_id", "known_on")
        .select(
            "customer_id",
            states.alias("states"),
            first("loyalty_tier").over(latest_first_window).alias("current_tier"),
        )
        .select("customer_id", inline("states"), "current_tier")
    )
    sales = orders.select(
        "order_id",
        "customer_id",
        "order_date",
        net_revenue().cast("double").alias("net_revenue"),
    )
    return as_of_join(sales, history, ["customer_id"], "order_date", "known_on").select(
        *sales.columns,
        isnotnull("known_on").alias("known_at_order"),
        "city_at_order",
        "tier_at_order",
        "current_tier",
    )


def tier_transitions(crm: DataFrame) -> DataFrame:
    """Count loyalty tier transitions per month, skipping days with a null tier."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        get_end_of_day_states(crm, "customer_id", "day")
        .withColumnRenamed("loyalty_tier", "to_tier")
        .filter(isnotnull("to_tier"))
        .withColumn("from_tier", lag("to_tier").over(customer_window))
        .filter(col("from_tier") != col("to_tier"))
        .groupBy(month_start(col("day")).alias("month_start"), "from_tier", "to_tier")
        .agg(
            count("*").alias("moves"), count_distinct("customer_id").alias("customers")
        )
    )


def base_at_month_end(crm: DataFrame) -> DataFrame:
    """Count customers per city and tier at the end of every month that the extracts span.

    To avoid a row per customer per month, each state emits +1 for its group in the month it
    begins and -1 in the month it is superseded. A running sum of these deltas gives the count.
    """
    group_cols = ["city", "loyalty_tier"]
    month = col("month")
    monthly = crm.withColumn("month", month_start(day_of("landed_at")))
    states = latest_by_key(
        monthly, ["customer_id", "month"], EXTRACT_RECENCY
    ).withColumn(
        "superseded", lead(month).over(Window.partitionBy("customer_id").orderBy(month))
    )
    deltas = stack(lit(2), month, lit(1), col("superseded"), lit(-1))
    net_deltas = sum_by(
        states.select(*group_cols, deltas.alias("month", "joined")).filter(
            month.isNotNull()
        ),
        [*group_cols, "month"],
        ["joined"],
    )

    window = Window.partitionBy(*group_cols).orderBy(month)
    counts = net_deltas.withColumns(
        {
            "customers": F.sum("joined").over(window),
            "next_move": lead(month).over(window),
        }
    )
    last_month = monthly.select(F.max("month")).scalar()
    fill_months = calendar_months_between(
        month, coalesce(add_months("next_move", -1), last_month)
    )
    return (
        counts.filter(col("customers") > 0)
        .withColumn("steady_months", fill_months)
        .withColumn("later", explode(sequence(lit(0), "steady_months")))
        .select(
            last_day(add_months(month, "later")).alias("month_end"),
            *group_cols,
            "customers",
        )
    )


def value_milestones(
    orders: DataFrame, buckets: Sequence[tuple[str, int]] = VALUE_BUCKETS
) -> DataFrame:
    """Return the first date each customer's cumulative revenue reached each bucket's threshold."""
    daily = sum_by(
        get_dated_orders(orders).withColumn("orders", lit(1)),
        ["customer_id", "order_date"],
        ["orders", "net_revenue"],
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("order_date")
    thresholds = create_map(*(lit(part) for bucket in buckets for part in bucket))
    reached = (
        daily.select(
            "customer_id",
            col("order_date").alias("reached_date"),
            F.sum("net_revenue").over(cumulative_window).alias("running_value"),
            F.sum("orders").over(cumulative_window).alias("orders_so_far"),
        )
        .select("*", explode(thresholds).alias("clv_bucket", "threshold"))
        .filter(col("running_value") >= col("threshold"))
    )
    milestones = top_n_per_key(
        reached, ["customer_id", "clv_bucket"], [asc("reached_date")], 1, "nth"
    )
    return cast_to_double(milestones, "running_value").select(
        "customer_id", "clv_bucket", "reached_date", "running_value", "orders_so_far"
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-order month."""
    monthly = sum_by(
        get_dated_orders(orders), ["customer_id", "month_start"], ["net_revenue"]
    )
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    active_count = col("active_customers")
    cohort_size = col("cohort_size")
    return (
        monthly.withColumn("cohort_month", cohort_month)
        .withColumn(
            "months_since",
            calendar_months_between(col("cohort_month"), col("month_start")),
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        # The whole cohort is active in its first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max(active_count).over(Window.partitionBy("cohort_month"))
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size,
            active_count,
            (active_count / cohort_size).alias("retention"),
            col("net_revenue").cast("double").alias("net_revenue"),
        )
    )


def rfm_metrics(orders: DataFrame, before: date) -> DataFrame:
    """Compute each customer's recency, frequency and spend from orders before the given date."""
    return (
        get_dated_orders(orders)
        .filter(col("order_date") < before)
        .groupBy("customer_id")
        .agg(
            datediff(lit(before), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )


def rfm_scores(orders: DataFrame, before: date) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend. Ties get the same score."""
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("net_revenue"),
    }
    scored = with_quantile_scores(pin(rfm_metrics(orders, before)), measures, levels=5)
    return cast_to_double(scored, "net_revenue")


def identity_groups(crm: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared email addresses or phone numbers.

    Accounts that share a contact are linked to their minimum customer id instead of pairwise, so
    the edge count stays linear in the number of accounts even if thousands share one address.
    """
    email = col("email")
    phone = digits(col("phone"))
    match_keys = array(
        when(email.contains("@"), ascii_lower(trim(email))),
        when(length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    contacts = pin(
        crm.select("customer_id", explode(match_keys).alias("contact"))
        .dropna()
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(contacts, shared_contacts, ["contact"])
    components = connected_components(edges, "customer_id", "first_holder")

    sizes = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("others")
    )
    members = (
        crm.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select("customer_id", coalesce("component", "customer_id").alias("group_id"))
    )
    return lookup(members, sizes, ["group_id"], computed=True).select(
        "customer_id", "group_id", (coalesce("others", lit(0)) + 1).alias("group_size")
    )
