"""Customer models: RFM segmentation and repeat-purchase prediction."""

from datetime import date, timedelta
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from tiermart.functions.money import cast_to_double
from tiermart.reports.customers import rfm_metrics
from tiermart.reports.sales import get_dated_orders
from tiermart.storage.scratch import pin


def segment_customers(
    orders: DataFrame, cutoff: date, n_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, frequency and spend.

    The log transform prevents a single very large account from forming its own cluster.
    """
    rfm = pin(cast_to_double(rfm_metrics(orders, cutoff), "net_revenue"))
    spend = greatest("net_revenue", lit(0.0))
    log_features = [log1p("recency_days"), log("order_count"), log1p(spend)]
    stats = rfm.agg(*(array(avg(col), stddev_pop(col)) for col in log_features)).first()
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled:
        return rfm.withColumn("segment", lit(0))
    with_features = rfm.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=n_segments, predictionCol="segment", tol=0.01, seed=0).fit(
        with_features
    )
    return model.transform(with_features).drop("features")


def _build_features_as_of(
    daily_orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build customer features as of `cutoff` and a label for ordering again within `horizon`."""
    day = F.col("order_date")
    order_count = F.col("count")
    is_prior = day < cutoff
    customers = daily_orders.groupBy("customer_id").agg(
        F.sum(when(is_prior, order_count)).alias("prior_orders"),
        F.sum(
            when(is_prior & (day >= cutoff - horizon), order_count).otherwise(0)
        ).alias("recent"),
        datediff(lit(cutoff), F.max(when(is_prior, day))).alias("recency_days"),
        datediff(lit(cutoff), F.min(day)).alias("tenure_days"),
        bool_or(~is_prior & (day < cutoff + horizon)).alias("ordered_again"),
    )
    return customers.filter(isnotnull("prior_orders"))


def repeat_purchase_backtest(
    orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Predict each customer's `probability` of ordering within `horizon` of `cutoff`.

    The result includes the actual outcome. To avoid leakage, the logistic regression is trained one
    horizon earlier and never sees orders on or after `cutoff`. If the training data has only one
    class, every customer gets the smoothed base rate.
    """
    daily_orders = pin(
        get_dated_orders(orders).groupBy("customer_id", "order_date").count()
    )
    features = [
        log1p(name)
        for name in ("prior_orders", "recent", "recency_days", "tenure_days")
    ]
    training = pin(
        _build_features_as_of(daily_orders, cutoff - horizon, horizon).select(
            array_to_vector(array(*features)).alias("features"),
            F.col("ordered_again").cast("int").alias("label"),
        )
    )

    n_examples, n_positive = training.agg(
        count("*"), count_if(F.col("label") == 1)
    ).first()
    if 0 < n_positive < n_examples:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training)
        weighted = map(mul, features, model.coefficients.toArray().tolist())
        probability = 1 / (1 + exp(-sum(weighted, lit(model.intercept))))
    else:
        probability = lit((n_positive + 1) / (n_examples + 2))
    scored = _build_features_as_of(daily_orders, cutoff, horizon).withColumn(
        "probability", probability
    )
    return scored.drop("recent", "tenure_days")
