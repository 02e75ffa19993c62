"""Tests for the models: holdout accuracy and absence of target leakage."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import dataset, collect_sorted_rows
from tiermart.learning import anomalies, categories, customers
from tiermart.plans.cleansing import get_current_orders
from tiermart.session import create_literal_df


def test_category_prediction_ignores_case_and_holdout_labels(spark):
    catalogue = {
        "1": ("red kite", "Toys"),
        "2": ("steel pan", "Kitchen"),
        "3": ("steel pot", "Kitchen"),
        "held": ("RED KITE", "Secret"),
        "nameless": (None, None),
    }
    rows = (
        {"product_id": k, "product_name": n, "category": c}
        for k, (n, c) in catalogue.items()
    )
    products_df = dataset(spark, "product_catalogue", *rows)
    predictions_df = categories.predict_categories(
        products_df, col("product_id") == "held"
    )
    predictions = dict(
        predictions_df.select("product_id", "predicted_category").collect()
    )
    assert (predictions["held"], predictions["nameless"]) == ("Toys", "Kitchen")


def test_only_injected_anomalies_are_flagged(spark):
    events = []
    for day in (day for day in range(30) if day not in (23, 24)):
        landed_at = datetime(2023, 6, 1, 17, 30) + timedelta(day)
        for n in range({0: 200, 12: 4}.get(day, 60 + day % 4)):
            events.append(
                {
                    "landed_at": landed_at,
                    "quantity": None if n == 0 or (day == 16 and n % 2) else 1,
                    "order_updated_at": landed_at
                    - timedelta(hours=50 if day == 20 else 5),
                }
            )
    metrics_df = anomalies.compute_load_metrics(
        dataset(spark, "order_events", *events), "order_updated_at"
    )

    flagged_df = anomalies.detect_load_anomalies({"orders": metrics_df}).where(
        "is_anomaly"
    )

    assert collect_sorted_rows(flagged_df, "landed_date", "metric") == [
        (date(2023, 6, 1), "rows"),
        (date(2023, 6, 13), "rows"),
        (date(2023, 6, 17), "null_rate:quantity"),
        (date(2023, 6, 21), "late_rate"),
        (date(2023, 6, 26), "days_since_last_load"),
    ]


def test_rate_undetectable_in_small_loads_is_not_flagged_in_large_load(spark):
    loads = [(date(2023, 6, day), 50, [("late_rate", 0.0)]) for day in range(1, 10)]
    loads.append((date(2023, 6, 10), 10_000, [("late_rate", 0.004)]))
    metrics_df = create_literal_df(
        spark, loads, "landed_date date, rows bigint, rates map<string,double>"
    )
    flagged_df = anomalies.detect_load_anomalies({"crm": metrics_df}).where(
        "is_anomaly"
    )
    assert collect_sorted_rows(flagged_df, "metric") == [("rows",)]
