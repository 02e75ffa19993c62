"""Tests for the Silver loads and the serving warehouse's schema validation."""

from datetime import date, datetime
from decimal import Decimal

from tests.awkward_data import write_datasets
from tests.support import DEFAULT_ROWS, dataset, collect_sorted_rows, work_done
from tiermart.functions.dates import timestamp_literal
from tiermart.operators.conform import Field, conform_to_schema
from tiermart.plans import silver
from tiermart.plans.cleansing import get_current_orders
from tiermart.plans.currency import convert_to_dollars
from tiermart.plans.run import Run
from tiermart.queries.gold import kpi_monthly_revenue_at_daily_rates
from tiermart.reports.quality import order_rule_failures
from tiermart.schemas import get_dataset_schema
from tiermart.session import create_literal_df

RUN = Run.on(date(2024, 1, 1), "night")
LATER = datetime(2023, 6, 2)


def test_incomplete_update_is_quarantined_without_overwriting_order(
    spark, lake, caplog
):
    events = dataset(
        spark,
        "order_events",
        {},
        {"order_status": None, "order_date": "soon", "unit_price": Decimal("0.01")},
        {"order_updated_at": LATER, "quantity": None, "customer_id": None},
    )
    products = dataset(spark, "product_catalogue", {})

    reports = {silver.load_orders(lake, events, products, RUN) for _ in range(2)}

    assert reports == {
        silver.LoadReport(3, rows_valid=2, rows_quarantined=1, rows_written=1)
    }
    assert "1 new records lack a mandatory field" in caplog.text
    columns = [
        "event_id",
        "order_date",
        "order_status",
        "discount",
        "unit_price_usd",
        "category",
    ]
    assert collect_sorted_rows(lake.silver("orders").read(), *columns) == [
        (2, None, "UNKNOWN", 0, Decimal("0.0127"), "Toys")
    ]
    assert collect_sorted_rows(
        lake.quarantine("orders").read(), "missing_fields", "quarantine_ts"
    ) == [("customer_id,quantity", RUN.started_at)]


def test_existing_rejects_keep_timestamp_and_do_not_warn_again(spark, lake, caplog):
    products = dataset(spark, "product_catalogue")
    for day, reject_count, expected_warning in (
        (1, 2, "2 new"),
        (2, 2, ""),
        (3, 3, "1 new"),
    ):
        caplog.clear()
        events = dataset(spark, "order_events", *[{"quantity": None}] * reject_count)
        bronze_df = events.withColumn("ingestion_timestamp", timestamp_literal(LATER))
        silver.load_orders(
            lake, bronze_df, products, Run.on(date(2024, 1, day), "night")
        )
        warnings = (
            record.message[:5]
            for record in caplog.records
            if record.levelname == "WARNING"
        )
        assert "".join(warnings) == expected_warning
    assert set(
        collect_sorted_rows(lake.quarantine("orders").read(), "quarantine_ts")
    ) == {(LATER,)}


def test_batch_merge_is_idempotent_for_orders(spark, lake):
    silver.merge_order_batch(
        lake, dataset(spark, "order_events", {}, {"order_id": "O2"}), RUN
    )
    batch = dataset(
        spark,
        "order_events",
        {"event_id": 3, "order_updated_at": LATER},
        {"event_id": 4, "order_id": "O2", "order_updated_at": None},
        {"event_id": 5, "order_id": None},
    )
    for run_id in ("next", "next", "resent"):
        orders = silver.merge_order_batch(lake, batch, Run(run_id, RUN.started_at))
        assert collect_sorted_rows(orders, "order_id", "event_id") == [
            ("O1", 3),
            ("O2", 2),
        ]
    assert collect_sorted_rows(lake.quarantine("order_batches").read(), "event_id") == [
        (5,),
        (5,),
    ]


def test_merge_reads_only_affected_buckets(spark, lake):
    initial_events = dataset(
        spark, "order_events", *({"order_id": f"O{n}"} for n in range(1, 801))
    )
    silver.merge_order_batch(lake, initial_events, RUN)
    update = dataset(
        spark, "order_events", {"event_id": 900, "order_updated_at": LATER}
    )
    with work_done(spark) as metrics:
        orders = silver.merge_order_batch(lake, update, Run("next", RUN.started_at))
    assert 0 < metrics.rows_read < 400
    assert collect_sorted_rows(orders.groupBy("merge_action").count()) == [
        ("untouched", 799),
        ("updated", 1),
    ]
    assert collect_sorted_rows(
        orders.filter("event_id != previous_event_id"), "previous_event_id"
    ) == [(1,)]


def test_fx_rate_is_effective_until_next_rate(spark):
    quotes = [
        ("EUR", date(2023, 6, day), rate) for day, rate in ((2, 2), (5, None), (7, 3))
    ]
    rates = create_literal_df(spark, quotes, get_dataset_schema("fx_rates"))
    orders = [
        {"order_id": str(day), "order_date": f"2023-06-0{day}", "currency": " eur"}
        for day in (0, 1, 2, 6, 7, 9)
    ]
    converted_df = convert_to_dollars(
        get_current_orders(dataset(spark, "order_events", *orders)), rates
    )
    prices = dict(converted_df.select("order_id", "unit_price_usd").collect())
    assert prices == {"0": None, "1": None, "2": 20, "6": 20, "7": 30, "9": 30}


def test_daily_rates_keep_precision_and_orders_without_rate_are_counted(
    spark, tmp_path
):
    order = {
        **DEFAULT_ROWS["order_events"],
        "unit_price": Decimal("0.01"),
        "quantity": 1000,
    }
    rate = {
        "currency": "GBP",
        "rate_date": date(2023, 1, 2),
        "rate_to_usd": Decimal("1.234567"),
    }
    order_without_rate = {"event_id": 2, "order_id": "O2", "currency": "CAD"}
    orders = [order | {"event_id": 1}, order | order_without_rate]
    data = write_datasets(tmp_path, {"order_events": orders, "fx_rates": [rate]})
    columns = "total_net_revenue", "order_count", "unvalued_orders"
    assert collect_sorted_rows(
        kpi_monthly_revenue_at_daily_rates(spark, data), *columns
    ) == [(12.34567, 2, 1)]


def test_alerts_only_when_failure_rate_exceeds_threshold(spark):
    rows = [{"quantity": None, "order_date": ""}, {"quantity": None}, {}, {}]
    report = order_rule_failures(
        dataset(spark, "order_events", *rows), tolerated_rate=0.25
    )
    alerts = {row.rule_name for row in report.collect() if row.alert}
    assert alerts == {"null_quantity", "missing_mandatory_field", "null_discount"}


def test_reject_reason_is_first_violated_constraint(spark):
    fields = [
        Field("name", "string", max_length=2),
        Field("key", "int", if_null="missing_key"),
        Field("amount", "decimal(3,2)", default=0),
    ]
    input_rows = [
        ("a😀", 1, Decimal("-1.005")),
        ("b", 1, None),
        ("c  ", None, Decimal("99")),
        ("d", None, Decimal("99")),
        ("e", 1, Decimal("9.995")),
        ("f", 2**31, Decimal("1")),
    ]
    df = create_literal_df(
        spark, input_rows, "name string, key bigint, amount decimal(9,3)"
    )
    assert collect_sorted_rows(conform_to_schema(df, fields)) == [
        ("a😀", 1, Decimal("-1.01"), None),
        ("b", 1, 0, None),
        ("c  ", None, None, "too_long"),
        ("d", None, None, "missing_key"),
        ("e", 1, None, "overflow"),
        ("f", None, 1, "overflow"),
    ]
