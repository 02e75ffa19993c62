"""Small random datasets with nulls, ties, duplicates, skewed keys and extreme values.

All data is synthetic, including the contact details and the malformed text.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiermart.schemas import DATASETS, STOCK_FIELDS, to_ddl

INT_MAX = 2**31 - 1
CUSTOMERS = (
    ["C0"] * 12 + [f"C{n}" for n in range(1, 22)] + ["c1", "C1 ", "", "Ｃ", "😀"]
)
PRODUCTS = ["P0"] * 6 + [f"P{n}" for n in range(1, 13)] + ["p1", ""]
WAREHOUSES = ["W1", "W1", "W2", "W3", "w1"]
CITIES = ["Aby", "Aby", "Bru", "aby", "x" * 101, None]
TIERS = ["Starter", "Plus", "Plus", "Plus ", None]
PRICES = ["10.00", "19.99", "0.50", "400.00", "0"] * 9 + ["99999999.99"]
STATUSES = ["PLACED", "PLACED", "SHIPPED", "DELIVERED", "placed", "S" * 51]
HOURS_EARLIER = [0, 0, 1, 30, 72, 40000]
LOAD_TIMESTAMPS = [
    datetime(2023, 1, 5, 17, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2023, 7, 1, 17, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 6, 17, 30),
    datetime(2023, 12, 1),
    datetime(2023, 12, 15, 17, 30),
    datetime(2023, 12, 30, 17, 30),
    datetime(2024, 1, 2, 17, 30),
]
BAD_DATES = [
    *("", "n/a", "2023-02-30", "2023-2-3", "0000-01-01", "0000-00-00", "2023-06-01\n"),
    *(" 2023-06-01", "01/06/2023", "31/02/2023", "20230601", "2023-06-01T09:00:00"),
    *(
        "2023-06-01T24:00:00",
        "1970-01-01",
        "2031-01-01",
        "2030-12-31",
        "9999-12-31",
        "0001-01-01",
    ),
]


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
    rng.shuffle(rows)
    return rows


def _with_nulls(rng, row, null_rate=0.04):
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _random_date_string(rng):
    if rng.random() < 0.15:
        return rng.choice(BAD_DATES)
    return (
        rng.choice(LOAD_TIMESTAMPS).date() + timedelta(rng.randint(-2, 8))
    ).isoformat()


def _random_order_event(rng, event_id):
    fields = {
        "order_id": rng.choice(
            ["O0", "O" * 51] + [f"O{rng.randrange(200)}" for _ in range(6)]
        ),
        "customer_id": rng.choice(CUSTOMERS + ["stranger"]),
        "product_id": rng.choice(PRODUCTS + ["unlisted"]),
        "warehouse_id": rng.choice(WAREHOUSES + ["W9"]),
        "order_date": _random_date_string(rng),
        "delivery_date": _random_date_string(rng),
        "quantity": rng.choice([1, 1, 1, 2, 2, 5, 40, 0, -3]),
        "unit_price": Decimal(rng.choice(PRICES)),
        "currency": rng.choice(["GBP", "GBP", "USD", "EUR", " eur", "usd ", "XTS", ""]),
        "discount": Decimal(rng.choice(["0", "0", "0.10", "0.33", "1.00", "5.00"])),
        "order_status": rng.choice(STATUSES),
        "order_note": rng.choice(
            [None, "", "a@b.example\n10.0.0.1", "😀 555-010-0199", "1" * 16]
        ),
        "order_updated_at": rng.choice(LOAD_TIMESTAMPS)
        - timedelta(hours=rng.choice(HOURS_EARLIER)),
    }
    return {"event_id": event_id, **_with_nulls(rng, fields)}


def _random_inventory_snapshot(rng):
    fields = {
        "product_id": rng.choice(["P0", "P0", "P1", "P2", "unlisted"]),
        "warehouse_id": rng.choice(WAREHOUSES),
        "snapshot_date": date(2023, 12, 11)
        + timedelta(rng.choice([-30, -16, *range(12)])),
        "stock_on_hand": rng.choice([0, 0, -2, 1, 3, 50] * 9 + [INT_MAX, -INT_MAX]),
        "reorder_threshold": rng.choice([0, 3, 10, 10]),
        "units_received": rng.choice([0, 0, 3, INT_MAX]),
        "units_dispatched": rng.choice([0, 0, 1, 3, -1]),
    }
    return _with_nulls(rng, fields)


def _random_customer_attributes(rng):
    return {
        "customer_name": rng.choice(["Ann", "Ann", "Bo", "é" * 200, "😀" * 201, None]),
        "email": rng.choice(
            [None, "none", "none", f" A{rng.randrange(200)}@mail.example"]
        ),
        "city": rng.choice(CITIES),
        "loyalty_tier": rng.choice(TIERS),
    }


def _random_crm_record(rng):
    return {
        "customer_id": rng.choice(CUSTOMERS),
        **_random_customer_attributes(rng),
        "phone": rng.choice(
            [None, "0", "123456", "0", f"555-{rng.randrange(150):04d}"]
        ),
        "updated_at": rng.choice([*LOAD_TIMESTAMPS, datetime(2020, 1, 1), None]),
    }


def _random_customer_version(rng):
    start_date = date(2022, 1, 1) + timedelta(rng.randrange(6))
    return {
        "customer_sk": rng.randrange(300),
        "customer_id": rng.choice(CUSTOMERS + ["gone"] * 2),
        **_random_customer_attributes(rng),
        "start_date": start_date,
        "end_date": rng.choice([None, start_date + timedelta(rng.randint(-1, 3))]),
        "is_current": rng.random() < 0.6,
    }


def _random_product(rng):
    fields = {
        "product_name": rng.choice(
            ["red kite", "RED KITE", "steel pan", "", "n" * 301]
        ),
        "category": rng.choice(["Toys", "Toys", "Toys", "Kitchen", ""]),
        "sub_category": "Other",
        "unit_price_standard": Decimal(rng.choice(["9.99", "9.99", "120.00"])),
        "is_active": rng.random() < 0.9,
    }
    return {"product_id": rng.choice(PRODUCTS), **_with_nulls(rng, fields, 0.1)}


def _random_api_page(rng, response_id):
    orders = [
        _random_order_event(rng, rng.randrange(1000)) for _ in range(rng.randrange(4))
    ]
    for order in orders:
        order["quantity"] = rng.choice([2, "3", "two", 2.5, 2**31, None, [1]])
        order["unit_price"] = rng.choice([1.005, "-1.005", 99999999.99, 10**8, "£1", 7])
        order["order_updated_at"] = rng.choice(
            [
                "2024-01-01T23:30:00Z",
                "2024-03-10T02:30:00.25-05:00",
                "2024-01-01T23:30:00",
                "soon",
            ]
        )
    body = json.dumps({"orders": orders, "page": response_id}, default=str, indent=1)
    return {
        "response_id": response_id,
        "fetched_at": rng.choice(LOAD_TIMESTAMPS),
        "http_status": rng.choice([200] * 6 + [503]),
        "body": rng.choice(
            [body] * 9 + [body[:-3], body + "x", f"[{body}]", "<html>", "", None]
        ),
    }


def _random_drop_file(rng, file_id):
    columns = list(STOCK_FIELDS)
    drifted_headers = [
        columns[::-1],
        columns[1:],
        [*columns, "bin", "stock_on_hand"],
        [*columns, ""],
    ]
    header = rng.choice([columns] * 6 + drifted_headers)
    dirty_values = [
        "",
        " 7 ",
        "+7",
        "7.0",
        "٧",
        "2147483648",
        "2024-02-30",
        "1,2",
        "\t7",
    ]
    lines = [",".join(header)]
    for row in (_random_inventory_snapshot(rng) for _ in range(rng.randrange(8))):
        values = (
            rng.choice(dirty_values) if rng.random() < 0.1 else row.get(name)
            for name in header
        )
        lines.append(",".join("" if value is None else str(value) for value in values))
    lines.insert(rng.randint(0, len(lines)), rng.choice(["", "", " "]))
    text = rng.choice(["", "", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
    return {
        "file_id": file_id,
        "file_name": "stock.csv",
        "dropped_at": rng.choice(LOAD_TIMESTAMPS[:3]),
        "file_text": rng.choice([text] * 9 + [text + "\r", "", "\ufeff\n"]),
    }


def _make_control_row(
    control_id, dataset, watermark_column, watermark, frequency, is_active=True
):
    values = [
        dataset,
        "sql",
        dataset,
        watermark_column,
        watermark,
        frequency,
        control_id // 2,
        is_active,
    ]
    timestamps = [LOAD_TIMESTAMPS[0], datetime(2023, 12, 31)]
    return dict(
        zip(DATASETS["source_control"], [control_id, *values, *timestamps], strict=True)
    )


def generate_edge_case_rows(seed):
    """Generate edge-case rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)

    def generate_extract(make_row, count):
        metadata = (
            {"record_id": n, "landed_at": rng.choice(LOAD_TIMESTAMPS)}
            for n in range(count)
        )
        return _with_duplicates(rng, [{**row, **make_row(rng)} for row in metadata])

    events = [
        {**_random_order_event(rng, n), "landed_at": rng.choice(LOAD_TIMESTAMPS)}
        for n in range(500)
    ]
    rate_dates = [
        ts.date()
        for ts in (
            LOAD_TIMESTAMPS[1],
            LOAD_TIMESTAMPS[3],
            LOAD_TIMESTAMPS[5],
            LOAD_TIMESTAMPS[8],
        )
    ]
    return {
        "order_events": _with_duplicates(rng, events),
        "order_api_pages": [_random_api_page(rng, n) for n in range(60)],
        "inventory_snapshots": generate_extract(_random_inventory_snapshot, 400),
        "inventory_drop_files": [_random_drop_file(rng, n) for n in range(60)],
        "crm_customers": generate_extract(_random_crm_record, 160),
        "customer_dim_stored": _with_duplicates(
            rng, [_random_customer_version(rng) for _ in range(60)]
        ),
        "product_catalogue": generate_extract(_random_product, 150),
        "warehouse_sites": [
            {"record_id": n, "warehouse_id": warehouse_id, "region": rng.choice(CITIES)}
            for n, warehouse_id in enumerate(WAREHOUSES[:4])
        ],
        "fx_rates": [
            {
                "currency": currency,
                "rate_date": rate_date,
                "rate_to_usd": rng.choice([None, *rates]),
            }
            for currency in ("GBP", "EUR", "USD")
            for rates in [[Decimal("1.25"), Decimal("0.999999"), Decimal("1.1")]]
            for rate_date in rate_dates
        ],
        "source_control": [
            _make_control_row(
                1, "order_events", "order_updated_at", "2023-07-01T00:00:00Z", "daily"
            ),
            _make_control_row(
                2, "crm_customers", "updated_at", "2031-01-01T00:00:00Z", "weekly"
            ),
            _make_control_row(3, "crm_customers", "landed_at", None, "every_4_hours"),
            _make_control_row(4, "fx_rates", "rate_date", None, "Daily"),
            _make_control_row(5, "fx_rates", None, "2023-07-01T00:00:00Z", "daily"),
            _make_control_row(6, "warehouse_sites", None, None, "daily"),
            _make_control_row(
                9, "product_catalogue", None, None, "daily", is_active=False
            ),
        ],
    }


def write_rows(path, dataset, rows):
    """Write rows to a single Parquet file using the given dataset's schema."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(DATASETS[dataset])))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_datasets(output_dir, rows_by_dataset):
    """Write every dataset to `output_dir`, creating an empty file for those without rows."""
    for dataset in DATASETS:
        write_rows(
            f"{output_dir}/{dataset}.parquet", dataset, rows_by_dataset.get(dataset, [])
        )
    return str(output_dir)
