"""Tests for API page, flat file and database sources. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds

from tests.support import (
    STOCK_HEADER,
    dataset,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tiermart.plans import intake
from tiermart.plans.cleansing import current_stock
from tiermart.plans.connections import Connections
from tiermart.plans.run import Run
from tiermart.sources.api_pages import ORDER_PAGES
from tiermart.sources.database import Database
from tiermart.sources.flat_files import STOCK_FILES, explode_lines, read_drop_folder
from tiermart.sources.landing import land
from tiermart.sources.watermarks import (
    filter_changed_since,
    format_watermark,
    parse_watermark,
)

RUN = Run.on(date(2024, 1, 2), "night")


def make_api_pages(spark, *bodies):
    return dataset(spark, "order_api_pages", *({"body": body} for body in bodies))


def make_drop_files(spark, *contents):
    return dataset(
        spark, "inventory_drop_files", *({"file_text": text} for text in contents)
    )


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            "quantity",
            {"3": 3, '"-3"': -3, "2147483648": None, "2.5": None, '" 3"': None},
        ),
        (
            "quantity",
            {"true": None, "[3]": None, '{"n": 3}': None, "null": None, "1e2": None},
        ),
        ("event_id", {"9007199254740993": 2**53 + 1, "9223372036854775808": None}),
        (
            "unit_price",
            {"1.005": Decimal("1.01"), '"-1.005"': Decimal("-1.01"), "7": Decimal(7)},
        ),
        (
            "unit_price",
            {"99999999.995": None, '"£9,50"': None, "0.00000001": Decimal(0)},
        ),
        ("order_note", {r'"a\n\u00e9😀 "': "a\né😀 ", '""': "", '"null"': "null"}),
        (
            "order_note",
            {r'"{\"a\": 1}"': '{"a": 1}', "[1, 2]": None, "7": "7", "null": None},
        ),
        (
            "customer_id",
            {'{"a": 1}': None, "[]": None, '"=C: 1"': "=C: 1", r'"\\"': "\\"},
        ),
        (
            "unit_price",
            {'{"a": 1, "a": 2}': None, f"12.34{'0' * 40}1": Decimal("12.34")},
        ),
        ("order_note", {'"' + r"a\n" * 50_000 + '"': "a\n" * 50_000}),
        (
            "order_updated_at",
            {'"2024-01-01T00:30:00+01:00"': datetime(2023, 12, 31, 23, 30)},
        ),
    ],
)
def test_invalid_field_does_not_drop_record_or_page(spark, field, expected):
    elements = (
        f'{{"{field}": {text}, "order_id": "{n}"}}' for n, text in enumerate(expected)
    )
    records = ORDER_PAGES.judged(
        make_api_pages(spark, f'{{"orders": [{", ".join(elements)}]}}')
    )
    assert [
        value for _, value in collect_sorted_rows(records, "order_id", field)
    ] == list(expected.values())


def test_json_formatting_and_unknown_fields_are_ignored(spark):
    equivalent_pages = make_api_pages(
        spark,
        '{"orders":[{"order_id":"A"}]}',
        '\n {"page": {"orders": []},\r\n\t"orders": [ {"x": {"order_id": 1}, "order_id": "A"} ]} ',
        r'{"orders": [{"Order_Id": "B", "order\u005fid": "A"}], "page": 1, "page": 2}',
        '{"orders": [{"order_id": "A"}], "_corrupt_record": "an unknown field like any other"}',
    )
    assert (
        collect_sorted_rows(ORDER_PAGES.judged(equivalent_pages), "order_id")
        == [("A",)] * 4
    )


def test_invalid_page_yields_no_records_and_is_quarantined_with_reason(spark, lake):
    valid = '{"orders": [{"order_id": "A"}, {}]}'
    malformed = [
        valid[:-1],
        f"{valid} x",
        valid + valid,
        f"{valid}]",
        valid.replace('"', "'"),
        "",
        None,
    ]
    malformed += [valid + ',{"last":"page"}]}', '{"orders": [{"quantity": 01}]}']
    wrong_schema = [
        f"[{valid}]",
        "{}",
        '{"orders": {}}',
        '{"orders": [{}, 1]}',
        '{"orders": [null]}',
    ]
    responses = dataset(
        spark,
        "order_api_pages",
        {"body": valid, "http_status": 503},
        *(
            {"body": body}
            for body in (valid, '{"orders": []}', *malformed, *wrong_schema)
        ),
    )

    for _ in range(2):
        ingested_df = intake.ingest_order_pages(lake, responses, RUN)

    assert collect_sorted_rows(ingested_df, "response_id", "order_id") == [
        (2, "A"),
        (2, None),
    ]
    rejected_rows = lake.quarantine("order_pages").read().sort("response_id").collect()
    assert [row.reject_reason for row in rejected_rows] == [
        "http_error",
        *["malformed_json"] * len(malformed),
        *["unexpected_shape"] * len(wrong_schema),
    ]


def test_ingests_valid_lines_and_quarantines_invalid_lines_and_files(spark, lake):
    lines = [
        " P1 ,,2024-01-01,+5,,0,-1",
        "",
        "P2,W,2024-02-30,1,1,1,1",
        "P3,W,,1,1,1,1.0",
        "P4,W",
    ]
    drop_files = make_drop_files(
        spark,
        "\ufeff\r\n" + "\r\n".join([STOCK_HEADER, *lines]),
        f"{STOCK_HEADER},bin\nP5,W,2024-01-01,1,1,1,1,7\n",
        "",
    )

    ingested_df = intake.ingest_stock_files(lake, explode_lines(drop_files), RUN)

    accepted_rows = collect_sorted_rows(ingested_df, *STOCK_FILES.fields)
    assert accepted_rows == [("P1", None, date(2024, 1, 1), 5, None, 0, -1)]
    assert collect_sorted_rows(
        lake.quarantine("stock_lines").read(), "line", "reject_reason"
    ) == [
        (lines[2], "bad_snapshot_date"),
        (lines[3], "bad_units_dispatched"),
        (lines[4], "wrong_field_count"),
    ]
    assert collect_sorted_rows(lake.quarantine("stock_files").read(), "file_id") == [
        (2,),
        (3,),
    ]


def test_large_file_is_split_across_partitions_and_keeps_its_header(spark, tmp_path):
    stock_lines = (f"P{n},W,2024-01-01,{n},1,1,1" if n % 7 else "" for n in range(2000))
    contents = [
        "\ufeff\r\n" + "\r\n".join([STOCK_HEADER, *stock_lines]),
        "other,header\n1,2\n",
    ]
    for index, text in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    columns = ["header_line", "line_number", "line"]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines = read_drop_folder(spark, str(tmp_path))
        assert lines.select(spark_partition_id()).distinct().count() > 8
        assert collect_sorted_rows(lines, *columns) == collect_sorted_rows(
            explode_lines(make_drop_files(spark, *contents)), *columns
        )


def test_later_stock_file_takes_precedence_within_batch(spark, lake):
    contents = (
        f"{STOCK_HEADER}\nP{n // 2},W,2024-01-01,{n % 2},1,1,1" for n in range(40)
    )
    records = intake.ingest_as_stock_records(
        lake, explode_lines(make_drop_files(spark, *contents)), RUN
    )
    assert records.select("record_id").distinct().count() == 40
    assert collect_sorted_rows(current_stock(records), "stock_on_hand") == [(1,)] * 20


def test_new_database_table_enforces_declared_column_lengths(spark, database):
    database.replace("names", spark.sql("SELECT 'abc' AS name"), "name VARCHAR(3)")
    with pytest.raises(Exception, match="truncation"):
        database.replace("names", spark.sql("SELECT 'abcd' AS name"), "name VARCHAR(3)")


def test_watermark_serialisation_round_trips():
    watermark = parse_watermark("2024-01-01T00:30:00.000001+01:00")
    assert format_watermark(watermark) == "2023-12-31T23:30:00.000001Z"
    assert parse_watermark(format_watermark(watermark)) == watermark


def test_timezone_aware_watermark_column_is_compared_and_reported_in_utc(
    spark, tmp_path
):
    hourly_df = spark.range(4).withColumn(
        "changed", timestamp_seconds(col("id") * 3600)
    )
    changed_df = filter_changed_since(hourly_df, "changed", datetime(1970, 1, 1, 1))
    result = land(changed_df, str(tmp_path), "changed")
    assert (result.rows, result.latest_change) == (2, datetime(1970, 1, 1, 3))


def test_database_read_is_partitioned_and_pushes_down_watermark_filter(spark, database):
    updates = [{"updated_at": datetime(2023, month, 1)} for month in range(1, 13)]
    customers = dataset(
        spark, "crm_customers", *updates, {}, {**updates[-1], "record_id": None}
    )
    database.replace("customers", customers)

    partitioned_df = database.read("customers", split_by='"record_id"')
    changed_df = filter_changed_since(
        partitioned_df, "updated_at", datetime(2023, 10, 1)
    )

    assert partitioned_df.rdd.getNumPartitions() > 1
    assert (
        collect_sorted_rows(partitioned_df)
        == collect_sorted_rows(database.read("customers"))
        == collect_sorted_rows(customers)
    )
    assert collect_sorted_rows(changed_df, "record_id") == [(11,), (12,), (None,)]
    assert "*GreaterThan(updated_at" in get_physical_plan(changed_df)


@pytest.mark.parametrize(
    ("sections", "complaint"),
    [
        ({}, "there is no connection"),
        ({"sites": {"type": "parquet"}}, "lacks a known type or its path"),
        (
            {"sites": {"type": "parquet", "path": "${NEVER_SET}"}},
            "needs the variable 'NEVER_SET'",
        ),
    ],
)
def test_invalid_connection_config_raises_descriptive_error(lake, sections, complaint):
    with pytest.raises((LookupError, ValueError), match=complaint):
        Connections(lake, RUN, sections).open("sites")


def test_database_repr_omits_credentials(spark):
    # The password is a dummy value.
    database = Database(
        spark, "jdbc:example:host;password=swordfish", {"password": "swordfish"}
    )
    assert "swordfish" not in repr(database)
