"""Tests for column expressions. The malformed strings are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import get_physical_plan, collect_sorted_rows
from tiermart.functions import dates
from tiermart.functions.arrays import literal_array
from tiermart.functions.conversion import from_text
from tiermart.functions.money import value_bucket
from tiermart.functions.text import ascii_lower, ascii_upper, digits
from tiermart.plans.dimensions import build_date_dimension
from tiermart.session import create_literal_df


def assert_maps(spark, column_fn, expected, data_type="string"):
    df = create_literal_df(spark, [[value] for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-6-1",
        " 2023-06-01",
        "2023-06-01\n",
        "2023-06-01T00",
        "2023",
    ]
    expected = dict.fromkeys([*invalid, "0000-01-01", "２０２３-06-01", "", None])
    expected |= {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    assert_maps(spark, dates.strict_date, expected)


def test_lenient_date_parses_supported_formats(spark):
    valid = [" 2023-06-01 ", "01/06/2023", "20230601", "2023-06-01T23:59:59"]
    invalid = [
        "1/6/2023",
        "31/06/2023",
        "2023-06-01T24:00:00",
        "2023-06-01 10:00:00",
        "\t20230601",
    ]
    expected = dict.fromkeys(valid, date(2023, 6, 1)) | dict.fromkeys(invalid)
    assert_maps(spark, dates.lenient_date, expected)


def test_zoned_time_converts_to_utc_regardless_of_session_time_zone(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2023-11-05T01:30:00.25-05:00": datetime(2023, 11, 5, 6, 30, 0, 250000),
        "2024-01-01T00:15+0530": datetime(2023, 12, 31, 18, 45),
        **dict.fromkeys(
            ["2024-01-01T10:00:00", "2024-02-30T10:00:00Z", "2024-01-01", "soon"]
        ),
    }
    assert_maps(spark, dates.zoned_time, expected)


def test_integer_parsing_rejects_malformed_and_overflowing_values(spark):
    expected = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["2147483648", "7.0", "1e3", " 7", "٧", "-", ""])
    assert_maps(spark, partial(from_text, data_type="int"), expected)


def test_decimals_round_half_away_from_zero(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "7": Decimal("7.00"),
    }
    expected |= dict.fromkeys(["999.995", "1e2", "1,5", "NaN"])
    assert_maps(spark, partial(from_text, data_type="decimal(5,2)"), expected)


def test_from_text_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="no conversion"):
        from_text(col("value"), "binary")


def test_value_bucket_lower_bounds_are_inclusive(spark):
    buckets = {
        "-5": "Bronze",
        "999.999999": "Bronze",
        "1000": "Silver",
        "5000": "Gold",
        "9999.999999": "Gold",
        "10000": "Platinum",
    }
    expected = {Decimal(value): bucket for value, bucket in buckets.items()}
    assert_maps(spark, value_bucket, expected, "decimal(38,6)")


def test_text_functions_match_only_ascii(spark):
    assert_maps(spark, ascii_upper, {"éuß1": "éUß1"})
    assert_maps(spark, ascii_lower, {"İÉA": "İÉa"})
    assert_maps(spark, digits, {"+1 (٧5) x": "15"})


def test_literal_array_is_constant_folded_and_preserves_values(spark):
    for values, element_type in ([date.min, None], "date"), (
        ['a,"b"', "", "😀\\"],
        "string",
    ):
        df = spark.range(1).select(literal_array(values, element_type).alias("values"))
        assert df.first()[0] == values
        assert "json" not in get_physical_plan(df).lower()


def test_date_dimension_matches_standard_library(spark):
    days = (dates.CALENDAR_START + timedelta(n) for n in range(4018))
    expected = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.isocalendar().week,
            f"{day:%A}",
            day.weekday() >= 5,
        )
        for day in days
    ]
    assert collect_sorted_rows(build_date_dimension(spark)) == expected


def test_year_and_month_from_date_key_match_date_dimension(spark):
    date_keys = build_date_dimension(
        spark, date(2019, 12, 1), date(2031, 1, 31)
    ).select("date_key")
    joined_df = date_keys.join(build_date_dimension(spark), "date_key", "left")
    computed_df = date_keys.withColumns(dates.calendar_year_month(col("date_key")))
    assert collect_sorted_rows(computed_df) == collect_sorted_rows(
        joined_df, "date_key", "year", "month"
    )
