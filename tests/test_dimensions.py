"""Tests for slowly changing dimensions and surrogate key lookups for fact tables."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import dataset, get_physical_plan, collect_sorted_rows
from tiermart.operators import scd
from tiermart.plans import dimensions
from tiermart.plans.cleansing import get_current_customers
from tiermart.plans.dimensions import CUSTOMER, STRICT_CUSTOMER
from tiermart.plans.facts import with_surrogate_keys

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def make_target_and_source(spark):
    customer_ids = ["same", "moved", "blanked", "renamed", "absent", "twice"]
    target_df = dataset(
        spark,
        "customer_dim_stored",
        *({"customer_id": customer_id} for customer_id in customer_ids),
        {"customer_id": "twice", "city": "B"},
        {"customer_id": "lapsed", "is_current": False, "end_date": date(2022, 6, 1)},
    )
    source_df = dataset(
        spark,
        "crm_customers",
        *(
            {"customer_id": customer_id}
            for customer_id in ("same", "twice", "lapsed", "new")
        ),
        {"customer_id": "moved", "city": "a"},
        {"customer_id": "blanked", "city": None},
        {"customer_id": "renamed", "customer_name": "Bo"},
    )
    return target_df, source_df


@pytest.mark.parametrize(
    ("dimension", "further"),
    [
        (CUSTOMER, []),
        (STRICT_CUSTOMER, ["blanked closed", "blanked inserted", "renamed corrected"]),
        (replace(CUSTOMER, close_absent=True), ["absent closed"]),
    ],
)
def test_scd2_merge_updates_only_changed_rows_and_is_idempotent(
    spark, dimension, further
):
    target_df, source_df = make_target_and_source(spark)

    merged_df = scd.merge_scd2(target_df, source_df, dimension, MONDAY)

    rows = merged_df.collect()
    changed_rows = (row for row in rows if row.merge_action != "kept")
    actions = {f"{row.customer_id} {row.merge_action}" for row in changed_rows}
    new_version_actions = [
        "moved closed",
        "moved inserted",
        "twice closed",
        "twice inserted",
    ]
    assert actions == {
        *new_version_actions,
        "lapsed inserted",
        "new inserted",
        *further,
    }
    assert sorted(row.customer_sk for row in rows) == list(range(1, len(rows) + 1))
    rerun_df = scd.merge_scd2(
        merged_df.drop(scd.MERGE_ACTION), source_df, dimension, MONDAY
    )
    assert collect_sorted_rows(rerun_df, scd.MERGE_ACTION) == [("kept",)] * len(rows)


def test_small_scd2_merge_does_not_shuffle_history(spark):
    merged_df = scd.merge_scd2(*make_target_and_source(spark), CUSTOMER, MONDAY)
    assert "hashpartitioning" not in get_physical_plan(merged_df)


def test_only_attributes_can_be_tracked():
    with pytest.raises(ValueError, match="phone"):
        replace(CUSTOMER, tracked=("phone",))


def test_products_keep_surrogate_keys_and_set_last_updated_only_on_change(spark, lake):
    table = lake.gold("dim_product")
    first_batch = dataset(
        spark,
        "product_catalogue",
        *({"product_id": product_id} for product_id in "BCD"),
    )
    second_batch = dataset(
        spark,
        "product_catalogue",
        {"product_id": "A", "is_active": False},
        {"product_id": "B", "is_active": True},
        {"product_id": "C", "category": None},
    )
    for load_date, products in (
        (MONDAY, first_batch),
        (TUESDAY, second_batch),
        (WEDNESDAY, second_batch),
    ):
        dimensions.load_product_dimension(table, products, load_date)

    columns = ["product_sk", "product_id", "category", "is_active", "last_updated"]
    assert collect_sorted_rows(table.read(), *columns) == [
        (1, "B", "Toys", True, MONDAY),
        (2, "C", None, True, TUESDAY),
        (3, "D", "Toys", True, MONDAY),
        (4, "A", "Toys", False, TUESDAY),
    ]


def test_inferred_member_keeps_surrogate_key_when_completed(spark, lake):
    table = lake.gold("members")
    orders = dataset(
        spark, "order_events", *({"customer_id": customer_id} for customer_id in "ABC")
    )
    for load_date, incoming_id in ((MONDAY, "A"), (TUESDAY, "B")):
        customers = dataset(
            spark, "crm_customers", {"customer_id": incoming_id, "city": "Aby"}
        )
        dimensions.load_members(table, customers, orders, load_date)

    assert collect_sorted_rows(
        table.read(), "customer_sk", "city", "first_load_date", "member_state"
    ) == [
        (1, "Aby", MONDAY, "known"),
        (2, "Aby", MONDAY, "completed"),
        (3, None, MONDAY, "inferred"),
    ]


def test_duplicate_dimension_member_does_not_fan_out_facts(spark):
    orders = dataset(
        spark, "order_events", {}, {"customer_id": "c1"}, {"customer_id": None}
    )
    result = with_surrogate_keys(
        orders, (CUSTOMER, dataset(spark, "customer_dim_stored", {}, {}))
    )
    assert collect_sorted_rows(result, "event_id", "customer_sk") == [
        (1, 2),
        (2, None),
        (3, None),
    ]
