"""Test silver and gold tables on a dataset small enough to verify by hand."""

from dataclasses import replace
from decimal import Decimal as D

import pytest

from feiralake import Warehouse
from feiralake.entities import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from feiralake.gold import kpis
from feiralake.gold.payouts import seller_payouts
from feiralake.gold.reconciliation import ReconciliationError, check_revenue
from feiralake.gold.sales import sales_from_bronze, sales_from_silver
from feiralake.gold.seller_changes import SELLER_SUMMARY_CHANGES, merge_seller_summary
from feiralake.gold.summaries import (
    SUMMARIES,
    build_summary,
    customer_summary,
    product_summary,
    seller_summary,
)
from feiralake.silver.consolidated import build_consolidated
from feiralake.silver.order_lines import order_lines
from feiralake.silver.payments import build_payments_summary
from tests.comparing import assert_rows_equal
from tests.snapshots import SMALL_SHOP, make_bronze_tables, make_rows

SELLER_SCHEMA = (
    "seller_id string, seller_city string, seller_state string, total_orders long"
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    bronze = make_bronze_tables(spark, SMALL_SHOP)
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("shop")), external_bronze=bronze
    )
    build_consolidated(warehouse)
    build_payments_summary(warehouse)
    for name in SUMMARIES:
        build_summary(warehouse, name)
    return warehouse


@pytest.fixture(params=["from silver", "from bronze"])
def sales(shop, request):
    from_silver = request.param == "from silver"
    return sales_from_silver(shop) if from_silver else sales_from_bronze(shop.bronze)


def test_consolidated_repeats_items_per_review_and_drops_unreviewed_orders(shop):
    orders = shop.read("silver", "orders_consolidated").groupBy("order_id").count()
    assert_rows_equal(orders, [("o1", 4), ("o2", 1), ("o5", 1)])


def test_payments_are_summed_per_order(shop):
    summary = shop.read("silver", "payments_summary").drop("ingestion_timestamp")
    assert summary.count() == 4
    expected = ("o1", D("165.00"), 4, ["credit_card", "voucher"])
    assert_rows_equal(summary.where("order_id = 'o1'"), [expected])


def test_summaries(sales):
    assert_rows_equal(
        customer_summary(sales),
        [
            ("c1", None, "SP", 4, D("330.00"), D("82.50"), D("4.50")),
            ("c2", None, "RJ", 1, D("22.25"), D("22.25"), D("3.00")),
        ],
    )
    assert_rows_equal(
        product_summary(sales),
        [("toys", 3, D("242.25"), 2, D("7.42")), (None, 2, D("110.00"), 1, D("5.00"))],
    )
    assert_rows_equal(
        seller_summary(sales),
        [
            ("s1", None, None, 2, D("352.25"), 4.0),
            ("s2", None, None, 1, D("330.00"), 4.5),
        ],
    )


def test_report_omits_top_seller_below_min_orders(shop):
    assert_rows_equal(
        kpis.executive_report(shop),
        [
            ("total_customers", 1, None, D("2.00")),
            ("total_revenue", 1, None, D("352.25")),
            ("top_category", 1, "toys", D("242.25")),
            ("top_category", 2, None, D("110.00")),
            ("top_state", 1, "SP", D("4.00")),
        ],
    )


def test_top_seller_is_ranked_by_revenue_per_order(shop):
    result = kpis.top_seller(shop.read("gold", "seller_summary"), min_orders=1)
    assert_rows_equal(result, [("s2", D("330.00"), 1, D("330"), 4.5)])


def test_duplicate_join_keys_are_counted_without_row_explosion(spark):
    duplicates = {entity: rows[:1] * 1000 for entity, rows in SMALL_SHOP.items()}
    summary = product_summary(sales_from_bronze(make_bronze_tables(spark, duplicates)))
    assert_rows_equal(summary, [("toys", 10**15, D(110 * 10**15), 1, D("10.00"))])


def test_averages_round_half_away_from_zero_and_overflowing_scores_become_null(spark):
    item_columns = "order_id order_item_id product_id seller_id price freight_value"
    tables = {
        entity: SMALL_SHOP[entity] for entity in (ORDERS, CUSTOMERS, PRODUCTS, SELLERS)
    }
    tables |= {
        PAYMENTS: make_rows("order_id", ("o1",)),
        ITEMS: make_rows(
            item_columns,
            ("o1", 1, "p1", "s1", "-1", "0"),
            ("o1", 2, "p1", "s1", "-1.01", "0"),
        ),
        REVIEWS: make_rows("order_id review_score", ("o1", 10)),
    }
    summary = customer_summary(sales_from_bronze(make_bronze_tables(spark, tables)))
    assert_rows_equal(
        summary.select("avg_order_value", "avg_review_score"), [(D("-1.01"), None)]
    )


def test_write_mode_defaults_to_append_and_supports_overwrite(shop, warehouse):
    warehouse = replace(warehouse, external_bronze=shop.bronze)
    build_consolidated(warehouse)
    build_payments_summary(warehouse)
    assert build_summary(warehouse, "seller_summary").count() == 2
    assert build_summary(warehouse, "seller_summary").count() == 4
    assert build_summary(warehouse, "seller_summary", "overwrite").count() == 2
    assert build_consolidated(warehouse).count() == 12
    assert build_consolidated(warehouse, mode="overwrite").count() == 6


def test_payouts_allocate_every_cent_exactly_once(spark):
    item_columns = "order_id order_item_id seller_id price freight_value"
    multi_seller_items = [("o1", i, f"s{i}", "1", "0") for i in (1, 2, 3)]
    tables = {
        ORDERS: SMALL_SHOP[ORDERS],
        ITEMS: make_rows(
            item_columns, *multi_seller_items, ("o2", 1, "unpaid", "5", "0")
        ),
        PAYMENTS: make_rows(
            "order_id payment_sequential payment_value", *[("o1", 1, "1.00")] * 2
        ),
    }
    bronze = make_bronze_tables(spark, tables)
    assert_rows_equal(
        seller_payouts(order_lines(bronze), bronze.payments).select(
            "seller_id", "payout"
        ),
        [
            ("s1", D("0.33")),
            ("s2", D("0.33")),
            ("s3", D("0.34")),
            ("unpaid", D("0.00")),
        ],
    )


def test_mismatched_revenue_totals_fail_reconciliation(shop, warehouse):
    check_revenue(shop)
    warehouse.publish("gold", "customer_summary", shop.read("gold", "customer_summary"))
    warehouse.publish(
        "gold", "product_summary", shop.read("gold", "product_summary").limit(1)
    )
    with pytest.raises(ReconciliationError):
        check_revenue(warehouse)


def test_merge_syncs_seller_summary_and_records_change_feed(spark, any_warehouse):
    unchanged = ("kept", None, None, 1)
    old = [unchanged, ("changed", "x", None, None), ("gone", "x", "y", 3)]
    new = [unchanged, ("changed", "x", None, 2), ("added", None, "y", 4)]
    any_warehouse.publish(
        "gold", "seller_summary", spark.createDataFrame(old, SELLER_SCHEMA)
    )
    refreshed_df = spark.createDataFrame(new, SELLER_SCHEMA)

    changes = merge_seller_summary(any_warehouse, refreshed_df, "monday")
    assert_rows_equal(
        changes, [(*new[1], "update"), (*new[2], "insert"), (*old[2], "delete")]
    )
    assert_rows_equal(merge_seller_summary(any_warehouse, refreshed_df, "tuesday"), [])
    assert_rows_equal(any_warehouse.read("gold", "seller_summary"), new)

    unchanged_df = spark.createDataFrame([unchanged], SELLER_SCHEMA)
    for merge_id in ("wednesday", "monday"):
        merge_seller_summary(any_warehouse, unchanged_df, merge_id)
    assert_rows_equal(any_warehouse.read("gold", "seller_summary"), [unchanged])
    change_feed = any_warehouse.read("gold", SELLER_SUMMARY_CHANGES)
    assert_rows_equal(
        change_feed.groupBy("merge_id").count(), [("monday", 3), ("wednesday", 2)]
    )
