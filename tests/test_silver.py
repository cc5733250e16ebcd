"""Tests for incremental refreshes, backfills and merges of silver tables."""

import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal as D

import pytest

from feiralake import Warehouse
from feiralake.bronze.compaction import compact
from feiralake.bronze.increments import consume_loads
from feiralake.bronze.load import append_history
from feiralake.entities import CUSTOMERS, LOADED_AT, ORDERS, PAYMENTS, REVIEWS
from feiralake.operators.rows import with_load_time
from feiralake.plans.merges import MERGES, merge_load
from feiralake.session import map_concurrently
from feiralake.silver.consolidated import (
    CONSOLIDATED_COLUMNS,
    build_consolidated,
    consolidate,
)
from feiralake.silver.customers import standardize_customers, update_address_history
from feiralake.silver.orders import CURRENT_ORDERS, upsert_orders
from feiralake.silver.payments import (
    PAYMENTS_SUMMARY,
    RUNNING_PAYMENTS_SUMMARY,
    SUMMARY_COLUMNS,
    build_payments_summary,
)
from feiralake.silver.refresh import backfill_months, refresh_consolidated
from feiralake.sources.snapshot import read_bronze
from feiralake.streaming.summaries import track_payments
from tests.comparing import assert_rows_equal, executed_plan
from tests.snapshots import (
    SMALL_SHOP,
    make_bronze_table,
    make_bronze_tables,
    load_day,
    make_rows,
)

ORDER_COLUMNS = "order_id customer_id order_status order_purchase_timestamp loaded"
MAY, JUNE, JULY = (datetime(2023, month, 15) for month in (5, 6, 7))

DATED_SHOP = SMALL_SHOP | {
    ORDERS: make_rows(
        ORDER_COLUMNS,
        ("o1", "c1", "delivered", MAY, load_day(0)),
        ("o2", "c2", "shipped", JUNE, load_day(0)),
        ("o4", "c2", "delivered", None, load_day(0)),
        ("o5", "c2", "delivered", None, load_day(0)),
    )
}


def with_later_rows(warehouse, later_rows):
    tables = {
        entity: rows + later_rows.get(entity, []) for entity, rows in DATED_SHOP.items()
    }
    return replace(
        warehouse, external_bronze=make_bronze_tables(warehouse.spark, tables)
    )


def get_partition_files(df, partition):
    files = {path for path in df.inputFiles() if partition in path}
    assert files
    return files


def load(warehouse, tables, load_id):
    def load_table(entity):
        df = make_bronze_table(warehouse.spark, entity, tables[entity])
        append_history(warehouse, entity, df, load_id)

    map_concurrently(warehouse.spark, load_table, tables)


def test_refresh_rewrites_only_partitions_with_changed_orders(
    any_warehouse, monkeypatch
):
    load(any_warehouse, DATED_SHOP, "first")
    may_files = get_partition_files(
        refresh_consolidated(any_warehouse, load_day(1)), "2023-05"
    )
    cancellation_and_late_review = {
        ORDERS: make_rows(ORDER_COLUMNS, ("o2", "c2", "canceled", JUNE, load_day(2))),
        REVIEWS: make_rows("order_id loaded", ("o4", load_day(2))),
    }
    load(any_warehouse, cancellation_and_late_review, "second")

    refreshed_df = refresh_consolidated(any_warehouse, load_day(3))
    counts_df = refreshed_df.groupBy("order_id", LOADED_AT).count()
    assert_rows_equal(
        counts_df,
        [("o1", load_day(1), 4), ("o4", load_day(3), 1), ("o5", load_day(1), 1)],
    )
    assert get_partition_files(refreshed_df, "2023-05") == may_files
    files_before = set(refreshed_df.inputFiles())
    monkeypatch.setattr(
        Warehouse, "read", lambda *_: pytest.fail("an idle refresh read bronze")
    )
    assert (
        set(refresh_consolidated(any_warehouse, load_day(4)).inputFiles())
        == files_before
    )


def test_refresh_processes_new_loads_regardless_of_timestamp(warehouse, interrupted):
    def load_review(order_id, loaded_at, load_id):
        load(
            warehouse,
            {REVIEWS: make_rows("order_id loaded", (order_id, loaded_at))},
            load_id,
        )

    def assert_refresh_equals_rebuild():
        refreshed_df = refresh_consolidated(warehouse).select(CONSOLIDATED_COLUMNS)
        assert_rows_equal(refreshed_df, consolidate(warehouse.bronze).collect())

    load(warehouse, DATED_SHOP, "first")
    refresh_consolidated(warehouse)
    with interrupted():
        load_review("o5", load_day(-1), "redone")
    refresh_consolidated(warehouse)
    load_review("o5", load_day(-1), "redone")
    load_review("o4", load_day(0), "equal")
    load_review("o2", load_day(-40), "earlier")
    assert_refresh_equals_rebuild()
    load_review("o1", load_day(0), "compacted unseen")
    compact(warehouse, REVIEWS)
    assert_refresh_equals_rebuild()


def test_incremental_read_prunes_partitions_by_load_id(warehouse):
    batches = []
    for load_id in ("first", "second"):
        load(warehouse, {REVIEWS: make_rows("order_id", (load_id,))}, load_id)
        consume_loads(
            warehouse,
            "job",
            [REVIEWS],
            lambda batch: batches.append(batch.rows.reviews),
        )
        compact(warehouse, REVIEWS)
    assert_rows_equal(batches[1].select("order_id"), [("second",)])
    assert re.search(
        r"PartitionFilters: \[[^]]*load_id[^]]*second", executed_plan(batches[1])
    )


def test_backfill_clears_partition_when_all_its_orders_change_month(warehouse):
    may_files = get_partition_files(
        build_consolidated(with_later_rows(warehouse, {}), by_month=True), "2023-05"
    )
    corrections = make_rows(
        ORDER_COLUMNS,
        ("o2", "c2", "shipped", JULY, load_day(2)),
        ("o1", "c1", "canceled", MAY, load_day(2)),
    )
    corrected_warehouse = with_later_rows(warehouse, {ORDERS: corrections})
    for _ in range(2):
        backfilled_df = backfill_months(corrected_warehouse, ["2023-06", "2023-07"])
        monthly_counts_df = backfilled_df.groupBy("purchase_month").count()
        assert_rows_equal(
            monthly_counts_df, [("2023-05", 4), ("2023-07", 1), (None, 1)]
        )
        assert get_partition_files(backfilled_df, "2023-05") == may_files


def test_backfill_requires_table_partitioned_by_month(warehouse):
    with pytest.raises(ValueError, match="by month"):
        backfill_months(warehouse, ["2023-06"])


def test_upsert_keeps_latest_version_and_preserves_other_partitions(
    spark, any_warehouse
):
    def upsert(*versions):
        rows = make_rows("order_id customer_id order_status loaded", *versions)
        return upsert_orders(any_warehouse, make_bronze_table(spark, ORDERS, rows))

    upsert(
        ("old", "c", "delivered", load_day(0)), ("new", "c", "created", load_day(70))
    )
    january_files = get_partition_files(
        any_warehouse.read("silver", CURRENT_ORDERS), "2024-01"
    )
    upsert(("new", "c", None, load_day(100)), ("new", None, "lost", load_day(101)))
    current_df = upsert(("new", "c", "stale", load_day(40)))
    assert_rows_equal(
        current_df.select("order_id", "order_status"),
        [("old", "delivered"), ("new", None)],
    )
    assert get_partition_files(current_df, "2024-01") == january_files


def test_interrupted_payment_merge_is_applied_exactly_once(warehouse, interrupted):
    columns = "order_id payment_type payment_installments payment_value"
    batch = {PAYMENTS: make_rows(columns, ("o", "b", 1, "5"), (None, None, 2, None))}
    load(warehouse, batch, "first")
    merge_load(warehouse, PAYMENTS, "first")
    load(warehouse, batch, "second")
    with interrupted():
        merge_load(warehouse, PAYMENTS, "second")
    load(warehouse, batch, "third")
    for load_id in ("third", "second", "first"):
        merge_load(warehouse, PAYMENTS, load_id)
    summary_df = warehouse.read("silver", PAYMENTS_SUMMARY).select(SUMMARY_COLUMNS)
    assert_rows_equal(summary_df, [("o", D("15.00"), 3, ["b"]), (None, None, 6, [])])


def test_payment_totals_reconcile_across_build_merge_and_stream(any_warehouse):
    def load_payment(value, load_id):
        load(
            any_warehouse,
            {PAYMENTS: make_rows("order_id payment_value", ("o", value))},
            load_id,
        )

    load_payment("100.00", "history")
    build_payments_summary(any_warehouse, mode="overwrite")
    for load_id, total in (("first", D("110.00")), ("second", D("120.00"))):
        load_payment("10.00", load_id)
        merge_load(any_warehouse, PAYMENTS, load_id)
        track_payments(any_warehouse)
        for name in (PAYMENTS_SUMMARY, RUNNING_PAYMENTS_SUMMARY):
            assert_rows_equal(
                any_warehouse.read("silver", name).select("total_pago"), [(total,)]
            )


def test_order_and_customer_merges_bootstrap_from_bronze_history(warehouse):
    for name in ("old", "new"):
        orders = make_rows("order_id customer_id", (name, name))
        load(
            warehouse,
            {ORDERS: orders, CUSTOMERS: make_rows("customer_unique_id", (name,))},
            name,
        )
    for entity in (ORDERS, CUSTOMERS):
        merge_load(warehouse, entity, "new")
        assert warehouse.read("silver", MERGES[entity][0]).count() == 2


def test_returning_to_previous_address_creates_new_scd2_version(spark, warehouse):
    def merge_addresses(*records):
        rows = make_rows("customer_unique_id customer_city loaded", *records)
        return update_address_history(
            warehouse, make_bronze_table(spark, CUSTOMERS, rows)
        )

    merge_addresses(("u", "lua", load_day(0)), ("u", None, load_day(1)))
    updates = [
        ("u", None, load_day(40)),
        ("u", "lua", load_day(41)),
        ("u", "lua", load_day(42)),
    ]
    for _ in range(2):
        assert_rows_equal(
            merge_addresses(*updates).select(
                "version", "customer_city", "valid_from", "valid_to"
            ),
            [
                (1, "lua", load_day(0), load_day(1)),
                (2, None, load_day(1), load_day(41)),
                (3, "lua", load_day(41), None),
            ],
        )


def test_standardize_customers_is_idempotent(spark, awkward):
    clean_df = standardize_customers(read_bronze(spark, awkward).customers)
    assert_rows_equal(
        standardize_customers(with_load_time(clean_df)), clean_df.collect()
    )
