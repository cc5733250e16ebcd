"""Tests for personal data erasure, using synthetic customers."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feiralake.bronze.erasure import erase_from_bronze
from feiralake.bronze.load import import_history, load_ledger
from feiralake.entities import CUSTOMERS, LOADED_AT, ORDERS, REVIEWS
from feiralake.operators.ids import pack_ids, unpack_ids
from feiralake.plans.erasure import erase_personal_data
from feiralake.plans.run import control_totals, run_warehouse
from feiralake.session import checkpoint_root
from feiralake.sources import folders
from tests.comparing import assert_rows_equal
from tests.shops import IDS, make_shop_row, write_shop_tables
from tests.snapshots import SMALL_SHOP, write_input_folder

OLD = datetime(2023, 5, 1)
CUT = datetime(2024, 1, 1)


def import_bronze_rows(warehouse, entity, columns, rows):
    records = [dict(zip([*columns.split(), LOADED_AT], row)) for row in rows]
    import_history(
        warehouse,
        entity,
        warehouse.spark.createDataFrame(records, entity.bronze_schema),
    )


def test_only_inactive_customers_are_erased(any_warehouse):
    active = [
        ("c2", "buys", "b", OLD),
        ("c3", "buys", "c", OLD),
        (None, "new", "d", CUT),
    ]
    unchanged = [*active, ("c5", None, "e", OLD)]
    columns = "customer_id customer_unique_id customer_city"
    import_bronze_rows(
        any_warehouse, CUSTOMERS, columns, [("c1", "gone", "a", OLD)] * 2 + unchanged
    )
    import_bronze_rows(
        any_warehouse,
        ORDERS,
        "order_id customer_id",
        [("o1", "c1", OLD), ("o2", "c3", CUT)],
    )
    reviews = [("o1", "first", CUT), ("o2", "second", OLD), (None, "third", OLD)]
    import_bronze_rows(
        any_warehouse, REVIEWS, "order_id review_comment_message", reviews
    )
    for _ in range(2):
        erase_from_bronze(any_warehouse, CUT)
        customers = any_warehouse.bronze.customers.select(*columns.split(), LOADED_AT)
        assert_rows_equal(customers, [("c1", None, None, OLD)] * 2 + unchanged)
        messages = any_warehouse.bronze.reviews.select("review_comment_message")
        assert_rows_equal(messages, [(None,), ("second",), ("third",)])


def test_erased_values_are_purged_from_all_parquet_files(warehouse, tmp_path):
    checkpoint_dir = Path(checkpoint_root(warehouse.spark).removeprefix("file:"))
    preexisting_files = set(checkpoint_dir.rglob("*.parquet"))
    export_dir = str(tmp_path / "exports")
    personal_data = {"customer_unique_id": "someone", "customer_city": "Vila Nova"}
    customers = [row | personal_data for row in SMALL_SHOP[CUSTOMERS]]
    input_dir = write_input_folder(
        tmp_path / "inbox", SMALL_SHOP | {CUSTOMERS: customers}
    )
    run_warehouse(warehouse, input_dir, export_dir, load_time=OLD)
    totals = control_totals(warehouse).collect()

    def read_stored_cities():
        files = {
            *tmp_path.rglob("*.parquet"),
            *checkpoint_dir.rglob("*.parquet"),
        } - preexisting_files
        rows = (
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        )
        return {row.get("customer_city") for row in rows} - {None}

    assert read_stored_cities()
    assert erase_personal_data(warehouse, CUT, export_dir) == []
    assert not read_stored_cities()
    assert_rows_equal(control_totals(warehouse), list(map(tuple, totals)))


def test_table_versions_from_previous_applications_are_not_deleted(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("gold", "numbers")
    table.overwrite(spark.range(1))
    monkeypatch.setattr(folders, "_CREATED", set())
    table.overwrite(spark.range(2))
    table.overwrite(spark.range(3))
    table.discard_own_superseded()
    (remaining_version,) = table.superseded()
    assert remaining_version.endswith("v00000001") and table.read().count() == 3
    with pytest.raises(PermissionError):
        folders.Folder(spark, remaining_version).discard()


def test_incomplete_load_blocks_erasure(warehouse):
    load_ledger(warehouse, ORDERS).start("interrupted")
    with pytest.raises(RuntimeError, match="interrupted"):
        erase_from_bronze(warehouse, CUT)


def test_pack_ids_halves_digest_size_without_collisions(spark):
    ids = [(id_value,) for id_value in (*IDS, None)]
    packed = pack_ids(spark.createDataFrame(ids, "order_id string"))
    assert packed.where("octet_length(order_id) = 16").count() == 4
    assert_rows_equal(unpack_ids(packed.distinct()), ids)


def test_erasure_distinguishes_similar_ids(warehouse):
    active_ids = IDS[1::2]
    recent_orders = [
        make_shop_row(ORDERS, id_value, ingestion_timestamp=CUT)
        for id_value in active_ids
    ]
    write_shop_tables(warehouse, {ORDERS: recent_orders})
    erase_from_bronze(warehouse, CUT)
    customers = warehouse.bronze.customers.select("customer_id", "customer_unique_id")
    assert_rows_equal(
        customers,
        [(id_value, id_value if id_value in active_ids else None) for id_value in IDS],
    )
    reviews = warehouse.bronze.reviews.select("review_id", "review_comment_message")
    assert_rows_equal(
        reviews,
        [(id_value, "fine" if id_value in active_ids else None) for id_value in IDS],
    )
