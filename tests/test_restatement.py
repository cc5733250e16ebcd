"""Test restatement of the consolidated silver table after loads are withdrawn."""

from datetime import datetime, timedelta

import pytest

from feiralake.bronze.withdrawal import withdraw_loads, read_withdrawn_rows
from feiralake.entities import CUSTOMERS, LOADED_AT, ORDERS, SELLERS
from feiralake.plans.run import run_warehouse
from feiralake.silver.consolidated import (
    CONSOLIDATED_COLUMNS,
    build_consolidated,
    consolidate,
)
from feiralake.silver.refresh import restate_consolidated
from tests.comparing import assert_rows_equal
from tests.shops import IDS, BASE_TIMESTAMP, make_shop_row, write_shop_tables

FAULTY_LOAD_TIME = datetime(2024, 2, 1)


@pytest.mark.parametrize("by_month", [False, True])
def test_only_orders_affected_by_withdrawal_are_recomputed(warehouse, by_month):
    faulty_rows = {
        entity: [
            make_shop_row(
                entity,
                key,
                order_status="canceled",
                ingestion_timestamp=FAULTY_LOAD_TIME,
            )
        ]
        for entity, key in zip((ORDERS, CUSTOMERS, SELLERS), IDS)
    }
    write_shop_tables(warehouse, faulty_rows)
    build_consolidated(warehouse, BASE_TIMESTAMP, by_month=by_month)
    for entity in faulty_rows:
        withdraw_loads(
            warehouse, entity, FAULTY_LOAD_TIME, FAULTY_LOAD_TIME + timedelta(days=1)
        )
    result = restate_consolidated(
        warehouse, read_withdrawn_rows(warehouse), FAULTY_LOAD_TIME
    )
    assert_rows_equal(
        result.select(CONSOLIDATED_COLUMNS), consolidate(warehouse.bronze).collect()
    )
    expected_load_times = [
        (key, FAULTY_LOAD_TIME if key in IDS[:3] else BASE_TIMESTAMP) for key in IDS
    ]
    assert_rows_equal(result.select("order_id", LOADED_AT), expected_load_times)


def test_run_rejects_source_files_combined_with_changed_rows(warehouse, tmp_path):
    with pytest.raises(ValueError, match="either"):
        run_warehouse(
            warehouse,
            str(tmp_path),
            str(tmp_path),
            changed=read_withdrawn_rows(warehouse),
        )
