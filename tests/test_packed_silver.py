"""The consolidated and payments silver tables are built without shuffling IDs as strings."""

from feiralake.entities import ORDERS, PAYMENTS
from feiralake.silver import consolidated
from feiralake.silver.orders import sold_orders
from feiralake.silver.payments import build_payments_summary
from feiralake.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal, executed_plan
from tests.shops import DIGEST, IDS, make_shop_row, write_shop_tables


def test_order_versions_use_packed_ids_and_ties_break_by_max_customer_id(
    warehouse, monkeypatch
):
    def spy_sold_orders(versions):
        id_lengths.append(
            versions.selectExpr("min(octet_length(customer_id))").first()[0]
        )
        assert versions.where(versions.customer_id == DIGEST).isEmpty()
        return sold_orders(versions)

    tied_ids = list(zip(IDS, [*IDS[1:], DIGEST]))
    id_lengths = []
    write_shop_tables(
        warehouse,
        {
            ORDERS: [
                make_shop_row(ORDERS, key, customer_id=other_id)
                for key, other_id in tied_ids
            ]
        },
    )
    monkeypatch.setattr(consolidated, "sold_orders", spy_sold_orders)
    result = consolidated.consolidate(warehouse.bronze).select(
        "order_id", "customer_id"
    )
    assert_rows_equal(result, [(key, max(key, other_id)) for key, other_id in tied_ids])
    assert id_lengths == [17]


def test_payments_are_aggregated_by_packed_id(warehouse, monkeypatch):
    write_shop_tables(
        warehouse,
        {PAYMENTS: [make_shop_row(PAYMENTS, key) for key in (*IDS, None, None)]},
    )
    monkeypatch.setattr(Warehouse, "publish", lambda _, layer, name, df, mode: df)
    summary = build_payments_summary(warehouse).selectExpr(
        "order_id", "int(total_pago)"
    )
    assert_rows_equal(summary, [(key, 2) for key in (*IDS, None)])
    assert "unhex(order_id" in executed_plan(summary)
