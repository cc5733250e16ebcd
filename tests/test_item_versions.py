"""Deduplicating item versions adds no extra shuffle. All IDs are synthetic."""

from itertools import product

from feiralake.entities import ITEMS, ORDERS, Bronze
from feiralake.operators.ids import pack_sortable_ids, unpack_sortable_ids
from feiralake.silver.order_lines import order_lines
from tests.comparing import assert_rows_equal, executed_plan
from tests.shops import IDS, make_shop_row


def test_packed_sortable_ids_preserve_string_order(spark):
    prefixes = ["", *(digit * count for digit in "09af" for count in (1, 30, 31, 32))]
    chars = ["", *"\0\n/019:A`aefgé𠀀"]
    ids = sorted({"".join(parts) for parts in product(prefixes, chars, chars)})
    df = spark.createDataFrame(
        [(value,) for value in (*reversed(ids), None)], "id string"
    )
    sorted_df = unpack_sortable_ids(pack_sortable_ids(df, ["id"]).orderBy("id"), ["id"])
    assert [row.id for row in sorted_df.collect()] == [None, *ids]


def test_items_are_shuffled_once_and_ties_break_by_max_id(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tied_ids = {key: (key, next_key) for key, next_key in zip(IDS, IDS[1:])}
    items = [
        make_shop_row(ITEMS, key, product_id=product_id)
        for key in tied_ids
        for product_id in tied_ids[key]
    ]
    rows = {ORDERS: [make_shop_row(ORDERS, key) for key in IDS], ITEMS: items}
    bronze = Bronze(
        lambda entity: session.createDataFrame(rows[entity], entity.bronze_schema)
    )
    lines = order_lines(bronze, "customer_id", "product_id")
    assert_rows_equal(lines, [(key, max(ids)) for key, ids in tied_ids.items()])
    shuffles = [
        node for node in executed_plan(lines).splitlines() if "Exchange" in node
    ]
    assert shuffles and not any("order_item_id" in node for node in shuffles)
