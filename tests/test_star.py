"""Tests for the star schema fact table and surrogate key stability across refreshes."""

from feiralake.gold.queries import gold_star_schema
from feiralake.gold.star import DIMENSIONS, read_star, refresh_star
from feiralake.silver.sql import ORDER_LINES, SOLD_ORDERS
from feiralake.sources.snapshot import HISTORY_END, as_of, create_snapshot_warehouse
from tests.comparing import assert_matches_sql, assert_rows_equal, executed_plan
from tests.shops import IDS, write_shop_tables


def test_facts_joined_to_dimensions_match_order_lines(spark, awkward):
    expected_sql = f"""SELECT order_id, order_item_id, l.order_purchase_timestamp::DATE AS purchase_date,
        customer_id, customer_state, product_id, product_category_name, seller_id, seller_state,
        line_revenue FROM ({ORDER_LINES}) l JOIN ({SOLD_ORDERS}) USING (order_id)"""
    surrogate_keys = [key for _, key in DIMENSIONS.values()]
    assert_matches_sql(
        gold_star_schema(spark, awkward).drop(*surrogate_keys), expected_sql, awkward
    )


def test_surrogate_keys_are_stable_and_unique(spark, marketplace):
    warehouse = create_snapshot_warehouse(spark, marketplace)

    def refresh_and_collect_keys(warehouse_view):
        refresh_star(warehouse_view)
        return {
            (name, *row)
            for entity, (name, key) in DIMENSIONS.items()
            for row in warehouse.read("gold", name).select(key, *entity.key).collect()
        }

    initial_keys = refresh_and_collect_keys(as_of(warehouse, HISTORY_END))
    all_keys = refresh_and_collect_keys(warehouse)
    assert (
        initial_keys
        < all_keys
        == refresh_and_collect_keys(as_of(warehouse, HISTORY_END))
    )
    assert (
        len(all_keys)
        == len({row[:2] for row in all_keys})
        == len({row[::2] for row in all_keys})
    )


def test_ids_are_packed_for_shuffle_and_surrogate_keys_follow_string_order(warehouse):
    write_shop_tables(warehouse)
    refresh_star(warehouse)
    facts_df = read_star(warehouse).select(
        "customer_key", "order_id", "customer_id", "seller_id"
    )
    assert_rows_equal(
        facts_df, [(key, name, name, name) for key, name in enumerate(sorted(IDS), 1)]
    )
    assert "unhex(order_id" in executed_plan(facts_df)
