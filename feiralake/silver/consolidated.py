"""Denormalized silver table: each item of a sold order joined to each review of that order."""

from datetime import datetime

from pyspark.sql import DataFrame

from feiralake.entities import (
    CUSTOMERS,
    ITEMS,
    LOADED_AT,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    Bronze,
    Entity,
)
from feiralake.functions.times import month_of
from feiralake.operators.ids import (
    pack_ids,
    pack_sortable_ids,
    rebalanced,
    unpack_ids,
    unpack_sortable_ids,
)
from feiralake.operators.joins import lookup_join, null_safe_join
from feiralake.operators.rows import drop_null_rows, with_load_time
from feiralake.silver.orders import drop_orders_missing_ids, sold_orders
from feiralake.sources.tables import Table
from feiralake.sources.warehouse import Warehouse

ORDERS_CONSOLIDATED = "orders_consolidated"
PURCHASE_MONTH = "purchase_month"

# Join key for each table joined to the orders, listed in output column order.
JOIN_KEYS = {
    ITEMS: "order_id",
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    SELLERS: "seller_id",
    REVIEWS: "order_id",
}

CONSOLIDATED_COLUMNS = ORDERS.columns + [
    name
    for entity, key in JOIN_KEYS.items()
    for name in entity.columns
    if name not in (key, "review_id")
]


def join_entity(rows: DataFrame, bronze: Bronze, entity: Entity) -> DataFrame:
    """Inner join `rows` to the entity's bronze table on its join key, dropping null keys."""
    join_key = [JOIN_KEYS[entity]]
    entity_rows = drop_null_rows(bronze.read(entity), join_key).drop(LOADED_AT)
    return null_safe_join(drop_null_rows(rows, join_key), entity_rows, join_key)


def consolidate(bronze: Bronze) -> DataFrame:
    """Join sold orders to their items, customer, products, sellers and reviews.

    Orders missing any of the five are dropped. Only orders are deduplicated, so duplicate keys in
    the other tables cause fan-out. Use `order_lines` to avoid both effects.
    """
    packed = Bronze(
        lambda entity: pack_ids(
            drop_null_rows(bronze.read(entity), [JOIN_KEYS[entity]])
        )
    )
    # The customer id is a tie-breaker between versions, so preserve its sort order until deduplication.
    versions = pack_sortable_ids(
        pack_ids(drop_orders_missing_ids(bronze.orders), ["order_id"]), ["customer_id"]
    )
    orders = unpack_sortable_ids(sold_orders(versions), ["customer_id"])
    orders = join_entity(pack_ids(orders, ["customer_id"]), packed, CUSTOMERS)
    orders = join_entity(orders, packed, REVIEWS)
    items = join_entity(packed.items.drop(LOADED_AT), packed, PRODUCTS)
    items = join_entity(items, packed, SELLERS)
    # Join items to orders last to avoid shuffling the widest rows.
    return unpack_ids(
        lookup_join(items, orders, "order_id").select(CONSOLIDATED_COLUMNS)
    )


def with_purchase_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PURCHASE_MONTH, month_of(PURCHASED_AT))


def is_partitioned_by_month(table: Table) -> bool:
    return table.exists() and PURCHASE_MONTH in table.read().columns


def build_consolidated(
    warehouse: Warehouse,
    load_time: datetime | None = None,
    mode: str = "append",
    by_month: bool = False,
) -> DataFrame:
    """Consolidate all of bronze into the silver table, and return the table.

    `by_month` partitions it by `purchase_month`. An already partitioned table stays partitioned.
    """
    table = warehouse.table("silver", ORDERS_CONSOLIDATED)
    rows = with_load_time(consolidate(warehouse.bronze), load_time)
    if by_month or is_partitioned_by_month(table):
        rows = rebalanced(with_purchase_month(rows), PURCHASE_MONTH)
        table.save(rows, mode, [PURCHASE_MONTH])
    else:
        table.save(rows, mode)
    return table.read()
