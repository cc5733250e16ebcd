"""Deduplicated sold items and sold orders: the base tables for analyses and models.

Spark cannot push column pruning through latest-version deduplication. Callers therefore list the
columns they need, which avoids reading and shuffling other tables and columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from feiralake.entities import (
    CUSTOMERS,
    DELIVERED_AT,
    ITEMS,
    LOADED_AT,
    ORDERS,
    PERSON_ID,
    PRODUCTS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SELLERS,
    Bronze,
    Entity,
)
from feiralake.functions.measures import has_valid_score, line_revenue
from feiralake.functions.times import days_between
from feiralake.operators.ids import (
    ID_COLUMNS,
    pack_ids,
    pack_sortable_ids,
    unpack_ids,
    unpack_sortable_ids,
)
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import latest_per_key
from feiralake.silver.orders import sold_orders
from feiralake.sources.warehouse import Warehouse

ORDER_LINES = "order_lines"
ORDER_FACTS = "order_facts"

LINE_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_purchase_timestamp",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "customer_unique_id",
    "customer_state",
    "product_id",
    "product_category_name",
    "seller_id",
    "seller_state",
    "shipping_limit_date",
    "price",
    "freight_value",
    "line_revenue",
)

FACT_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_purchase_timestamp",
    "item_count",
    "revenue",
    "review_score",
    "delivery_days",
    "delay_days",
)


def order_lines(bronze: Bronze, *columns: str, distinct: bool = False) -> DataFrame:
    """Return one row per item of a sold order, whether or not it has a review or payment.

    `columns` defaults to `LINE_COLUMNS`. With `distinct`, each order's lines are deduplicated on
    `columns` before the join.
    """
    columns = columns or LINE_COLUMNS
    orders = sold_orders(_project_versions(bronze, ORDERS, ["order_status", *columns]))
    dimensions = [
        entity for entity in (PRODUCTS, SELLERS) if _attribute_columns(entity, columns)
    ]
    required_columns = [*ITEMS.key, *columns, *[entity.key[0] for entity in dimensions]]
    measures = {"line_revenue": line_revenue()} if "line_revenue" in columns else {}
    item_versions = (
        bronze.items if measures else _project_versions(bronze, ITEMS, required_columns)
    )
    orders = with_latest_attributes(orders, bronze, CUSTOMERS, columns)
    if not dimensions and not distinct:
        orders = orders.select(
            [name for name in orders.columns if name in required_columns]
        )
        return (
            _join_current_items(orders, item_versions)
            .withColumns(measures)
            .select(*columns)
        )
    items = current_items(item_versions).withColumns(measures)
    for entity in dimensions:
        items = with_latest_attributes(items, bronze, entity, columns)
    if distinct:
        items = items.select(
            [name for name in items.columns if name in ("order_id", *columns)]
        )
        items = items.distinct()
    # Leave the order id unpacked to preserve the existing partitioning on it.
    ids_to_pack = set(ID_COLUMNS) - {"order_id"}
    lines = lookup_join(
        pack_ids(items, ids_to_pack), pack_ids(orders, ids_to_pack), "order_id"
    )
    return unpack_ids(lines.select(*columns), ids_to_pack)


def order_facts(bronze: Bronze, *columns: str) -> DataFrame:
    """Return one row per sold order with items. A positive `delay_days` means a late delivery.

    `columns` defaults to `FACT_COLUMNS` and may also include any column of the orders table.
    """
    columns = columns or FACT_COLUMNS
    totals = (
        current_items(bronze.items)
        .groupBy("order_id")
        .agg(count("*").alias("item_count"), F.sum(line_revenue()).alias("revenue"))
    )
    # Both sides are unique on and partitioned by order id, so there is no skew or extra shuffle.
    facts = sold_orders(bronze.orders).join(totals, "order_id")
    if "review_score" in columns:
        facts = facts.join(order_scores(bronze.reviews), "order_id", "left")
    durations = {
        "delivery_days": days_between(PURCHASED_AT, DELIVERED_AT),
        "delay_days": days_between(ESTIMATED_DELIVERY, DELIVERED_AT),
    }
    return with_latest_attributes(
        facts.withColumns(durations), bronze, CUSTOMERS, columns
    ).select(*columns)


def current_items(items: DataFrame) -> DataFrame:
    """Return the latest version of each item that has an item number."""
    return latest_per_key(items, ITEMS.key)


def order_scores(reviews: DataFrame) -> DataFrame:
    """Return one `review_score` per order, from its latest review with a score from 1 to 5."""
    latest_review = F.max(struct("review_creation_date", LOADED_AT, "review_score"))
    valid_reviews = reviews.where(has_valid_score())
    return valid_reviews.groupBy("order_id").agg(
        latest_review["review_score"].alias("review_score")
    )


def with_latest_attributes(
    df: DataFrame, bronze: Bronze, entity: Entity, columns: Collection[str]
) -> DataFrame:
    """Left join the entity's latest attributes listed in `columns`; unmatched keys get nulls."""
    attributes = _attribute_columns(entity, columns)
    if not attributes:
        return df
    (key,) = entity.key
    latest = latest_per_key(_project_versions(bronze, entity, attributes), [key])
    return lookup_join(df, latest.select(key, *attributes), key, "left")


def build_order_lines(warehouse: Warehouse) -> DataFrame:
    """Overwrite the silver table of sold items, and return it."""
    return warehouse.publish("silver", ORDER_LINES, order_lines(warehouse.bronze))


def build_order_facts(warehouse: Warehouse) -> DataFrame:
    """Overwrite the silver table of sold orders, and return it."""
    return warehouse.publish("silver", ORDER_FACTS, order_facts(warehouse.bronze))


def _join_current_items(orders: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Join the latest version of each item to `orders`, which must have one row per order.

    The join co-locates an item's versions, so deduplicating afterwards saves a shuffle.
    """
    item_id_columns = ("product_id", "seller_id")
    order_id_columns = ("customer_id", PERSON_ID)
    lines = lookup_join(
        pack_sortable_ids(item_versions, item_id_columns),
        pack_ids(orders, order_id_columns),
        "order_id",
    )
    return unpack_ids(
        unpack_sortable_ids(current_items(lines), item_id_columns), order_id_columns
    )


def _attribute_columns(entity: Entity, columns: Collection[str]) -> list[str]:
    return [
        name for name in entity.columns if name in columns and name not in entity.key
    ]


def _project_versions(
    bronze: Bronze, entity: Entity, columns: Collection[str]
) -> DataFrame:
    """Select the entity's columns up to the last requested one, plus the load time.

    Later columns would only break ties between versions that match on all requested `columns`.
    """
    last_index = max(
        index for index, name in enumerate(entity.columns) if name in columns
    )
    return bronze.read(entity).select(*entity.columns[: last_index + 1], LOADED_AT)
