"""Order deduplication, filtering by sold status, and upserts into the current orders table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feiralake.entities import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    LOADED_AT,
    ORDERS,
    PURCHASED_AT,
)
from feiralake.operators.merge import (
    MERGE_PARTITION_COLUMN,
    resolve_key_partition,
    merge_batch,
)
from feiralake.operators.rows import latest_per_key, latest_version, drop_null_rows
from feiralake.sources.warehouse import Warehouse

# The statuses of orders that count as sales.
SOLD_STATUSES = ("delivered", "shipped")

# Order lifecycle timestamps, in expected chronological order.
MILESTONES = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)

CURRENT_ORDERS = "current_orders"


def drop_orders_missing_ids(orders: DataFrame) -> DataFrame:
    """Drop order rows with a null order id or customer id."""
    return drop_null_rows(orders, ["order_id", "customer_id"])


def is_sold() -> Column:
    return col("order_status").isin(*SOLD_STATUSES)


def current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order, ignoring rows with a null order or customer id."""
    return latest_per_key(drop_orders_missing_ids(orders), ORDERS.key)


def sold_orders(orders: DataFrame) -> DataFrame:
    """Return the current orders that count as sales, without the load time column.

    Deduplication runs before the status filter, so an order cancelled after delivery is excluded.
    """
    return current_orders(orders).where(is_sold()).drop(LOADED_AT)


def upsert_orders(
    warehouse: Warehouse, versions: DataFrame, full_refresh: bool = False
) -> DataFrame:
    """Upsert a batch of order versions into the current orders table, and return the table.

    A version replaces the stored one only if it is newer, so the upsert is idempotent and batches
    may arrive out of order. `full_refresh` discards the existing rows.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        latest = latest_version(ORDERS.columns[1:]).alias("latest")
        latest_orders = df.groupBy("order_id").agg(latest, resolve_key_partition())
        return latest_orders.select("order_id", "latest.*", MERGE_PARTITION_COLUMN)

    table = warehouse.table("silver", CURRENT_ORDERS)
    merge_batch(
        table, drop_orders_missing_ids(versions), "order_id", keep_latest, full_refresh
    )
    return table.read().select(*ORDERS.columns, LOADED_AT)
