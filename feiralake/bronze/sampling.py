"""Deterministic sampling of production data for development, preserving referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit, md5

from feiralake.bronze.load import import_history
from feiralake.entities import (
    CUSTOMERS,
    ENTITIES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Bronze,
)
from feiralake.operators.joins import semi_join
from feiralake.operators.rows import union_all
from feiralake.session import map_concurrently, materialize
from feiralake.sources.warehouse import Warehouse


def sample_by_order(bronze: Bronze, hash_prefix: str = "0") -> Bronze:
    """Sample orders whose `order_id` MD5 hash starts with `hash_prefix`, plus all related rows.

    Each hex digit in the prefix reduces the sampling fraction by a factor of 16.
    """
    orders_df = materialize(
        bronze.orders.where(md5("order_id").startswith(hash_prefix))
    )
    items_df = materialize(semi_join(bronze.items, orders_df, "order_id"))
    sampled_dfs = {
        ORDERS: orders_df,
        ITEMS: items_df,
        PAYMENTS: semi_join(bronze.payments, orders_df, "order_id"),
        REVIEWS: semi_join(bronze.reviews, orders_df, "order_id"),
        CUSTOMERS: semi_join(bronze.customers, orders_df, "customer_id"),
        PRODUCTS: semi_join(bronze.products, items_df, "product_id"),
        SELLERS: semi_join(bronze.sellers, items_df, "seller_id"),
    }
    return Bronze(lambda entity: sampled_dfs[entity])


def populate_dev(source: Bronze, dev: Warehouse, hash_prefix: str = "0") -> DataFrame:
    """Overwrite each bronze table in `dev` with a sample; return row and distinct ID counts."""
    if dev.env != "dev":
        raise ValueError(f"a sample may only replace dev, not {dev.env}")
    sample = sample_by_order(source, hash_prefix)
    entities = ENTITIES.values()
    map_concurrently(
        dev.spark,
        lambda entity: import_history(dev, entity, sample.read(entity)),
        entities,
    )
    return union_all(
        dev.read("bronze", entity.name).agg(
            lit(entity.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(entity.columns[0]).alias("key_count"),
        )
        for entity in entities
    )
