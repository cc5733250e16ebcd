"""Audit the consolidated silver table for dropped orders and join fan-out without building it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when

from feiralake.entities import LOADED_AT, Bronze
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import count_rows, drop_null_rows
from feiralake.silver.orders import is_sold, sold_orders


def drop_reasons(bronze: Bronze) -> DataFrame:
    """Label each order 'kept' if it reaches gold, otherwise with the first reason it is dropped."""
    version = struct(LOADED_AT, "customer_id", "order_status")
    orders = (
        drop_null_rows(bronze.orders, ["order_id"])
        .groupBy("order_id")
        .agg(F.max(when(col("customer_id").isNotNull(), version)).alias("current"))
        .select("order_id", "current.customer_id", "current.order_status")
    )
    item_counts = (
        _items_with_match_counts(bronze, "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.max("products").alias("products"),
            F.max(col("products") * col("sellers")).alias("sellers"),
        )
    )
    orders_with_counts = (
        orders.join(item_counts, "order_id", "left")
        .join(count_rows(bronze.reviews, ["order_id"], "reviews"), "order_id", "left")
        .join(count_rows(bronze.payments, ["order_id"], "payments"), "order_id", "left")
    )
    customer_counts = count_rows(bronze.customers, ["customer_id"], "customers")
    outcome = (
        when(isnull("customer_id"), "no_customer_id")
        .when(isnull("order_status") | ~is_sold(), "other_status")
        .when(isnull("items"), "no_items")
        .when(isnull("customers"), "unknown_customer")
        .when(isnull("products"), "unknown_product")
        .when(isnull("sellers"), "unknown_seller")
        .when(isnull("reviews"), "no_review")
        .when(isnull("payments"), "no_payment")
        .otherwise("kept")
    )
    joined = lookup_join(orders_with_counts, customer_counts, "customer_id", "left")
    return joined.select("order_id", outcome.alias("outcome"))


def fanout_audit(bronze: Bronze) -> DataFrame:
    """Return orders with more silver rows than distinct item numbers, and their fan-out factors."""
    match_count = col("products") * col("sellers")
    item_counts = (
        _items_with_match_counts(bronze, "inner")
        .groupBy("order_id")
        .agg(
            F.sum(match_count).alias("matched_rows"),
            # Wrap in a struct so that a null item number counts as a distinct value.
            count_distinct(struct("order_item_id")).alias("item_numbers"),
            count("*").alias("item_rows"),
        )
    )
    orders = (
        sold_orders(
            bronze.orders.select("order_id", "customer_id", "order_status", LOADED_AT)
        )
        .join(item_counts, "order_id")
        .join(count_rows(bronze.reviews, ["order_id"], "review_rows"), "order_id")
    )
    customer_counts = count_rows(bronze.customers, ["customer_id"], "customer_rows")
    silver_rows = col("matched_rows") * col("review_rows") * col("customer_rows")
    audit = lookup_join(orders, customer_counts, "customer_id").select(
        "order_id",
        silver_rows.alias("silver_rows"),
        "item_numbers",
        "item_rows",
        "review_rows",
        "customer_rows",
        (col("matched_rows") > col("item_rows")).alias("repeated_product_or_seller"),
    )
    return audit.where(col("silver_rows") > col("item_numbers"))


def _items_with_match_counts(bronze: Bronze, how: str) -> DataFrame:
    """Return item rows with their counts of matching `products` and `sellers` rows."""
    products = count_rows(bronze.products, ["product_id"], "products")
    sellers = count_rows(bronze.sellers, ["seller_id"], "sellers")
    return lookup_join(
        lookup_join(bronze.items, products, "product_id", how),
        sellers,
        "seller_id",
        how,
    )
