"""Individual pipeline steps on a snapshot folder, for tracing the lineage of a published metric.

Each function runs the same code as the pipeline and returns the intermediate result.
"""

from pyspark.sql import DataFrame, SparkSession

from feiralake.bronze.load import import_history
from feiralake.entities import (
    CUSTOMERS,
    ITEMS,
    LOADED_AT,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from feiralake.functions.measures import line_revenue, revenue_per_order
from feiralake.gold.export import export_summary, read_summary_export
from feiralake.gold.kpis import filter_eligible_sellers
from feiralake.gold.queries import summary_from_snapshot
from feiralake.gold.sales import (
    CATEGORY_GROUP,
    CUSTOMER_GROUP,
    SELLER_GROUP,
    with_payment_total,
)
from feiralake.gold.summaries import CUSTOMER_SUMMARY, PRODUCT_SUMMARY, SELLER_SUMMARY
from feiralake.operators.ranking import ranking_order, top_k
from feiralake.operators.rows import with_load_time
from feiralake.session import create_scratch_folder
from feiralake.silver.consolidated import consolidate, join_entity
from feiralake.silver.orders import current_orders, drop_orders_missing_ids, sold_orders
from feiralake.silver.payments import summarize_payments
from feiralake.sources.csv_files import read_entity_files
from feiralake.sources.landing import restore_files
from feiralake.sources.snapshot import (
    HISTORY_END,
    LOAD_TIME,
    create_empty_warehouse,
    loaded_before,
    read_bronze,
    read_landing,
)


def read_typed_files(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the entity's landing files as typed rows, including the source file name."""
    files = restore_files(
        read_landing(spark, data_dir), entity, create_scratch_folder(spark)
    )
    return read_entity_files(spark, entity, files)


def typed_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item landing files, with null for values that cannot be cast."""
    return read_typed_files(spark, data_dir, ITEMS)


def typed_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review landing files, preserving line breaks in comments."""
    return read_typed_files(spark, data_dir, REVIEWS)


def stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the bronze products into dev and read them back by layer, environment and name."""
    warehouse = create_empty_warehouse(spark, "dev")
    import_history(warehouse, PRODUCTS, read_bronze(spark, data_dir).products)
    return warehouse.bronze.products


def appended_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the payment history, append the later payments and read it back."""
    table = create_empty_warehouse(spark).table("silver", "payments")
    payments = read_bronze(spark, data_dir).payments
    table.append(payments.where(loaded_before(HISTORY_END)))
    table.append(payments.where(~loaded_before(HISTORY_END)))
    return table.read()


def exported_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product summary to a single file and read it back."""
    warehouse = create_empty_warehouse(spark)
    folder = create_scratch_folder(spark)
    summary = summary_from_snapshot(spark, data_dir, PRODUCT_SUMMARY)
    warehouse.publish("gold", PRODUCT_SUMMARY, summary)
    export_summary(warehouse, PRODUCT_SUMMARY, folder)
    return read_summary_export(warehouse, PRODUCT_SUMMARY, folder)


def restamped_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with their ingestion timestamps set to the run's load time."""
    return with_load_time(read_bronze(spark, data_dir).payments, LOAD_TIME)


def identified_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cleaning step: drop order versions with a missing order or customer ID."""
    return drop_orders_missing_ids(read_bronze(spark, data_dir).orders)


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second cleaning step: deduplicate to the latest remaining version of each order."""
    return current_orders(read_bronze(spark, data_dir).orders)


def sold_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third cleaning step: filter to delivered or shipped orders."""
    return sold_orders(read_bronze(spark, data_dir).orders)


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sold orders to their item rows."""
    bronze = read_bronze(spark, data_dir)
    return join_entity(sold_orders(bronze.orders), bronze, ITEMS)


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sold orders to all matching customer rows."""
    bronze = read_bronze(spark, data_dir)
    return join_entity(sold_orders(bronze.orders), bronze, CUSTOMERS)


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to all matching product rows."""
    bronze = read_bronze(spark, data_dir)
    return join_entity(bronze.items.drop(LOADED_AT), bronze, PRODUCTS)


def items_with_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to all matching seller rows."""
    bronze = read_bronze(spark, data_dir)
    return join_entity(bronze.items.drop(LOADED_AT), bronze, SELLERS)


def items_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item of a sold order to every review of that order."""
    return join_entity(
        orders_with_items(spark, data_dir), read_bronze(spark, data_dir), REVIEWS
    )


def consolidated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all joins and select the silver columns, without adding the load time."""
    return consolidate(read_bronze(spark, data_dir))


def paid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated rows of paid orders, each with its order's payment total."""
    bronze = read_bronze(spark, data_dir)
    return with_payment_total(consolidate(bronze), summarize_payments(bronze.payments))


def item_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue (price plus freight) of each item row."""
    items = read_bronze(spark, data_dir).items
    return items.select(*ITEMS.key, line_revenue().alias("line_revenue"))


def payment_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment total and instalment count per order."""
    summary = summarize_payments(read_bronze(spark, data_dir).payments)
    return summary.select("order_id", "total_pago", "quantidade_parcelas")


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment methods used for each order."""
    summary = summarize_payments(read_bronze(spark, data_dir).payments)
    return summary.select("order_id", "formas_pagamento_utilizadas")


def category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold per category."""
    summary = summary_from_snapshot(spark, data_dir, PRODUCT_SUMMARY)
    return summary.select(*CATEGORY_GROUP, "total_units_sold")


def seller_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order count per seller."""
    summary = summary_from_snapshot(spark, data_dir, SELLER_SUMMARY)
    return summary.select(*SELLER_GROUP, "total_orders")


def customer_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order value, averaged over their rows."""
    summary = summary_from_snapshot(spark, data_dir, CUSTOMER_SUMMARY)
    return summary.select(*CUSTOMER_GROUP, "avg_order_value")


def category_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average freight per category, rounded to cents."""
    summary = summary_from_snapshot(spark, data_dir, PRODUCT_SUMMARY)
    return summary.select(*CATEGORY_GROUP, "avg_freight_value")


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average review score as a decimal."""
    summary = summary_from_snapshot(spark, data_dir, CUSTOMER_SUMMARY)
    return summary.select(*CUSTOMER_GROUP, "avg_review_score")


def competing_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers that meet the minimum order count for the top-seller ranking."""
    return filter_eligible_sellers(
        summary_from_snapshot(spark, data_dir, SELLER_SUMMARY)
    )


def seller_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order, the ranking metric, for all sellers regardless of eligibility."""
    summary = summary_from_snapshot(spark, data_dir, SELLER_SUMMARY)
    return summary.select(*SELLER_GROUP, revenue_per_order().alias("media_pedido"))


def top_category_rows(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the full summary rows of the top `k` categories by revenue."""
    summary = summary_from_snapshot(spark, data_dir, PRODUCT_SUMMARY)
    return top_k(summary, ranking_order("total_revenue", CATEGORY_GROUP), k)
