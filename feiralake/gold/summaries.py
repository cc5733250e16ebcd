"""Gold summary tables by customer, product category and seller.

These aggregate rows of the wide silver table, where an item appears once per review. The summaries
in `net` count each item once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feiralake.entities import Bronze
from feiralake.functions.measures import (
    REVENUE_TYPE,
    mean_amount,
    mean_score,
    score_as_decimal,
)
from feiralake.gold.sales import (
    CATEGORY_GROUP,
    CUSTOMER_GROUP,
    SELLER_GROUP,
    distinct_orders,
    sales_from_bronze,
    sales_from_silver,
)
from feiralake.session import map_concurrently, scratch_table
from feiralake.sources.warehouse import Warehouse

CUSTOMER_SUMMARY = "customer_summary"
PRODUCT_SUMMARY = "product_summary"
SELLER_SUMMARY = "seller_summary"

# Grouping columns that define the grain of each summary.
GROUPS = {
    CUSTOMER_SUMMARY: CUSTOMER_GROUP,
    PRODUCT_SUMMARY: CATEGORY_GROUP,
    SELLER_SUMMARY: SELLER_GROUP,
}

CATEGORY_SUMS = ("units", "revenue", "freight", "freight_rows")


def customer_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer account and location.

    `total_orders` and `avg_order_value` are based on row counts, not distinct orders.
    """
    avg_order_value = mean_amount(F.sum("revenue"), F.sum("revenue_rows"))
    return sales.groupBy(CUSTOMER_GROUP).agg(
        F.sum("row_count").alias("total_orders"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        avg_order_value.cast("decimal(12,2)").alias("avg_order_value"),
        score_as_decimal(_mean_review_score()).alias("avg_review_score"),
    )


def product_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales by product category, treating null as its own category."""
    totals = sales.groupBy(CATEGORY_GROUP).agg(
        distinct_orders(sales, "category_orders").alias("orders"),
        *[F.sum(column).alias(column) for column in CATEGORY_SUMS],
    )
    return finalize_product_summary(totals)


def finalize_product_summary(totals: DataFrame) -> DataFrame:
    """Build the product summary from each category's distinct `orders` and `CATEGORY_SUMS`."""
    avg_freight = mean_amount(col("freight"), col("freight_rows"))
    return totals.select(
        *CATEGORY_GROUP,
        col("units").alias("total_units_sold"),
        col("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        col("orders").alias("total_orders"),
        avg_freight.cast("decimal(11,2)").alias("avg_freight_value"),
    )


def seller_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales by seller and location.

    `total_revenue` counts the full order payment once per row.
    """
    return sales.groupBy(SELLER_GROUP).agg(
        distinct_orders(sales, "seller_orders").alias("total_orders"),
        F.sum("order_payments").cast("decimal(30,2)").alias("total_revenue"),
        _mean_review_score().alias("avg_review_score"),
    )


SUMMARIES = {
    CUSTOMER_SUMMARY: customer_summary,
    PRODUCT_SUMMARY: product_summary,
    SELLER_SUMMARY: seller_summary,
}


def summary_from_bronze(bronze: Bronze, name: str) -> DataFrame:
    """Compute the summary `name` directly from bronze, bypassing the silver tables."""
    return SUMMARIES[name](sales_from_bronze(bronze, GROUPS[name]))


def build_summary(warehouse: Warehouse, name: str, mode: str = "append") -> DataFrame:
    """Aggregate the stored silver tables into the gold table `name` and return that table."""
    return warehouse.publish(
        "gold", name, SUMMARIES[name](sales_from_silver(warehouse)), mode
    )


def build_summaries_from_bronze(warehouse: Warehouse) -> None:
    """Overwrite all three gold summaries directly from bronze. Use when silver is not needed."""
    sales = scratch_table(sales_from_bronze(warehouse.bronze))
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.publish("gold", name, SUMMARIES[name](sales)),
        SUMMARIES,
    )


def _mean_review_score() -> Column:
    return mean_score(F.sum("score_total"), F.sum("scored_rows"))
