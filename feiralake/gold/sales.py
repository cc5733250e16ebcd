"""Paid sales with additive measures, used as input to the three gold summaries.

Each sales row represents one or more rows of the wide silver table that belong to a paid order.
It contains the summaries' grouping columns, and their measures as sums and counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, row_number

from feiralake.entities import CATEGORY, LOADED_AT, Bronze
from feiralake.functions.measures import line_revenue
from feiralake.operators.ids import pack_ids
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import count_rows
from feiralake.silver.consolidated import ORDERS_CONSOLIDATED
from feiralake.silver.orders import sold_orders
from feiralake.silver.payments import PAYMENTS_SUMMARY, summarize_payments
from feiralake.sources.warehouse import Warehouse

CUSTOMER_GROUP = ["customer_id", "customer_city", "customer_state"]
CATEGORY_GROUP = [CATEGORY]
SELLER_GROUP = ["seller_id", "seller_city", "seller_state"]
ITEM_GROUPS = CATEGORY_GROUP + SELLER_GROUP
ORDER_COUNTS = {"category_orders": CATEGORY_GROUP, "seller_orders": SELLER_GROUP}


def with_payment_total(
    consolidated: DataFrame, payments_summary: DataFrame
) -> DataFrame:
    """Join the order-level `total_pago` to each row, dropping orders without a payment."""
    return lookup_join(
        consolidated, payments_summary.select("order_id", "total_pago"), "order_id"
    )


def sales_from_silver(warehouse: Warehouse, packed: bool = False) -> DataFrame:
    """Read sales from the two stored silver tables, applying `pack_ids` if `packed` is true."""
    tables = [
        warehouse.read("silver", name)
        for name in (ORDERS_CONSOLIDATED, PAYMENTS_SUMMARY)
    ]
    paid_sales = with_payment_total(*(map(pack_ids, tables) if packed else tables))
    score = col("review_score")
    order_measures = {
        "order_payments": col("total_pago"),
        "score_total": score,
        "scored_rows": _non_null_indicator(score),
    }
    return paid_sales.select(
        "order_id",
        *CUSTOMER_GROUP,
        *ITEM_GROUPS,
        *_alias_columns(_item_measures() | order_measures)
    )


def with_order_counts(sales: DataFrame) -> DataFrame:
    """Replace `order_id` with the `ORDER_COUNTS` flags, set to 1 on one row per order and group.

    This needs no shuffle if the sales are already partitioned by order, and distinct counts on the
    stored result need none either. Sales are pre-aggregated, so very large orders yield few rows.
    """
    keys = ["order_id", *CUSTOMER_GROUP, *ITEM_GROUPS]
    sums = [F.sum(name).alias(name) for name in sales.columns if name not in keys]

    def flag_first_row(group_cols: Sequence[str]) -> Column:
        row_num = row_number().over(
            Window.partitionBy("order_id", *group_cols).orderBy("order_id")
        )
        return (row_num == 1).cast("int")

    order_flags = {
        name: flag_first_row(group_cols) for name, group_cols in ORDER_COUNTS.items()
    }
    return sales.groupBy(keys).agg(*sums).withColumns(order_flags).drop("order_id")


def distinct_orders(sales: DataFrame, count_col: str) -> Column:
    """Sum the given `ORDER_COUNTS` column if present, otherwise count distinct order IDs."""
    return (
        F.sum(count_col) if count_col in sales.columns else count_distinct("order_id")
    )


def sales_from_bronze(
    bronze: Bronze, group_cols: Sequence[str] | None = None
) -> DataFrame:
    """Compute sales equivalent to `sales_from_silver` without building the wide table.

    To avoid join fan-out, reviews and duplicate customers, products and sellers are counted before
    the join and the counts multiplied. An order with 1,000 items and 1,000 reviews thus produces
    1,000 rows instead of a million. If only one grouping is needed, pass `group_cols` to also
    pre-aggregate the items before joining them to their orders.
    """
    products = count_rows(bronze.products, ["product_id", *CATEGORY_GROUP], "products")
    sellers = count_rows(bronze.sellers, SELLER_GROUP, "sellers")
    items = lookup_join(
        lookup_join(bronze.items, products, "product_id"), sellers, "seller_id"
    )
    fan_out = col("products") * col("sellers")
    item_measures = {name: value * fan_out for name, value in _item_measures().items()}
    keys = [
        "order_id",
        *[name for name in ITEM_GROUPS if group_cols is None or name in group_cols],
    ]
    if group_cols is None:
        items = items.select(*keys, *_alias_columns(item_measures))
    else:
        items = items.groupBy(keys).agg(
            *[F.sum(value).alias(name) for name, value in item_measures.items()]
        )

    customers = col("customers")
    reviews = col("reviews")
    item_rows = col("row_count")
    measures = {name: col(name) * (customers * reviews) for name in item_measures} | {
        "order_payments": col("total_pago") * (item_rows * customers * reviews),
        "score_total": item_rows * customers * col("review_points"),
        "scored_rows": item_rows * customers * col("scored_reviews"),
    }
    paid_sales = lookup_join(items, _paid_orders_by_location(bronze), "order_id")
    return paid_sales.select(*keys, *CUSTOMER_GROUP, *_alias_columns(measures))


def _paid_orders_by_location(bronze: Bronze) -> DataFrame:
    """Return sold, reviewed and paid orders, with one row per order and customer location."""
    reviews = bronze.reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        count("review_score").alias("scored_reviews"),
        F.sum("review_score").alias("review_points"),
    )
    orders = (
        sold_orders(
            bronze.orders.select("order_id", "customer_id", "order_status", LOADED_AT)
        )
        .join(reviews, "order_id")
        .join(
            summarize_payments(bronze.payments).select("order_id", "total_pago"),
            "order_id",
        )
    )
    return lookup_join(
        orders, count_rows(bronze.customers, CUSTOMER_GROUP, "customers"), "customer_id"
    )


def _item_measures() -> dict[str, Column]:
    """Return the item-level measure expressions for a single silver row."""
    return {
        "row_count": lit(1),
        "units": _non_null_indicator(col("order_item_id")),
        "revenue": line_revenue(),
        "revenue_rows": _non_null_indicator(line_revenue()),
        "freight": col("freight_value"),
        "freight_rows": _non_null_indicator(col("freight_value")),
    }


def _non_null_indicator(value: Column) -> Column:
    return value.isNotNull().cast("int")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
