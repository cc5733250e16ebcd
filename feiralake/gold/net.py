"""Gold tables that count every sold item and order once, unlike the published summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
)

from feiralake.entities import CATEGORY, SHIPPED_AT, PERSON_ID, PURCHASED_AT
from feiralake.functions.measures import REVENUE_TYPE, zero_if_null, safe_divide
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import drop_null_rows
from feiralake.session import materialize
from feiralake.silver.consolidated import PURCHASE_MONTH, with_purchase_month

PERSON_SUMMARY = "person_summary"
CATEGORY_SUMMARY_NET = "category_summary_net"
SELLER_SUMMARY_NET = "seller_summary_net"
REVENUE_CUBE = "revenue_cube"


def person_summary(facts: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and review scores per person, across all of their accounts."""
    return (
        drop_null_rows(facts, [PERSON_ID])
        .groupBy(PERSON_ID)
        .agg(
            count("*").alias("total_orders"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
            safe_divide(F.sum("revenue"), count("revenue")).alias("avg_order_value"),
            avg("review_score").alias("avg_review_score"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )


def category_summary_net(
    order_lines: DataFrame, product_summary: DataFrame
) -> DataFrame:
    """Compute net sales per category and how much the published product summary overstates them."""
    net_sales = order_lines.groupBy(CATEGORY).agg(
        count("*").alias("units"),
        F.sum("line_revenue").alias("total_revenue"),
        count_distinct("order_id").alias("orders"),
        safe_divide(F.sum("freight_value"), count("freight_value")).alias(
            "avg_freight_value"
        ),
    )
    reported_sales = product_summary.select(
        col(CATEGORY).alias("reported_category"),
        col("total_revenue").alias("reported_revenue"),
    )
    join_condition = col(CATEGORY).eqNullSafe(col("reported_category"))
    return net_sales.join(reported_sales, join_condition, "full").select(
        coalesce(CATEGORY, "reported_category").alias(CATEGORY),
        zero_if_null("units").alias("total_units_sold"),
        "total_revenue",
        zero_if_null("orders").alias("total_orders"),
        "avg_freight_value",
        "reported_revenue",
        (zero_if_null("reported_revenue") - zero_if_null("total_revenue")).alias(
            "overstatement"
        ),
    )


def seller_summary_net(order_lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate each seller's own order lines. `scores` must have one `review_score` per order."""
    is_shipped_late = col(SHIPPED_AT) > col("shipping_limit_date")
    seller_orders = order_lines.groupBy("seller_id", "seller_state", "order_id").agg(
        count("*").alias("units"),
        F.sum("line_revenue").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        count("freight_value").alias("freight_rows"),
        count_if(is_shipped_late).alias("late_units"),
    )
    return (
        lookup_join(
            seller_orders, scores.select("order_id", "review_score"), "order_id", "left"
        )
        .groupBy("seller_id", "seller_state")
        .agg(
            count("*").alias("total_orders"),
            F.sum("units").alias("total_units_sold"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
            safe_divide(F.sum("freight"), F.sum("freight_rows")).alias(
                "avg_freight_value"
            ),
            F.sum("late_units").alias("late_units"),
            avg("review_score").alias("avg_review_score"),
        )
    )


def state_distribution(facts: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue per customer state, with order and revenue shares."""
    state_totals = materialize(
        facts.groupBy("customer_state").agg(
            count_distinct(PERSON_ID).alias("buyers"),
            count("*").alias("total_orders"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        )
    )
    share_measures = {"order_share": "total_orders", "revenue_share": "total_revenue"}
    return state_totals.withColumns(
        {
            share_col: safe_divide(
                col(measure), state_totals.agg(F.sum(measure)).scalar()
            )
            for share_col, measure in share_measures.items()
        }
    )


def revenue_cube(order_lines: DataFrame) -> DataFrame:
    """Aggregate units, orders and revenue by month, state and category, with all subtotals.

    `grouping_level` is a bitmask of the rolled-up dimensions: month = 4, state = 2, category = 1.

    An order has one month and one state, so order counts are additive across those dimensions. Only
    category needs a separate distinct count, so order lines expand 2x rather than a plain cube's 8x.
    """
    order_dims = [PURCHASE_MONTH, "customer_state"]
    base_totals = (
        with_purchase_month(order_lines)
        .groupingSets([[*order_dims, CATEGORY], order_dims], *order_dims, CATEGORY)
        .agg(
            grouping(CATEGORY).alias("all_categories"),
            count("*").alias("units"),
            count_distinct("order_id").alias("order_count"),
            F.sum("line_revenue").alias("revenue"),
        )
    )
    category_dims = [CATEGORY, "all_categories"]
    grouping_sets = [
        [*dims, *category_dims]
        for dims in (order_dims, order_dims[:1], order_dims[1:], [])
    ]
    subtotals = base_totals.groupingSets(
        grouping_sets, *order_dims, *category_dims
    ).agg(
        (grouping(PURCHASE_MONTH) * 4 + grouping("customer_state") * 2).alias(
            "place_level"
        ),
        F.sum("units").alias("units"),
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )
    level = (col("place_level") + col("all_categories")).alias("grouping_level")
    return subtotals.select(
        level, *order_dims, CATEGORY, "units", "order_count", "revenue"
    )
