"""Sales analytics: category trends, top products, seller concentration and payment mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from feiralake.entities import CATEGORY, PAYMENTS
from feiralake.functions.measures import REVENUE_TYPE, zero_if_null, safe_divide
from feiralake.functions.times import month_number
from feiralake.operators.joins import lookup_join
from feiralake.operators.ranking import ranking_order, top_k_per_group
from feiralake.operators.rows import latest_per_key, drop_null_rows
from feiralake.operators.running import running_totals
from feiralake.silver.consolidated import PURCHASE_MONTH, with_purchase_month
from feiralake.silver.orders import sold_orders


def category_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month growth and a running total."""
    monthly_sales = (
        drop_null_rows(with_purchase_month(lines), [PURCHASE_MONTH])
        .groupBy(CATEGORY, PURCHASE_MONTH)
        .agg(
            count("*").alias("units"),
            zero_if_null(F.sum("line_revenue")).alias("revenue"),
        )
    )
    window = Window.partitionBy(CATEGORY).orderBy(month_number(PURCHASE_MONTH))
    prev_revenue = zero_if_null(
        F.sum("revenue").over(window.rangeBetween(-1, -1))
    ).cast(REVENUE_TYPE)
    return monthly_sales.withColumns(
        {
            "previous_revenue": prev_revenue,
            "growth": when(
                prev_revenue > 0,
                safe_divide(col("revenue") - prev_revenue, prev_revenue),
            ),
            "running_revenue": F.sum("revenue").over(window).cast(REVENUE_TYPE),
        }
    )


def top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` products by revenue in each category."""
    products = (
        drop_null_rows(lines, ["product_id"])
        .groupBy(CATEGORY, "product_id")
        .agg(count("*").alias("units"), F.sum("line_revenue").alias("revenue"))
    )
    ranked = top_k_per_group(
        products, [CATEGORY], ranking_order("revenue", ["product_id"]), k
    )
    return ranked.select(CATEGORY, "rank", "product_id", "units", "revenue")


def seller_concentration(lines: DataFrame) -> DataFrame:
    """Rank sellers with positive revenue and compute their individual and cumulative shares."""
    sellers = (
        drop_null_rows(lines, ["seller_id"])
        .groupBy("seller_id")
        .agg(F.sum("line_revenue").alias("revenue"))
        .where(col("revenue") > 0)
    )
    measures = {"sellers": lit(1), "revenue": col("revenue")}
    return running_totals(
        sellers, [], ranking_order("revenue", ["seller_id"]), measures
    ).select(
        "seller_id",
        col("running_sellers").alias("rank"),
        "revenue",
        safe_divide(col("revenue"), col("total_revenue")).alias("revenue_share"),
        safe_divide(col("running_revenue"), col("total_revenue")).alias(
            "cumulative_share"
        ),
    )


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate the latest payment records of sold orders by purchase month and payment method."""
    order_months = with_purchase_month(sold_orders(orders)).select(
        "order_id", PURCHASE_MONTH
    )
    method_totals = (
        lookup_join(latest_per_key(payments, PAYMENTS.key), order_months, "order_id")
        .groupBy(PURCHASE_MONTH, "payment_type")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("payment_value").alias("total_value"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    month_total = F.sum("total_value").over(Window.partitionBy(PURCHASE_MONTH))
    return method_totals.withColumn(
        "value_share", safe_divide(col("total_value"), month_total)
    )
