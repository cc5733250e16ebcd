"""Executive KPIs, each computed from one of the three gold summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from feiralake.entities import CATEGORY
from feiralake.functions.measures import revenue_per_order
from feiralake.gold.sales import SELLER_GROUP
from feiralake.gold.summaries import CUSTOMER_SUMMARY, PRODUCT_SUMMARY, SELLER_SUMMARY
from feiralake.operators.ranking import ranking_order, top_k
from feiralake.operators.rows import union_all
from feiralake.sources.warehouse import Warehouse

# Minimum number of orders to qualify for the top seller ranking.
MIN_SELLER_ORDERS = 10

# Maps each top seller metric in the report to its source column.
_SELLER_METRICS = {
    "top_seller_revenue": "total_revenue",
    "top_seller_orders": "total_orders",
    "top_seller_revenue_per_order": "media_pedido",
    "top_seller_review_score": "avg_review_score",
}


def total_customers(customer_summary: DataFrame) -> DataFrame:
    """Count distinct customer accounts. Accounts of the same person are counted separately."""
    accounts = customer_summary.select("customer_id").distinct()
    return accounts.agg(count("*").alias("total_customers"))


def total_revenue(customer_summary: DataFrame) -> DataFrame:
    return customer_summary.agg(F.sum("total_revenue").alias("total_revenue"))


def top_categories(product_summary: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top categories by revenue, ranked from 1."""
    category = CATEGORY
    revenues = product_summary.groupBy(category).agg(
        F.sum("total_revenue").alias("revenue")
    )
    ranked = top_k(revenues, ranking_order("revenue", [category]), limit)
    return ranked.select("rank", category, "revenue")


def top_state(customer_summary: DataFrame) -> DataFrame:
    """Return the customer state with the highest order volume."""
    volumes = customer_summary.groupBy("customer_state").agg(
        F.sum("total_orders").alias("orders")
    )
    return top_k(volumes, ranking_order("orders", ["customer_state"]), 1).drop("rank")


def filter_eligible_sellers(
    seller_summary: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    return seller_summary.where(col("total_orders") >= min_orders)


def top_seller(
    seller_summary: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    """Return the eligible seller with the highest revenue per order (`media_pedido`)."""
    candidates = filter_eligible_sellers(seller_summary, min_orders)
    candidates = candidates.withColumn("media_pedido", revenue_per_order())
    top_ranked = top_k(candidates, ranking_order("media_pedido", SELLER_GROUP), 1)
    return top_ranked.select("seller_id", *_SELLER_METRICS.values())


def executive_report(warehouse: Warehouse) -> DataFrame:
    """Compute all KPIs from the stored gold tables as (metric, rank, label, value) rows."""
    customers = warehouse.read("gold", CUSTOMER_SUMMARY)
    categories = top_categories(warehouse.read("gold", PRODUCT_SUMMARY))
    seller = top_seller(warehouse.read("gold", SELLER_SUMMARY))
    return union_all(
        [
            _unpivot_metrics(
                total_customers(customers), {"total_customers": "total_customers"}
            ),
            _unpivot_metrics(
                total_revenue(customers), {"total_revenue": "total_revenue"}
            ),
            _unpivot_metrics(categories, {"top_category": "revenue"}, CATEGORY),
            _unpivot_metrics(
                top_state(customers), {"top_state": "orders"}, "customer_state"
            ),
            _unpivot_metrics(seller, _SELLER_METRICS, "seller_id"),
        ]
    )


def _unpivot_metrics(
    df: DataFrame, metrics: dict[str, str], label_col: str | None = None
) -> DataFrame:
    def build_metric_struct(metric: str, column: str) -> Column:
        return struct(
            lit(metric).alias("metric"),
            (col("rank") if "rank" in df.columns else lit(1)).alias("rank"),
            (col(label_col) if label_col else lit(None).cast("string")).alias("label"),
            col(column).cast("decimal(38,2)").alias("value"),
        )

    return df.select(
        inline(array(*[build_metric_struct(*entry) for entry in metrics.items()]))
    )
