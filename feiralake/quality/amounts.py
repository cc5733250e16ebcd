"""Payment reconciliation and price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from feiralake.entities import PAYMENTS
from feiralake.functions.measures import REVENUE_TYPE, line_revenue
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import latest_per_key, drop_null_rows
from feiralake.operators.running import lower_median
from feiralake.session import materialize
from feiralake.silver.order_lines import current_items


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the amount billed for current items with the amount paid, per order of any status."""
    billed = current_items(items).select("order_id", line_revenue().alias("billed"))
    paid = latest_per_key(payments, PAYMENTS.key).select("order_id", "payment_value")
    difference = col("paid") - col("billed")
    outcome = (
        when(isnull("billed"), "not_billed")
        .when(isnull("paid"), "not_paid")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        billed.unionByName(paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.sum("billed").alias("billed"),
            F.sum("payment_value").cast(REVENUE_TYPE).alias("paid"),
        )
        .withColumns({"difference": difference, "outcome": outcome})
    )


def price_outliers(items: DataFrame, factor: int = 5, min_items: int = 5) -> DataFrame:
    """Return current items priced more than `factor` times above or below their product's median.

    Only positive prices are considered, and only for products with at least `min_items` of them.
    """
    priced_items = materialize(
        drop_null_rows(current_items(items), ["product_id"])
        .where(col("price") > 0)
        .select("order_id", "order_item_id", "product_id", "price")
    )
    medians = lower_median(priced_items, ["product_id"], "price").where(
        col("value_count") >= min_items
    )
    price, median = col("price"), col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    labeled_items = lookup_join(priced_items, medians, "product_id").select(
        *priced_items.columns,
        median.alias("median_price"),
        col("value_count").alias("product_items"),
        direction.alias("direction"),
    )
    return drop_null_rows(labeled_items, ["direction"])
