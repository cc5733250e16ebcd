"""Reconciliation of the gold summaries against each other and against payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feiralake.functions.measures import zero_if_null
from feiralake.gold.summaries import CUSTOMER_SUMMARY, PRODUCT_SUMMARY, SUMMARIES
from feiralake.operators.joins import semi_join
from feiralake.operators.rows import union_all
from feiralake.silver.consolidated import ORDERS_CONSOLIDATED
from feiralake.silver.payments import PAYMENTS_SUMMARY
from feiralake.sources.warehouse import Warehouse

_TOTAL_TYPE = "decimal(38,2)"


class ReconciliationError(RuntimeError):
    """Raised when the gold tables are inconsistent and must not be published."""


def check_revenue(warehouse: Warehouse) -> None:
    """Raise `ReconciliationError` if the customer and product summaries differ in total revenue."""
    totals = union_all(
        _gold_total(warehouse, name) for name in (CUSTOMER_SUMMARY, PRODUCT_SUMMARY)
    )
    revenue = dict(totals.select("source", "total_revenue").collect())
    if revenue[CUSTOMER_SUMMARY] != revenue[PRODUCT_SUMMARY]:
        raise ReconciliationError(f"the revenue totals differ: {revenue}")


def reconcile_revenue(warehouse: Warehouse) -> DataFrame:
    """Run `check_revenue`, then compare the summary and payment totals to the customer summary.

    The seller summary is expected to differ because it counts full order payments multiple times.
    """
    check_revenue(warehouse)
    payments = semi_join(
        warehouse.read("silver", PAYMENTS_SUMMARY),
        warehouse.read("silver", ORDERS_CONSOLIDATED),
        "order_id",
    )
    totals = [_gold_total(warehouse, name) for name in SUMMARIES]
    totals.append(_aggregate_totals(payments, PAYMENTS_SUMMARY, "total_pago"))
    baseline = _gold_total(warehouse, CUSTOMER_SUMMARY).select("total_revenue").scalar()
    difference = (col("total_revenue") - baseline).cast(_TOTAL_TYPE)
    return union_all(totals).withColumn("difference", difference)


def _gold_total(warehouse: Warehouse, name: str) -> DataFrame:
    return _aggregate_totals(warehouse.read("gold", name), name, "total_revenue")


def _aggregate_totals(df: DataFrame, source: str, amount_col: str) -> DataFrame:
    return df.agg(
        lit(source).alias("source"),
        count("*").alias("row_count"),
        zero_if_null(F.sum(amount_col)).cast(_TOTAL_TYPE).alias("total_revenue"),
    )
