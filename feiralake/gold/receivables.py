"""Receivables schedule: the monthly installments due for each month's sales."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from feiralake.entities import PAYMENTS
from feiralake.functions.times import month_number
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import latest_per_key, drop_null_rows
from feiralake.silver.consolidated import PURCHASE_MONTH, with_purchase_month
from feiralake.silver.orders import sold_orders

RECEIVABLES_SCHEDULE = "receivables_schedule"

# The `month_number` of December 9999, the last month representable as 'yyyy-MM'.
_MAX_MONTH_NUMBER = 9999 * 12 + 12


def receivables_schedule(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute installment count, amount due and outstanding balance per purchase and due month.

    Each payment is split into equal monthly installments of whole cents, starting in the purchase
    month, with the remainder added to the first. Payments are pre-aggregated by term (number of
    installments), so the explode generates only the output rows.
    """
    order_months = with_purchase_month(sold_orders(orders)).select(
        "order_id", PURCHASE_MONTH
    )
    order_payments = lookup_join(
        latest_per_key(payments, PAYMENTS.key), order_months, "order_id"
    )
    term = col("term")
    cents = (col("payment_value") * 100).cast("long")
    installment = call_function("div", cents, term)
    term_totals = (
        drop_null_rows(order_payments, [PURCHASE_MONTH, "payment_value"])
        .withColumn("term", greatest("payment_installments", lit(1)))
        .groupBy(PURCHASE_MONTH, "term")
        .agg(
            count("*").alias("count"),
            _sum_cents(installment).alias("part"),
            _sum_cents(cents % term).alias("rest"),
        )
    )

    # Each term covers the months after the next shorter term ends; longer terms are still active.
    term_window = Window.partitionBy(PURCHASE_MONTH).orderBy(term.desc())
    month_ranges = term_totals.select(
        PURCHASE_MONTH,
        lead(term, default=0).over(term_window).alias("first"),
        least(term - 1, _MAX_MONTH_NUMBER - month_number(PURCHASE_MONTH)).alias("last"),
        F.sum(col("part") * term).over(term_window).alias("all_parts"),
        *(
            F.sum(name).over(term_window).alias(name)
            for name in ("count", "part", "rest")
        ),
    ).where("first <= last")
    month_offset = col("elapsed")
    due_date = add_months(col(PURCHASE_MONTH).cast("date"), month_offset)
    remainder = when(month_offset == 0, col("rest")).otherwise(0)
    return month_ranges.withColumn(
        "elapsed", explode(sequence("first", "last"))
    ).select(
        PURCHASE_MONTH,
        due_date.cast("string").substr(1, 7).alias("due_month"),
        col("count").alias("installment_count"),
        _cents_to_amount(col("part") + remainder).alias("amount_due"),
        _cents_to_amount(col("all_parts") - col("part") * (month_offset + 1)).alias(
            "outstanding"
        ),
    )


def _sum_cents(cents: Column) -> Column:
    return F.sum(cents.cast("decimal(10,0)"))


def _cents_to_amount(cents: Column) -> Column:
    return (cents * Decimal("0.01")).cast("decimal(20,2)")
