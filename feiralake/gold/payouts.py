"""Pro rata allocation of each order's payments to its sellers.

The published seller summary credits every seller with the full payment of a multi-seller order.
This module allocates each cent once, so the amounts can be used for payouts.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count

from feiralake.entities import PAYMENTS
from feiralake.functions.measures import REVENUE_TYPE, zero_if_null
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import latest_per_key
from feiralake.operators.running import running_totals
from feiralake.silver.consolidated import PURCHASE_MONTH, with_purchase_month


def seller_payouts(order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the `billed` amount and allocated `payout` per seller and purchase month.

    An order's latest payment records are prorated over its lines with positive revenue. Each
    allocation is the difference between two cumulative shares truncated to whole cents, so the
    allocations sum exactly to the amount paid.
    """
    billings = (
        with_purchase_month(order_lines.where(col("line_revenue") > 0))
        .groupBy("order_id", "seller_id", PURCHASE_MONTH)
        .agg(_to_cents(F.sum("line_revenue")).alias("billed"))
    )
    payment_totals = (
        latest_per_key(payments, PAYMENTS.key)
        .groupBy("order_id")
        .agg(_to_cents(F.sum("payment_value")).cast("decimal(18,0)").alias("paid"))
    )
    running_billings = running_totals(
        billings, ["order_id"], ["seller_id"], {"billed": col("billed")}
    )
    running_billed = col("running_billed")
    allocation = _prorate_payment(running_billed) - _prorate_payment(
        running_billed - col("billed")
    )
    return (
        lookup_join(running_billings, payment_totals, "order_id", "left")
        .groupBy("seller_id", PURCHASE_MONTH)
        .agg(
            count("*").alias("order_count"),
            _cents_to_amount(F.sum("billed")).alias("billed"),
            _cents_to_amount(zero_if_null(F.sum(allocation))).alias("payout"),
        )
    )


def _prorate_payment(billed: Column) -> Column:
    return call_function("div", col("paid") * billed, col("total_billed"))


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def _cents_to_amount(cents: Column) -> Column:
    return (cents * Decimal("0.01")).cast(REVENUE_TYPE)
