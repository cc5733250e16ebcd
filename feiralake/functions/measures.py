"""Monetary, count and review score metrics. Amounts stay decimal; ties round away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    lit,
    try_divide,
    when,
    xxhash64,
)

REVENUE_TYPE = "decimal(21,2)"


def line_revenue() -> Column:
    """Return an order item's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean amount, rounded to six places like Spark's decimal average, then to two."""
    return F.round(F.round(try_divide(total.cast(REVENUE_TYPE), count), 6), 2)


def mean_score(total: Column, count: Column) -> Column:
    """Return the mean review score as a double rounded to two decimal places."""
    return F.round(try_divide(total, count), 2)


def score_as_decimal(score: Column) -> Column:
    """Cast a mean score to decimal(3,2). Bronze scores are unvalidated, so overflow yields null."""
    return score.try_cast("decimal(3,2)")


def revenue_per_order() -> Column:
    """Return a summary row's revenue divided by its order count, to ten decimal places."""
    return try_divide("total_revenue", "total_orders").cast("decimal(38,10)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding; return null if either operand is null or `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch (about 1% relative error)."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), 14)


def has_valid_score() -> Column:
    return col("review_score").between(1, 5)


def has_low_score() -> Column:
    """Check for a review score of 1 or 2, which indicates a dissatisfied customer."""
    return col("review_score").between(1, 2)
