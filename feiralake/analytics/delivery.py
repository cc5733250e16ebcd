"""Order fulfillment analytics: delivery times, status funnel and backlog."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    median,
    percentile_approx,
    posexplode,
    when,
)

from feiralake.entities import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
)
from feiralake.functions.measures import safe_divide
from feiralake.functions.times import day_of, days_between, seconds_between
from feiralake.operators.rows import drop_null_rows
from feiralake.operators.running import running_totals
from feiralake.silver.consolidated import PURCHASE_MONTH, with_purchase_month
from feiralake.silver.orders import MILESTONES, current_orders, sold_orders


def route_performance(lines: DataFrame) -> DataFrame:
    """Compute delivery times and late delivery rates by seller state and customer state."""
    route_columns = ["seller_state", "customer_state"]
    shipments = _filter_delivered(lines).select(
        "order_id",
        *route_columns,
        days_between(PURCHASED_AT, DELIVERED_AT).alias("days"),
        (days_between(ESTIMATED_DELIVERY, DELIVERED_AT) > 0).alias("is_late"),
    )
    return (
        shipments.distinct()
        .groupBy(route_columns)
        .agg(
            count("*").alias("order_count"),
            avg("days").alias("avg_delivery_days"),
            # The exact median keeps one counter per distinct number of days, not per order.
            median("days").alias("median_delivery_days"),
            count_if("is_late").alias("late_orders"),
        )
        .withColumn("late_rate", col("late_orders") / col("order_count"))
    )


def delivery_percentiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per state, with relative rank error 1 / `accuracy`.

    Orders are deduplicated, so the input can be at order or order line grain.
    """
    seconds = floor(seconds_between(col(PURCHASED_AT), col(DELIVERED_AT))).cast(
        "bigint"
    )
    orders = _filter_delivered(lines).select(
        "order_id", "customer_state", seconds.alias("seconds")
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        orders.distinct()
        .groupBy("customer_state")
        .agg(
            count("*").alias("order_count"),
            *[
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def status_funnel(orders: DataFrame) -> DataFrame:
    """Compute order counts per milestone and average hours per stage, by purchase month."""
    stages = zip(("approval", "handling", "transit"), pairwise(MILESTONES))
    return (
        with_purchase_month(current_orders(orders))
        .groupBy(PURCHASE_MONTH)
        .agg(
            count("*").alias("placed"),
            count(APPROVED_AT).alias("approved"),
            count(SHIPPED_AT).alias("handed_over"),
            count(DELIVERED_AT).alias("delivered"),
            count_if(col("order_status") == "canceled").alias("canceled"),
            *[
                _mean_hours(*bounds).alias(f"avg_{stage}_hours")
                for stage, bounds in stages
            ],
        )
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Count sold orders opened, closed and still open per day, omitting days with no activity."""
    open_date = day_of(PURCHASED_AT)
    close_date = when(
        col(DELIVERED_AT).isNotNull(), greatest(open_date, day_of(DELIVERED_AT))
    )
    events = drop_null_rows(sold_orders(orders), [PURCHASED_AT]).select(
        posexplode(array(open_date, close_date)).alias("is_close", "activity_date")
    )
    daily_counts = (
        drop_null_rows(events, ["activity_date"])
        .groupBy("activity_date")
        .agg(
            F.sum(1 - col("is_close")).alias("opened"),
            F.sum("is_close").alias("closed"),
        )
    )
    net_change = {"orders": col("opened") - col("closed")}
    return running_totals(daily_counts, [], ["activity_date"], net_change).select(
        *daily_counts.columns, col("running_orders").alias("open_orders")
    )


def _filter_delivered(lines: DataFrame) -> DataFrame:
    return lines.where(col(DELIVERED_AT) >= col(PURCHASED_AT))


def _mean_hours(start: str, end: str) -> Column:
    """Return the mean hours from `start` to `end`, ignoring null and negative durations."""
    seconds = when(col(end) >= col(start), seconds_between(col(start), col(end)))
    return safe_divide(F.sum(seconds), count(seconds) * 3600)
