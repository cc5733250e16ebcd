"""Analytics queries over a snapshot directory. Each query reads only the tables it needs."""

from pyspark.sql import DataFrame, SparkSession

from feiralake.analytics import baskets, buyers, delivery, reviews, sales
from feiralake.entities import (
    CATEGORY,
    DELIVERED_AT,
    PERSON_ID,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
)
from feiralake.silver.order_lines import order_facts, order_lines
from feiralake.sources.snapshot import read_bronze


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month growth and a running total."""
    lines = order_lines(
        read_bronze(spark, data_dir), CATEGORY, PURCHASED_AT, "line_revenue"
    )
    return sales.category_trend(lines)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each category."""
    lines = order_lines(
        read_bronze(spark, data_dir), CATEGORY, "product_id", "line_revenue"
    )
    return sales.top_products(lines)


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue, with individual and cumulative revenue shares."""
    lines = order_lines(read_bronze(spark, data_dir), "seller_id", "line_revenue")
    return sales.seller_concentration(lines)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment method usage by month."""
    bronze = read_bronze(spark, data_dir)
    return sales.payment_mix(bronze.orders, bronze.payments)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders."""
    lines = order_lines(read_bronze(spark, data_dir), "order_id", "product_id")
    return baskets.product_pairs(lines)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories that are frequently bought in the same order."""
    lines = order_lines(
        read_bronze(spark, data_dir), "order_id", CATEGORY, distinct=True
    )
    return baskets.frequent_categories(lines)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new buyers."""
    facts = order_facts(
        read_bronze(spark, data_dir), PERSON_ID, PURCHASED_AT, "revenue"
    )
    return buyers.cohort_retention(facts)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value (RFM)."""
    facts = order_facts(
        read_bronze(spark, data_dir), PERSON_ID, PURCHASED_AT, "revenue"
    )
    return buyers.rfm_scores(facts)


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and state, with subtotals."""
    facts = order_facts(
        read_bronze(spark, data_dir), PERSON_ID, PURCHASED_AT, "customer_state"
    )
    return buyers.buyers_rollup(facts)


def delivery_performance_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and late delivery rates by seller state and customer state."""
    columns = (
        "order_id",
        "seller_state",
        "customer_state",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY,
    )
    lines = order_lines(read_bronze(spark, data_dir), *columns, distinct=True)
    return delivery.route_performance(lines)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery time percentiles per customer state."""
    bronze = read_bronze(spark, data_dir)
    facts = order_facts(
        bronze, "order_id", "customer_state", PURCHASED_AT, DELIVERED_AT
    )
    return delivery.delivery_percentiles(facts)


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts per milestone and average hours per stage, by purchase month."""
    return delivery.status_funnel(read_bronze(spark, data_dir).orders)


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of sold orders awaiting delivery."""
    return delivery.daily_backlog(read_bronze(spark, data_dir).orders)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay band."""
    facts = order_facts(read_bronze(spark, data_dir), "delay_days", "review_score")
    return reviews.scores_by_delay(facts)


def review_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by the words used in the review text."""
    return reviews.term_scores(read_bronze(spark, data_dir).reviews)
