"""Buyer analytics: cohort retention, RFM scoring and distinct buyer counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from feiralake.entities import PERSON_ID, PURCHASED_AT
from feiralake.functions.measures import REVENUE_TYPE, distinct_sketch, zero_if_null
from feiralake.functions.times import day_of, month_number
from feiralake.operators.rows import drop_null_rows
from feiralake.operators.running import running_totals
from feiralake.session import materialize
from feiralake.silver.consolidated import PURCHASE_MONTH, with_purchase_month


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and revenue for each first-purchase cohort."""
    activity = (
        with_purchase_month(_valid_purchases(facts))
        .groupBy(PERSON_ID, PURCHASE_MONTH)
        .agg(F.sum("revenue").alias("revenue"))
        # Aggregating to one row per buyer and month first limits skew in this window.
        .withColumn(
            "cohort_month", F.min(PURCHASE_MONTH).over(Window.partitionBy(PERSON_ID))
        )
    )
    months_since = month_number(PURCHASE_MONTH) - month_number("cohort_month")
    cohort_activity = activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("active_buyers"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        (col("active_buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def rfm_measures(facts: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each buyer.

    Recency is measured relative to the latest purchase date across all buyers.
    """
    buyers = materialize(
        _valid_purchases(facts)
        .groupBy(PERSON_ID)
        .agg(
            F.max(day_of(PURCHASED_AT)).alias("last_day"),
            count("*").alias("frequency"),
            zero_if_null(F.sum("revenue")).cast(REVENUE_TYPE).alias("monetary"),
        )
    )
    recency = datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.select(
        PERSON_ID, recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(facts: DataFrame) -> DataFrame:
    """Return RFM measures with exact quintile scores (1-5), based on the share of buyers ranked lower.

    Only the distinct values of each measure are ranked. This gives a minimum threshold per score
    (at most 15 in total), which every buyer is then compared against.
    """
    buyers = rfm_measures(facts)
    ranking_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histograms = (
        buyers.select(
            [
                expr.cast("decimal(22,2)").alias(name)
                for name, expr in ranking_exprs.items()
            ]
        )
        .unpivot([], list(ranking_exprs), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = running_totals(
        histograms, ["measure"], ["value"], {"persons": col("count")}
    )
    score = F.expr("1 + 5 * (running_persons - count) div total_persons").alias("score")
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("value").alias("lowest")).collect()
    )

    def build_score_column(name: str) -> Column:
        measure_thresholds = [row for row in thresholds if row.measure == name]
        candidate_scores = [
            when(ranking_exprs[name] >= row.lowest, row.score)
            for row in measure_thresholds
        ]
        return array_max(array(lit(1), *candidate_scores))

    return buyers.withColumns(
        {name: build_score_column(name) for name in ranking_exprs}
    )


def buyers_rollup(facts: DataFrame) -> DataFrame:
    """Count orders and approximate distinct buyers by month and state, with subtotals.

    `grouping_level` is a bitmask: 2 when month is rolled up, plus 1 when state is. Subtotals merge
    the per-group HLL sketches, so orders are scanned once and buyers are not double-counted.
    """
    dimensions = [PURCHASE_MONTH, "customer_state"]
    return (
        with_purchase_month(facts)
        .groupBy(dimensions)
        .agg(
            count("*").alias("orders"), distinct_sketch(col(PERSON_ID)).alias("buyers")
        )
        .cube(dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("grouping_level", *dimensions, "order_count", "approx_buyers")
    )


def _valid_purchases(facts: DataFrame) -> DataFrame:
    return drop_null_rows(facts, [PERSON_ID, PURCHASED_AT])
