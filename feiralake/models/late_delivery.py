"""Predict the probability of late delivery from features available at purchase time.

Each seller, route, state and week of the year is target-encoded as a risk score based on its late
rate. The encodings are stored in a table because they grow with the number of sellers. A logistic
regression then combines an order's mean and maximum risk per factor with its promised lead time.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    weekofyear,
    when,
)

from feiralake.entities import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from feiralake.functions.measures import zero_if_null
from feiralake.functions.times import day_of, days_between
from feiralake.models.fitting import TableModel, fit_or_constant, with_probability
from feiralake.operators.joins import null_safe_join
from feiralake.operators.rows import drop_null_rows
from feiralake.session import materialize

LATE_DELIVERY = "late_delivery"

# Order line columns used by the model.
INPUTS = [
    PURCHASED_AT,
    ESTIMATED_DELIVERY,
    DELIVERED_AT,
    "customer_state",
    "seller_state",
    "seller_id",
]

_FACTOR_KINDS = (
    "seller_id",
    "route",
    "seller_state",
    "customer_state",
    "within_state",
    "week_of_year",
)
_ORDER_COLUMNS = ["order_id", "is_late", "log_promised_days"]
_FACTOR_KEY = ["kind", "value"]


def order_features(order_lines: DataFrame) -> DataFrame:
    """Return one row per order and distinct categorical factor (`kind`, `value`) across its lines.

    `is_late` is null until the order is delivered.
    """
    enriched = order_lines.withColumns(
        {
            "is_late": days_between(ESTIMATED_DELIVERY, DELIVERED_AT) > 0,
            "log_promised_days": asinh(
                zero_if_null(days_between(PURCHASED_AT, ESTIMATED_DELIVERY))
            ),
            "route": concat("seller_state", lit(">"), "customer_state"),
            "within_state": (col("seller_state") == col("customer_state")).cast(
                "string"
            ),
            "week_of_year": weekofyear(day_of(PURCHASED_AT)).cast("string"),
        }
    )
    # Deduplicate with `collect_set` per order to avoid a hash aggregate entry for every factor.
    factors = (
        struct(lit(kind).alias("kind"), col(kind).alias("value"))
        for kind in _FACTOR_KINDS
    )
    distinct_factors = concat(*map(collect_set, factors)).alias("factors")
    orders = enriched.groupBy(*_ORDER_COLUMNS, PURCHASED_AT).agg(distinct_factors)
    return orders.select(*_ORDER_COLUMNS, PURCHASED_AT, inline("factors"))


def fit_late_delivery(factors: DataFrame, pseudocount: int = 30) -> TableModel:
    """Fit the model on the delivered orders in the output of `order_features`.

    Each factor's late rate is smoothed with `pseudocount` extra orders at the overall late rate.
    """
    training = drop_null_rows(factors, ["is_late"])
    (base_rate,) = training.agg(zero_if_null(avg(col("is_late").cast("int")))).first()
    factor_stats = training.groupBy(_FACTOR_KEY).agg(
        (count_if("is_late") - count("*") * base_rate).alias("excess_late"),
        (count("*") + pseudocount).alias("orders"),
    )
    factor_stats = materialize(factor_stats)
    # Leave-one-out encoding avoids target leakage, such as a seller's only order predicting itself.
    residual = col("is_late").cast("int") - base_rate
    risk = (col("excess_late") - residual) / (col("orders") - 1)
    orders = materialize(_aggregate_order_risks(training, factor_stats, risk))
    feature_cols = [
        name for name in orders.columns if name not in ("order_id", "is_late")
    ]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4),
    ]
    labelled = orders.withColumn("label", col("is_late").cast("double"))
    return TableModel(factor_stats, fit_or_constant(labelled, stages, default=0.5))


def score_late_delivery(model: TableModel, factors: DataFrame) -> DataFrame:
    orders = _aggregate_order_risks(
        factors, model.table, col("excess_late") / col("orders")
    )
    scored = with_probability(model.pipeline, orders, "late_probability")
    return scored.select("order_id", "is_late", "late_probability")


def _aggregate_order_risks(
    factors: DataFrame, factor_stats: DataFrame, risk: Column
) -> DataFrame:
    """Compute each order's mean and maximum risk per factor kind. Unseen factors have zero risk."""
    # Cast to decimal so that sums do not depend on row order.
    decimal_risk = zero_if_null(risk).cast("decimal(12,9)").alias("risk")
    risks = null_safe_join(factors, factor_stats, _FACTOR_KEY, "left").select(
        *_ORDER_COLUMNS, "kind", decimal_risk
    )
    agg_exprs = [
        agg_func(when(col("kind") == kind, col("risk")))
        .cast("double")
        .alias(f"{prefix}_{kind}")
        for kind in _FACTOR_KINDS
        for prefix, agg_func in (("mean", avg), ("worst", F.max))
    ]
    # The join spreads an order's factors across partitions. Repartition first, or partial
    # aggregation would hold a buffer of every aggregate for each row.
    return risks.repartition("order_id").groupBy(_ORDER_COLUMNS).agg(*agg_exprs)
