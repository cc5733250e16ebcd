"""Model queries over a snapshot directory. Predictions are made on rows held out of training."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from feiralake.analytics.buyers import rfm_measures
from feiralake.entities import CATEGORY, ITEMS, PERSON_ID, PURCHASED_AT
from feiralake.functions.times import timestamp_ntz_literal
from feiralake.models import categories, comments, freight, late_delivery
from feiralake.models.fitting import save_model
from feiralake.models.forecast import forecast_demand
from feiralake.models.recommendations import recommend
from feiralake.models.segments import segment_buyers
from feiralake.operators.rows import drop_null_rows
from feiralake.session import materialize
from feiralake.silver.order_lines import order_facts, order_lines
from feiralake.sources.snapshot import create_empty_warehouse, read_bronze

# Models train on data before this cutoff date, and forecasts start on the following Monday.
TRAINING_END = date(2024, 9, 1)
FORECAST_START = date(2024, 9, 2)


def predict_late_delivery(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the delay probability of delivered holdout orders from purchase-time features."""
    lines = order_lines(read_bronze(spark, data_dir), *ITEMS.key, *late_delivery.INPUTS)
    orders = materialize(
        drop_null_rows(late_delivery.order_features(lines), ["is_late"])
    )
    model = late_delivery.fit_late_delivery(
        orders.where(_purchased_before(training_end))
    )
    save_model(create_empty_warehouse(spark), late_delivery.LATE_DELIVERY, model)
    return late_delivery.score_late_delivery(
        model, orders.where(~_purchased_before(training_end))
    )


def predict_freight_value(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the predicted and actual freight value for each holdout order line."""
    bronze = read_bronze(spark, data_dir)
    lines = order_lines(bronze, "product_id", *freight.INPUT_COLUMNS).where(
        col("freight_value") >= 0
    )
    parcels = materialize(freight.parcel_features(lines, bronze))
    model = freight.fit_freight(parcels.where(_purchased_before(training_end)))
    save_model(create_empty_warehouse(spark), freight.FREIGHT, model)
    return freight.quote_freight(model, parcels.where(~_purchased_before(training_end)))


def predict_low_review(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the low-score probability of each post-cutoff, undated or unscored review comment."""
    reviews = materialize(
        comments.commented_reviews(read_bronze(spark, data_dir).reviews)
    )
    is_before_cutoff = coalesce(
        col("review_creation_date") < lit(training_end), lit(False)
    )
    is_training_row = is_before_cutoff & col("is_low").isNotNull()
    model = comments.fit_low_review(reviews.where(is_training_row))
    save_model(create_empty_warehouse(spark), comments.LOW_REVIEW, model)
    return comments.score_low_review(model, reviews.where(~is_training_row))


def impute_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its measurements."""
    products = materialize(
        categories.product_features(read_bronze(spark, data_dir).products)
    )
    model = categories.fit_categories(products)
    save_model(create_empty_warehouse(spark), categories.PRODUCT_CATEGORY, model)
    return categories.suggest_categories(model, products)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM measures and assign one of five segments."""
    facts = order_facts(
        read_bronze(spark, data_dir), PERSON_ID, PURCHASED_AT, "revenue"
    )
    return segment_buyers(rfm_measures(facts))


def recommend_products(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Recommend ten unpurchased products to each buyer with a purchase before `training_end`."""
    lines = order_lines(
        read_bronze(spark, data_dir), PERSON_ID, "product_id", PURCHASED_AT
    )
    return recommend(lines.where(_purchased_before(training_end)))


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return eight weeks of forecast and actual units for each category."""
    return forecast_demand(
        order_lines(read_bronze(spark, data_dir), CATEGORY, PURCHASED_AT), start
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each low-scoring review comment with its topic and the topic's top terms."""
    reviews = comments.commented_reviews(read_bronze(spark, data_dir).reviews)
    return comments.complaint_topics(reviews)


def _purchased_before(cutoff_date: date) -> Column:
    return col(PURCHASED_AT) < timestamp_ntz_literal(cutoff_date)
