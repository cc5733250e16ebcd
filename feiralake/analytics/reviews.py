"""Review score analytics by delivery delay and review text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    try_divide,
    when,
)

from feiralake.entities import LOADED_AT
from feiralake.functions.measures import has_low_score, has_valid_score
from feiralake.functions.text import review_text, tokenize_words


def scores_by_delay(facts: DataFrame) -> DataFrame:
    """Aggregate review scores by delay band (days past the estimated delivery date)."""
    delay = col("delay_days")
    delay_band = (
        when(delay.isNull(), "unknown")
        .when(delay <= 0, "on_time")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    return facts.groupBy(delay_band.alias("delay_band")).agg(
        count("*").alias("order_count"),
        count("review_score").alias("reviewed"),
        avg("review_score").alias("avg_review_score"),
        try_divide(count_if(has_low_score()), count("review_score")).alias(
            "low_score_rate"
        ),
    )


def term_scores(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Aggregate review scores per word, after deduplicating re-ingested reviews."""
    reviews_with_text = reviews.where(has_valid_score() & (review_text() != ""))
    return (
        reviews_with_text.drop(LOADED_AT)
        .distinct()
        .select(
            "review_score",
            explode(array_distinct(tokenize_words(review_text()))).alias("word"),
        )
        .groupBy("word")
        .agg(
            count("*").alias("review_count"),
            count_if(has_low_score()).alias("low_reviews"),
            avg("review_score").alias("avg_review_score"),
        )
        .where(col("review_count") >= min_reviews)
    )
