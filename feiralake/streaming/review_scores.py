"""Streaming aggregation of review scores by creation date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from feiralake.entities import LOADED_AT, REVIEWS
from feiralake.functions.measures import has_low_score, has_valid_score
from feiralake.functions.times import days_between
from feiralake.operators.rows import drop_null_rows
from feiralake.sources.warehouse import Warehouse
from feiralake.streaming.core import append_batch, run_job, stream_bronze

DAILY_REVIEW_SCORES = "daily_review_scores"

_DATE_COLUMN = "review_creation_date"
_NUM_SALT_BUCKETS = 64


def track_review_scores(
    warehouse: Warehouse, interval: str | None = None, late_after_days: int = 14
) -> None:
    """Maintain daily metrics in gold, deduplicating reviews and counting late ones separately.

    Duplicates can arrive arbitrarily late, so there is no watermark and every review stays in
    state. Each batch writes partial daily totals, which are summed to produce the gold table.
    """
    batch_totals = warehouse.table("silver", "review_batch_totals")

    def process_batch(reviews: DataFrame, batch_no: int) -> None:
        append_batch(batch_totals, _aggregate_batch_totals(reviews), batch_no)
        warehouse.table("gold", DAILY_REVIEW_SCORES).overwrite(
            _aggregate_daily_metrics(batch_totals.read())
        )

    reviews = stream_bronze(warehouse, DAILY_REVIEW_SCORES, REVIEWS)
    first_occurrences = _get_first_occurrences(reviews, late_after_days)
    run_job(warehouse, DAILY_REVIEW_SCORES, first_occurrences, process_batch, interval)


def _get_first_occurrences(reviews: DataFrame, late_after_days: int) -> DataFrame:
    """Emit a row for a review's first occurrence, plus an `on_time` row for its first on-time one.

    Deduplicate within salt buckets first so a heavily duplicated review cannot overload one task.
    """
    is_on_time = days_between(_DATE_COLUMN, LOADED_AT) <= late_after_days
    dedup_keys = [*REVIEWS.key, _DATE_COLUMN, "review_score", "on_time"]
    return (
        drop_null_rows(reviews.where(has_valid_score()), [_DATE_COLUMN])
        .withColumn("on_time", explode(array_distinct(array(lit(False), is_on_time))))
        .select(*dedup_keys, (spark_partition_id() % _NUM_SALT_BUCKETS).alias("salt"))
        .dropDuplicates([*dedup_keys, "salt"])
        .dropDuplicates(dedup_keys)
    )


def _aggregate_batch_totals(first_occurrences: DataFrame) -> DataFrame:
    on_time = col("on_time")
    return first_occurrences.groupBy(_DATE_COLUMN).agg(
        count_if(~on_time).alias("reviews"),
        count_if(on_time).alias("on_time"),
        count_if(on_time & has_low_score()).alias("low"),
        F.sum(when(on_time, col("review_score"))).alias("points"),
    )


def _aggregate_daily_metrics(batch_totals: DataFrame) -> DataFrame:
    return batch_totals.groupBy(_DATE_COLUMN).agg(
        F.sum("on_time").alias("review_count"),
        F.sum("low").alias("low_reviews"),
        try_divide(F.sum("points"), F.sum("on_time")).alias("avg_review_score"),
        (F.sum("reviews") - F.sum("on_time")).alias("late_reviews"),
    )
