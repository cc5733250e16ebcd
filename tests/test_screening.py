"""Tests for the join key pre-filter that keeps unchanged orders out of the refresh shuffle."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from feiralake.bronze.load import append_history
from feiralake.entities import REVIEWS
from feiralake.operators import joins, merge
from feiralake.operators.ids import rebalanced
from feiralake.silver import refresh
from feiralake.silver.consolidated import CONSOLIDATED_COLUMNS, consolidate
from tests.comparing import assert_rows_equal
from tests.shops import DIGEST, make_shop_row, write_shop_tables


def test_refresh_shuffles_only_changed_orders_and_false_positives(
    warehouse, monkeypatch
):
    def spy_on_rebalance(df, *columns):
        shuffled_ids.extend(row.order_id for row in df.collect())
        return rebalanced(df, *columns)

    def screen_with_false_positive(facts_df, keys_df, key):
        return joins.screen_by_key(
            facts_df, keys_df.union(spark.createDataFrame([("",)])), key
        )

    spark, shuffled_ids = warehouse.spark, []
    write_shop_tables(warehouse)
    refresh.refresh_consolidated(warehouse)
    review_df = spark.createDataFrame(
        [make_shop_row(REVIEWS, DIGEST)], REVIEWS.bronze_schema
    )
    append_history(warehouse, REVIEWS, review_df, "late")
    monkeypatch.setattr(merge, "rebalanced", spy_on_rebalance)
    monkeypatch.setattr(refresh, "screen_by_key", screen_with_false_positive)
    df = refresh.refresh_consolidated(warehouse)
    assert_rows_equal(
        df.select(CONSOLIDATED_COLUMNS), consolidate(warehouse.bronze).collect()
    )
    assert sorted(shuffled_ids) == ["", DIGEST, DIGEST]


def test_saturated_filter_preserves_rows_and_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", 2)
    facts_df = spark.range(1000).select(nullif("id", lit(999)).alias("id"))
    candidates_df, unmatched_df = joins.screen_by_key(facts_df, spark.range(100), "id")
    assert_rows_equal(candidates_df.union(unmatched_df), facts_df.collect())
    assert unmatched_df.agg(F.min("id")).first()[0] >= 100
