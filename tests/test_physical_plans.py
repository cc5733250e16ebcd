"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from feiralake.analytics.queries import top_products_per_category
from feiralake.entities import ORDERS, Bronze
from feiralake.gold.queries import kpi_top_categories
from feiralake.operators.joins import semi_join, lookup_join
from feiralake.operators.rows import count_rows, with_load_time
from feiralake.plans.steps import consolidated_rows, latest_order_versions
from feiralake.session import apply_defaults
from feiralake.silver.consolidated import consolidate
from tests.comparing import executed_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large data: no automatic broadcasts, low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    apply_defaults(session)
    return session


@pytest.fixture(scope="module")
def facts(large):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).cast("string")
    return large.range(0, 60_000, 1, 8).select(
        key.alias("key"), md5(F.bin("id")).alias("text")
    )


@pytest.fixture(scope="module")
def dimension(large):
    return large.range(2000).select((col("id") % 1000).cast("string").alias("key"))


def count_skew_joins(df):
    df.collect()
    return executed_plan(df).count("Join(skew=true)")


def test_skew_join_applies_between_aggregations_on_join_key(facts, dimension):
    joined = lookup_join(facts, count_rows(dimension, ["key"], "copies"), "key")
    assert (
        count_skew_joins(joined.groupBy("key").agg(F.max("text"), F.sum("copies"))) == 1
    )


def test_skew_join_applies_to_consecutive_joins_on_same_key(facts, dimension):
    filter_keys = dimension.where("key < '7'")
    left, right = (semi_join(side, filter_keys, "key") for side in (facts, dimension))
    assert count_skew_joins(lookup_join(left, right, "key").agg(F.max("text"))) == 2


@pytest.mark.parametrize(
    ("hot_table", "hot_column"),
    [
        ("orders", "customer_id"),
        ("orders_items", "order_id"),
        ("orders_items", "product_id"),
        ("orders_items", "seller_id"),
        ("reviews", "order_id"),
    ],
)
def test_consolidate_uses_skew_join_for_any_hot_key(large, hot_table, hot_column):
    def make_table(entity):
        def make_column(name):
            value = col("id")
            if (entity.name, name) == (hot_table, hot_column):
                value = when(value % 3 == 0, 0).otherwise(value)
            return md5(F.bin(value)).try_cast(entity.fields[name]).alias(name)

        df = with_load_time(
            large.range(0, 9000, 1, 8).select(list(map(make_column, entity.fields)))
        )
        return df.withColumn("order_status", lit("shipped")) if entity is ORDERS else df

    assert count_skew_joins(consolidate(Bronze(make_table))) >= 1


def test_unbounded_tables_are_not_forced_to_broadcast(large, marketplace):
    for query in (consolidated_rows, kpi_top_categories, top_products_per_category):
        assert "Broadcast" not in executed_plan(query(large, marketplace))


def test_kpi_query_prunes_unused_columns(large, marketplace):
    plan = executed_plan(kpi_top_categories(large, marketplace))
    columns = "".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "freight_value" in columns
    assert not re.search("comment|weight|payment_value|purchase", columns)
    assert "TakeOrderedAndProject" in plan


def test_latest_versions_use_filter_pushdown_and_partial_aggregation(
    large, marketplace
):
    plan = executed_plan(latest_order_versions(large, marketplace))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_top_products_apply_window_group_limit_before_shuffle(large, marketplace):
    plan = executed_plan(top_products_per_category(large, marketplace))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
