"""Change detection within a key's history and between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from feiralake.functions.measures import zero_if_null
from feiralake.functions.times import day_of
from feiralake.operators.joins import lookup_join, null_safe_join
from feiralake.operators.rows import all_of


def detect_change_points(observations: DataFrame) -> DataFrame:
    """Return each key's first observation and every later one where the value changes.

    `observations` has non-null `key`, `at` and `value` columns. Timestamp ties resolve to the
    maximum value. The result adds `previous_value` and a 1-based `change_no`.

    Windows are partitioned by key and day, and state is carried across days using one summary row
    per day, so no single task processes a key's full history.
    """
    deduplicated = observations.groupBy("key", "at").agg(F.max("value").alias("value"))
    day_window = Window.partitionBy("key", "day").orderBy("at")
    lagged = deduplicated.withColumn("day", day_of("at")).withColumn(
        "previous_value", lag("value").over(day_window)
    )
    change_no = col("carried_changes") + row_number().over(day_window)
    return (
        lagged.where(_value_changed())
        .join(_get_day_start_state(lagged), ["key", "day"])
        .withColumn("previous_value", coalesce("previous_value", "carried_value"))
        .where(_value_changed())
        .select(
            "key",
            "at",
            "value",
            "previous_value",
            change_no.cast("int").alias("change_no"),
        )
    )


def _value_changed() -> Column:
    return ~col("value").eqNullSafe(col("previous_value"))


def _get_day_start_state(lagged: DataFrame) -> DataFrame:
    """Return the carried-forward value and the number of prior changes for each key and day."""
    daily_summary = lagged.groupBy("key", "day").agg(
        min_by("value", "at").alias("first_value"),
        max_by("value", "at").alias("last_value"),
        count_if(col("value") != col("previous_value")).alias("later_changes"),
    )
    key_window = Window.partitionBy("key").orderBy("day")
    first_value_changed = ~col("first_value").eqNullSafe(col("carried_value"))
    change_count = col("later_changes") + first_value_changed.cast("int")
    carried_changes = (F.sum(change_count).over(key_window) - change_count).alias(
        "carried_changes"
    )
    daily_summary = daily_summary.withColumn(
        "carried_value", lag("last_value").over(key_window)
    )
    return daily_summary.select("key", "day", "carried_value", carried_changes)


def detect_incremental_change_points(
    observations: DataFrame, last_changes: DataFrame
) -> DataFrame:
    """Detect change points in `observations`, which must be later than their key's last change.

    `last_changes` holds that change as one (key, at, value, change_no) row per known key.
    """
    changes = detect_change_points(
        observations.unionByName(last_changes.drop("change_no"))
    )
    prior_counts = last_changes.select("key", col("change_no").alias("known_changes"))
    return (
        lookup_join(changes, prior_counts, "key", "left")
        .where(isnull("known_changes") | (col("change_no") > 1))
        .withColumn(
            "change_no", col("change_no") + zero_if_null(col("known_changes") - 1)
        )
        .drop("known_changes")
    )


def table_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes from `old_df` to `new_df`, labeled by `change_type`.

    `keys` must uniquely identify rows on both sides and use null-safe equality. Deletes contain
    the old values.
    """
    before = old_df.select(struct(*new_df.columns).alias("old"))
    after = new_df.select(struct(*new_df.columns).alias("new"))
    join_condition = all_of(
        col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, join_condition, "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(coalesce("new", "old").alias("row"), change_type.alias("change_type"))
        .select("row.*", "change_type")
    )


def apply_changes(
    old_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a change set produced by `table_changes` to `old_df`."""
    unchanged = null_safe_join(old_df, changes, keys, "left_anti")
    upserts = changes.where(col("change_type") != "delete").drop("change_type")
    return unchanged.unionByName(upserts)
