"""Helpers for load timestamps, unions, row counts and deduplication."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from feiralake.entities import LOADED_AT
from feiralake.functions.times import utc_now, timestamp_ntz_literal


def with_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add or overwrite the load timestamp on all rows, defaulting to the current time."""
    return df.withColumn(LOADED_AT, timestamp_ntz_literal(load_time or utc_now()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return df.where(all_of(col(name).isNotNull() for name in columns))


def count_rows(df: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    """Group by `keys` and return each group's row count as `count_column`."""
    return df.groupBy(*keys).agg(count("*").alias(count_column))


def latest_version(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of the load timestamp and `columns` from the most recently loaded row.

    Ties are broken by `columns` in order, with nulls lowest, so the result is deterministic
    regardless of partitioning.
    """
    return F.max(struct(LOADED_AT, *columns))


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest record for each non-null key.

    Partial aggregation means each task shuffles one row per key, however many duplicates it has.
    """
    value_columns = [name for name in df.columns if name not in (*keys, LOADED_AT)]
    latest = (
        drop_null_rows(df, keys)
        .groupBy(*keys)
        .agg(latest_version(value_columns).alias("latest"))
    )
    return latest.select(
        [name if name in keys else f"latest.{name}" for name in df.columns]
    )
