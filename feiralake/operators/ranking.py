"""Top-k operators that avoid sorting the full dataset in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def ranking_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Build a sort order of `measure` descending, then `tiebreakers` ascending, with nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tiebreakers)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most `k`
    rows per group, even for skewed keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` rows, sorted by all columns for a deterministic result."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(num_rows)
