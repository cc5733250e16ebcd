"""Running totals and exact medians for groups too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, spark_partition_id

from feiralake.functions.measures import zero_if_null
from feiralake.session import materialize

_BLOCK_COLUMN = "_block"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` (including the current row) and `total_<name>` for each measure.

    Rows are grouped by `keys`, which may be empty. Keys and measures must be non-null, and
    `order_by` must have no ties within a group.

    Rows are range-partitioned into blocks of similar size, so a large group spans many partitions.
    Running sums are computed per block and offset by the totals of the group's preceding blocks.
    Range boundaries are sampled, so the blocks are materialized to keep both reads consistent.
    """
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        blocks.groupBy(*keys, _BLOCK_COLUMN)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *keys,
            _BLOCK_COLUMN,
            *[
                zero_if_null(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_columns = {
        f"running_{name}": col(f"_{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    temp_columns = [_BLOCK_COLUMN, *[f"_{name}" for name in measures]]
    return (
        blocks.join(block_offsets, [*keys, _BLOCK_COLUMN])
        .withColumns(running_columns)
        .drop(*temp_columns)
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact lower `median` and `value_count` per group. Inputs must be non-null."""
    histogram = df.groupBy(*keys, value_column).count()
    cumulative = running_totals(
        histogram, keys, [value_column], {"values": col("count")}
    )
    median_position = shiftright(col("total_values") + 1, 1)
    last_position = col("running_values")
    return cumulative.where(
        median_position.between(last_position - col("count") + 1, last_position)
    ).select(
        *keys,
        col(value_column).alias("median"),
        col("total_values").alias("value_count"),
    )
