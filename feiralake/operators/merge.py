"""Upserts and partition overwrites that avoid rewriting the whole table.

Merge targets are partitioned by the month in which each key was first loaded. Keys never change
partition and most updates affect recent keys, so a batch rewrites the last few months while older
partitions are only scanned for matching keys.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from feiralake.entities import LOADED_AT
from feiralake.functions.times import month_of
from feiralake.operators.ids import rebalanced
from feiralake.operators.joins import null_safe_join
from feiralake.session import materialize
from feiralake.sources.tables import Table

MERGE_PARTITION_COLUMN = "first_load_month"
_BATCH_MONTH = "_batch_month"


def merge_batch(
    table: Table,
    batch: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    start_over: bool = False,
) -> None:
    """Upsert `batch`, which must have a load timestamp, into `table`, creating it if needed.

    `merge_fn` receives the union of the batch and matching target rows and returns the merged rows.
    It uses `is_target_row` to distinguish the two and `resolve_key_partition` to assign each key's
    partition. Other rows in the affected partitions are copied unchanged. If `start_over` is set,
    the table is rebuilt from the batch alone.
    """
    source = batch.withColumns(
        {
            _BATCH_MONTH: month_of(LOADED_AT),
            MERGE_PARTITION_COLUMN: lit(None).cast("string"),
        }
    )
    if start_over or not table.exists():
        table.overwrite(
            merge_fn(source).hint("rebalance", MERGE_PARTITION_COLUMN),
            [MERGE_PARTITION_COLUMN],
        )
        return
    source, target = materialize(source), table.read()
    source_keys = source.select(key).distinct()
    key_partitions = null_safe_join(
        target.select(key, MERGE_PARTITION_COLUMN).distinct(),
        source_keys,
        [key],
        "left_semi",
    )
    affected_months = partition_values(
        key_partitions.select(MERGE_PARTITION_COLUMN).union(
            source.select(_BATCH_MONTH)
        ),
        MERGE_PARTITION_COLUMN,
    )
    affected = target.where(null_safe_isin(MERGE_PARTITION_COLUMN, affected_months))
    matched, unmatched = (
        null_safe_join(affected, source_keys, [key], how) for how in ("semi", "anti")
    )
    merged = merge_fn(
        source.unionByName(matched, allowMissingColumns=True)
    ).unionByName(unmatched)
    table.overwrite_partitions(
        merged.hint("rebalance", MERGE_PARTITION_COLUMN), [MERGE_PARTITION_COLUMN]
    )


def supports_merge(table: Table) -> bool:
    """Return whether the table exists and has the partition column used by `merge_batch`."""
    return table.exists() and MERGE_PARTITION_COLUMN in table.read().columns


def is_target_row() -> Column:
    """Return a predicate for `merge_fn` that is true for target rows and false for batch rows."""
    return col(MERGE_PARTITION_COLUMN).isNotNull()


def resolve_key_partition() -> Column:
    """Aggregate to a key's existing partition, or its first load month if new, in `merge_fn`."""
    return coalesce(F.min(MERGE_PARTITION_COLUMN), F.min(_BATCH_MONTH)).alias(
        MERGE_PARTITION_COLUMN
    )


def replace_partitions(
    table: Table,
    rows: DataFrame,
    column: str,
    partitions_to_clear: Collection[str | None],
    retained_rows: DataFrame | None = None,
) -> None:
    """Overwrite the partitions present in `rows` and clear `partitions_to_clear`.

    `retained_rows` are existing rows to keep. They are read by partition, so they need no shuffle.
    """
    rows = rebalanced(rows, column)
    table.overwrite_partitions(
        rows if retained_rows is None else rows.unionByName(retained_rows), [column]
    )
    for value in partitions_to_clear:
        table.clear_partition(column, value)


def partition_values(rows: DataFrame, column: str) -> set[str | None]:
    """Collect a partition column's distinct values, a small set with one value per directory."""
    return {row[0] for row in rows.select(column).distinct().collect()}


def null_safe_isin(column: str, values: Collection[str | None]) -> Column:
    """Like `isin`, but None in `values` matches null."""
    is_in_values = col(column).isin([value for value in values if value is not None])
    return is_in_values | col(column).isNull() if None in values else is_in_values
