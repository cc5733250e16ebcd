"""Compaction of the small files produced by nightly loads into fewer, larger files."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    element_at,
    lit,
    pmod,
    xxhash64,
)

from feiralake.bronze.load import PARTITION_COLUMNS, load_ledger, record_rewrite
from feiralake.entities import Entity
from feiralake.session import materialize
from feiralake.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when a table cannot be compacted safely. The table is left unchanged."""


def compact(
    warehouse: Warehouse, entity: Entity, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite a bronze table by load month into files of about `target_bytes`.

    The new files replace the old ones only if their row count and checksum match. Returns
    `files_before` and `files_after` for every `load_month`.
    """
    ledger = load_ledger(warehouse, entity)
    if unfinished := ledger.unfinished():
        # Retrying an unfinished load after its partition is compacted would duplicate its rows.
        raise CompactionError(f"finish the loads {unfinished} of {entity.name} first")
    table = warehouse.table("bronze", entity.name)
    existing_df = table.read()
    stats_before = materialize(_file_stats_by_month(existing_df))

    def validate_and_record(rewritten_df: DataFrame) -> None:
        # Re-read the table so that concurrent loads are also detected.
        if _checksum(rewritten_df) != _checksum(table.read()):
            raise CompactionError(
                f"the rewritten rows of {entity.name} differ from the stored"
            )
        record_rewrite(warehouse, entity, compacted=ledger.finished())

    repartitioned_df = _one_partition_per_file(existing_df, stats_before, target_bytes)
    table.rewrite(
        repartitioned_df.withColumn("load_id", lit("compacted")),
        PARTITION_COLUMNS,
        validate_and_record,
    )
    stats_after = _file_stats_by_month(table.read())
    return stats_before.select("load_month", col("files").alias("files_before")).join(
        stats_after.select("load_month", col("files").alias("files_after")),
        "load_month",
    )


def _file_stats_by_month(rows: DataFrame) -> DataFrame:
    files = rows.select(
        "load_month", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files.groupBy("load_month").agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _one_partition_per_file(
    rows: DataFrame, file_stats: DataFrame, target_bytes: int
) -> DataFrame:
    """Repartition each month's rows evenly into partitions of about `target_bytes`."""
    file_counts = dict(
        file_stats.select("load_month", ceil(col("bytes") / target_bytes)).collect()
    )
    if not file_counts:
        return rows
    *month_offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    month_index = array_position(lit(list(file_counts)), col("load_month")).cast("int")
    # The hash spreads duplicate rows from different file blocks and is deterministic on task retry.
    row_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_block_start", *rows.columns
    )
    file_in_month = pmod(
        row_hash, element_at(lit(list(file_counts.values())), month_index)
    )
    partition_id = element_at(lit(month_offsets), month_index) + file_in_month
    assigned_df = rows.select("*", partition_id.cast("int").alias("_partition"))
    return assigned_df.repartitionById(num_partitions, "_partition").drop("_partition")


def _checksum(rows: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, independent of row and file order."""
    row_hash = xxhash64(*rows.drop("load_id").columns)
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())
