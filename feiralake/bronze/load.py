"""Append delivered data to the bronze tables.

Each load has a unique ID and its own partition. Retrying with the same ID overwrites the output
of the previous attempt, which makes loads idempotent.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from feiralake.entities import LOADED_AT, Entity
from feiralake.functions.times import day_of, month_of, utc_now
from feiralake.operators.rows import with_load_time
from feiralake.sources.csv_files import SOURCE_FILE, read_entity_files
from feiralake.sources.ledger import Ledger
from feiralake.sources.warehouse import Warehouse

PARTITION_COLUMNS = ("load_month", "load_id")


@dataclass(frozen=True)
class Load:
    """A completed load. `load_type` is 'full' if it created the table, else 'incremental'."""

    entity: Entity
    load_id: str
    load_type: str


def load_files(
    warehouse: Warehouse,
    entity: Entity,
    path: str | list[str],
    load_time: datetime | None = None,
    load_id: str | None = None,
) -> Load:
    """Append all records from the CSV files at `path` to the entity's bronze table."""
    df = read_entity_files(warehouse.spark, entity, path)
    return load_rows(warehouse, entity, df, load_time, load_id)


def load_rows(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    load_time: datetime | None = None,
    load_id: str | None = None,
) -> Load:
    """Append typed rows with their `source_file` and a single load timestamp (default: now).

    A completed `load_id` is skipped. An interrupted load is retried with the timestamp of its
    first attempt, so it writes to the same partition.
    """
    load_id = load_id or uuid.uuid4().hex
    table = warehouse.table("bronze", entity.name)
    ledger = load_ledger(warehouse, entity)
    first_attempt = ledger.start(
        load_id,
        load_time=(load_time or utc_now()).isoformat(),
        load_type="incremental" if table.exists() else "full",
    )
    if not ledger.is_finished(load_id):
        timestamped_df = with_load_time(
            df, datetime.fromisoformat(first_attempt["load_time"])
        )
        table.overwrite_partitions(
            _to_bronze_schema(entity, timestamped_df, lit(load_id)), PARTITION_COLUMNS
        )
        ledger.finish(load_id)
    return Load(entity, load_id, first_attempt["load_type"])


def load_report(warehouse: Warehouse, load: Load) -> DataFrame:
    """Return a single-row report with the load's row count and the table's current total."""
    return warehouse.read("bronze", load.entity.name).agg(
        lit(load.entity.name).alias("entity"),
        lit(load.load_type).alias("load_type"),
        count_if(col("load_id") == load.load_id).alias("rows_loaded"),
        count("*").alias("rows_in_table"),
    )


def import_history(
    warehouse: Warehouse, entity: Entity, df: DataFrame, by_day: bool = False
) -> None:
    """Overwrite a bronze table with externally loaded rows, preserving their load timestamps.

    As in a regular load, there is no shuffle by default: each task writes one file per month read.
    With `by_day`, each calendar day is stored as a separate load, matching the nightly layout.
    """
    if by_day:
        # Hundreds of partitions use all tasks even on small inputs; the key splits skewed days.
        num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        history_df = _prepare_history_rows(entity, df, day_of(LOADED_AT).cast("string"))
        history_df = history_df.repartitionByRange(
            num_partitions, "load_id", *entity.key
        )
    else:
        history_df = _prepare_history_rows(entity, df, lit("imported"))
    record_rewrite(warehouse, entity)
    warehouse.table("bronze", entity.name).overwrite(history_df, PARTITION_COLUMNS)


def append_history(
    warehouse: Warehouse, entity: Entity, df: DataFrame, load_id: str
) -> None:
    """Append externally loaded rows once per `load_id`, preserving their load timestamps."""
    ledger = load_ledger(warehouse, entity)
    if not ledger.is_finished(load_id):
        ledger.start(load_id)
        history_df = _prepare_history_rows(entity, df, lit(load_id))
        warehouse.table("bronze", entity.name).overwrite_partitions(
            history_df, PARTITION_COLUMNS
        )
        ledger.finish(load_id)


def load_ledger(warehouse: Warehouse, entity: Entity) -> Ledger:
    """Return the ledger that tracks a bronze table's loads by ID."""
    return warehouse.ledger(f"bronze_{entity.name}")


def rewrite_ledger(warehouse: Warehouse, entity: Entity) -> Ledger:
    """Return the ledger that tracks full rewrites of a bronze table."""
    return warehouse.ledger(f"rewrites_{entity.name}")


def record_rewrite(
    warehouse: Warehouse, entity: Entity, compacted: list[str] | None = None
) -> None:
    """Record a full rewrite of a bronze table so that downstream jobs can detect it.

    If the data is unchanged, `compacted` lists the loads whose partitions are removed.
    """
    rewrite_ledger(warehouse, entity).finish(uuid.uuid4().hex, compacted=compacted)


def _prepare_history_rows(entity: Entity, df: DataFrame, load_id: Column) -> DataFrame:
    return _to_bronze_schema(
        entity, df.withColumn(SOURCE_FILE, lit(None).cast("string")), load_id
    )


def _to_bronze_schema(entity: Entity, df: DataFrame, load_id: Column) -> DataFrame:
    return df.select(
        *entity.columns,
        SOURCE_FILE,
        LOADED_AT,
        month_of(LOADED_AT).alias("load_month"),
        load_id.alias("load_id"),
    )
