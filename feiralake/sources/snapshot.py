"""Snapshots: read-only copies of a warehouse's input for running jobs in isolation.

A snapshot is a directory containing the bronze tables as `raw_<entity>.parquet` and the pending
deliveries as `landing_records.parquet`. The `queries` module of each package runs that
package's jobs against a snapshot, writing only to a scratch warehouse.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feiralake.entities import LOADED_AT, Bronze, Entity
from feiralake.functions.times import timestamp_ntz_literal
from feiralake.session import apply_defaults, create_scratch_folder
from feiralake.sources.landing import read_archive
from feiralake.sources.warehouse import Warehouse

LANDING_ARCHIVE = "landing_records.parquet"

# Defaults that make snapshot runs reproducible: the load timestamp written to rows, the end of the
# initial history for incremental jobs, and the cutoff between early and late deliveries.
LOAD_TIME = datetime(2025, 4, 2, 3, 0)
HISTORY_END = datetime(2024, 12, 1)
DELIVERY_CUTOFF = datetime(2025, 2, 20)


def read_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    apply_defaults(spark)

    def read_entity(entity: Entity) -> DataFrame:
        path = f"{data_dir}/raw_{entity.name}.parquet"
        return spark.read.schema(entity.bronze_schema).parquet(path)

    return Bronze(read_entity)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_archive(spark, f"{data_dir}/{LANDING_ARCHIVE}")


def create_empty_warehouse(spark: SparkSession, env: str = "prd") -> Warehouse:
    """Create a scratch warehouse with no tables."""
    apply_defaults(spark)
    return Warehouse(spark, create_scratch_folder(spark), env)


def create_snapshot_warehouse(
    spark: SparkSession, data_dir: str, env: str = "prd"
) -> Warehouse:
    """Create a scratch warehouse that uses the snapshot's tables as its bronze layer."""
    bronze = read_bronze(spark, data_dir)
    return Warehouse(spark, create_scratch_folder(spark), env, external_bronze=bronze)


def as_of(warehouse: Warehouse, cutoff: datetime) -> Warehouse:
    """Return a view of the warehouse with bronze filtered to rows loaded before `cutoff`."""
    return replace(
        warehouse, external_bronze=warehouse.bronze.where(loaded_before(cutoff))
    )


def loaded_before(cutoff: datetime) -> Column:
    return col(LOADED_AT) < timestamp_ntz_literal(cutoff)


def split_deliveries(
    landing_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split landing records into those that arrived before `cutoff` and those at or after it."""
    is_early = col("arrived_at") < timestamp_ntz_literal(cutoff)
    return landing_df.where(is_early), landing_df.where(~is_early)
