"""The landing archive: delivered CSV files, stored as a table with one row per record."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    row_number,
    substring_index,
    when,
)

from feiralake.entities import ENTITIES, LOADED_AT, Entity
from feiralake.functions.times import from_microseconds, to_microseconds
from feiralake.session import map_concurrently, create_scratch_folder
from feiralake.sources.csv_files import SOURCE_FILE, read_entity_files

LANDING_SCHEMA = (
    "file_name string, record_no bigint, entity string, arrived_at timestamp_ntz, "
    "record_text string"
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def is_data_record() -> Column:
    """Return a predicate that excludes header and empty records."""
    return (col("record_no") != 0) & (col("record_text") != "")


def restore_files(
    landing_df: DataFrame, entity: Entity, folder: str, records_per_chunk: int = 250_000
) -> str:
    """Restore the entity's archived files as CSV under `folder` and return `folder`.

    Each file is split into chunks under a `file_name=` partition, so large files can be written
    and read in parallel. Every chunk starts with a header of the entity's column names.
    """
    partition_cols = ["file_name", "piece"]
    is_first_row = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("record_no")) == 1
    )
    header = when(is_first_row, ",".join(entity.columns))
    (
        landing_df.where((col("entity") == entity.name) & is_data_record())
        .withColumn("piece", floor(col("record_no") / records_per_chunk))
        .select(
            *partition_cols,
            "record_no",
            concat_ws("\n", header, "record_text").alias("text"),
        )
        .sortWithinPartitions(*partition_cols, "record_no")
        .drop("record_no")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder)
    )
    return folder


def restore_input_folder(landing_df: DataFrame, folder: str) -> str:
    """Restore all archived files as pipeline input, with one subdirectory per entity."""
    map_concurrently(
        landing_df.sparkSession,
        lambda entity: restore_files(landing_df, entity, f"{folder}/{entity.name}"),
        ENTITIES.values(),
    )
    return folder


def read_deliveries(landing_df: DataFrame, entity: Entity) -> DataFrame:
    """Restore and read the entity's archived files, using file arrival time as the load time."""
    spark = landing_df.sparkSession
    # Prefix each file name with its arrival time so it can be recovered from `source_file`.
    prefixed_name = concat_ws(
        "_", to_microseconds("arrived_at").cast("string"), "file_name"
    )
    prefixed_df = landing_df.withColumn("file_name", prefixed_name)
    restored_dir = restore_files(prefixed_df, entity, create_scratch_folder(spark))
    arrival_micros = substring_index(SOURCE_FILE, "_", 1).cast("bigint")
    arrived_at = from_microseconds(arrival_micros).alias(LOADED_AT)
    return read_entity_files(spark, entity, restored_dir).select(
        *entity.columns, arrived_at
    )
