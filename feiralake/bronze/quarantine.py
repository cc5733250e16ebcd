"""Strict loading: quarantine records that a regular load would truncate, pad or partly null out."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    inline,
    lit,
    when,
)

from feiralake.bronze.load import load_rows
from feiralake.entities import ENTITIES, TEXT, Entity
from feiralake.functions.parsing import field_count, parse_field, typed_fields
from feiralake.functions.times import utc_now
from feiralake.operators.rows import union_all
from feiralake.session import map_concurrently
from feiralake.sources.csv_files import DIALECT, SOURCE_FILE
from feiralake.sources.landing import is_data_record
from feiralake.sources.warehouse import Warehouse

REJECTED_RECORDS = "rejected_records"
REJECTION_COLUMNS = [
    "file_name",
    "record_no",
    "entity",
    "reason",
    "bad_column",
    "record_text",
]


def validate_records(landing_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's landing records into string fields and add `reason` and `bad_column`.

    `reason` is null for records that can be loaded without data loss.
    """
    fields = from_csv("record_text", entity.text_schema.simpleString(), DIALECT)
    # Generators make Spark parse and count each record's fields once, not once per reference.
    parsed_df = (
        landing_df.where((col("entity") == entity.name) & is_data_record())
        .withColumn("fields_sent", explode(array(field_count(col("record_text")))))
        .select("*", inline(array(fields)))
    )
    cast_failures = [
        when(col(name).isNotNull() & parse_field(col(name), data_type).isNull(), name)
        for name, data_type in entity.fields.items()
        if data_type != TEXT
    ]
    actual_count = col("fields_sent")
    expected_count = len(entity.fields)
    bad_column = when(
        actual_count == expected_count, coalesce(*cast_failures, lit(None).cast(TEXT))
    )
    reason = (
        when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return parsed_df.withColumn("bad_column", bad_column).withColumn("reason", reason)


def load_with_quarantine(
    warehouse: Warehouse,
    landing_df: DataFrame,
    load_time: datetime | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append valid landing records to bronze; quarantine and return the rejected records.

    Retrying with the same `load_id` completes an interrupted load without duplicating rows.
    """
    load_time, load_id = load_time or utc_now(), load_id or uuid.uuid4().hex
    validated_dfs = {
        entity: validate_records(landing_df, entity) for entity in ENTITIES.values()
    }

    def load_valid_records(entity: Entity) -> None:
        valid_df = validated_dfs[entity].where(col("reason").isNull())
        typed_df = valid_df.select(
            *typed_fields(entity), col("file_name").alias(SOURCE_FILE)
        )
        load_rows(warehouse, entity, typed_df, load_time, load_id)

    results_df = union_all(
        df.select(REJECTION_COLUMNS) for df in validated_dfs.values()
    )
    rejected_df = results_df.where(col("reason").isNotNull()).withColumn(
        "load_id", lit(load_id)
    )
    quarantine = warehouse.table("quarantine", REJECTED_RECORDS)
    quarantine.overwrite_partitions(rejected_df.hint("rebalance"), ["load_id"])
    map_concurrently(warehouse.spark, load_valid_records, validated_dfs)
    return quarantine.read().where(col("load_id") == load_id).select(REJECTION_COLUMNS)
