"""Read incoming CSV files and write CSV exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when
from pyspark.sql.types import StructType

from feiralake.entities import Entity
from feiralake.functions.parsing import typed_fields

SOURCE_FILE = "source_file"

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EXPORT_DIALECT = DIALECT | {"header": "true", "lineSep": "\n"}


def read_entity_files(
    spark: SparkSession, entity: Entity, path: str | list[str]
) -> DataFrame:
    """Recursively read CSV files with headers from one or more paths, cast to the entity schema.

    Fields map to columns by position, ignoring header names. Missing or unparseable fields become
    null and extra fields are dropped. `source_file` holds each row's input file name.
    """
    return _cast_to_entity_schema(
        entity,
        spark.read.options(**_read_options(entity)).csv(path, entity.text_schema),
    )


def stream_entity_files(
    spark: SparkSession, entity: Entity, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files arriving under `path`, parsed as in `read_entity_files`."""
    reader = spark.readStream.options(**_read_options(entity))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return _cast_to_entity_schema(
        entity, reader.option("maxFileAge", "36500d").csv(path, entity.text_schema)
    )


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite the CSV directory at `path`. Nulls are written as empty fields.

    A single file is written by a single task, so disable `single_file` for large tables.
    """
    output_df = df.coalesce(1) if single_file else df
    output_df.write.options(**_EXPORT_DIALECT).csv(path, mode="overwrite")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**_EXPORT_DIALECT).csv(path, schema, multiLine=True)


def _read_options(entity: Entity) -> dict[str, str | bool]:
    # Multiline files are not splittable, so enable multiLine only for entities that need it.
    return DIALECT | {
        "header": True,
        "multiLine": entity.multiline,
        "recursiveFileLookup": True,
    }


def _cast_to_entity_schema(entity: Entity, raw_df: DataFrame) -> DataFrame:
    return raw_df.select(*typed_fields(entity), _source_file_name().alias(SOURCE_FILE))


def _source_file_name() -> Column:
    """Return the input file name, or the `file_name=` partition value for a chunked file."""
    path = col("_metadata.file_path")
    partition_value = substring_index(substring_index(path, "/file_name=", -1), "/", 1)
    file_name = col("_metadata.file_name")
    is_chunk = path.contains("/file_name=")
    return (
        when(~path.contains("%"), when(is_chunk, partition_value).otherwise(file_name))
        # The value is escaped twice: once as a partition value and again as part of a URI.
        .when(is_chunk, _unescape(_unescape(partition_value))).otherwise(
            _unescape(file_name)
        )
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
