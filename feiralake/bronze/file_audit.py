"""Pre-load audit of landing files to detect empty files, header changes and duplicates.

Files are compared by summing their record hashes. The sums are order-independent, so a large
file never has to be collected into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    lit,
    nullif,
    row_number,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from feiralake.entities import ENTITIES
from feiralake.functions.measures import zero_if_null
from feiralake.operators.joins import semi_join, lookup_join, null_safe_join
from feiralake.operators.rows import count_rows
from feiralake.session import materialize
from feiralake.sources.landing import is_data_record

_FILE_KEY = ["file_name", "entity"]


def audit_files(records: DataFrame, records_per_block: int = 100_000) -> DataFrame:
    """Return each file's data record count, header validity and the file it duplicates, if any.

    Files are duplicates if they have identical data records in the same order. The earliest arrival
    is the original, with ties broken by the smallest file name. Comparing record order is expensive,
    so it is done only for files whose order-independent checksum matches another file's.
    """
    files = materialize(_summarize_files(records))
    shared_checksums = count_rows(files, ["texts"], "files").where(col("files") > 1)
    candidates = semi_join(files, shared_checksums, "texts").select(
        *_FILE_KEY, "arrived_at"
    )
    candidate_records = null_safe_join(
        records.where(is_data_record()), candidates, _FILE_KEY, "left_semi"
    )
    checksums = materialize(
        _content_checksums(candidate_records, records_per_block).join(
            candidates, _FILE_KEY
        )
    )
    originals = checksums.groupBy("content").agg(
        F.min(struct("arrived_at", "file_name"))["file_name"].alias("original")
    )
    duplicates = lookup_join(checksums, originals, "content").select(
        *_FILE_KEY, nullif("original", "file_name").alias("repeat_of")
    )
    return files.drop("texts").join(duplicates, _FILE_KEY, "left")


def _summarize_files(records: DataFrame) -> DataFrame:
    """Compute per-file statistics and `texts`, an order-independent checksum of the data records."""
    record_count = count_if(is_data_record())
    text_hash = when(is_data_record(), xxhash64("record_text").cast("decimal(20,0)"))
    return records.groupBy(_FILE_KEY).agg(
        F.min("arrived_at").alias("arrived_at"),
        record_count.alias("data_records"),
        bool_or((col("record_no") == 0) & _is_expected_header()).alias("header_ok"),
        struct("entity", record_count, F.sum(text_hash)).alias("texts"),
    )


def _content_checksums(data_records: DataFrame, records_per_block: int) -> DataFrame:
    """Compute `content`, an order-sensitive checksum, for each file.

    The checksum sums 120 bits of the SHA-256 of each record's position and text, in two halves.
    """
    block_records = data_records.withColumn(
        "block", floor(col("record_no") / records_per_block)
    )
    offset_window = (
        Window.partitionBy(_FILE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = count_rows(block_records, [*_FILE_KEY, "block"], "size").withColumn(
        "offset", zero_if_null(F.sum("size").over(offset_window))
    )
    block_window = Window.partitionBy(*_FILE_KEY, "block").orderBy("record_no")
    position = col("offset") + row_number().over(block_window)
    digest = sha2(concat_ws(":", position.cast("string"), "record_text"), 256)
    digest_sums = [
        F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(19,0)"))
        for start in (1, 16)
    ]
    return (
        block_records.join(offsets, [*_FILE_KEY, "block"])
        .withColumn("digest", digest)
        .groupBy(_FILE_KEY)
        .agg(struct("entity", *digest_sums).alias("content"))
    )


def _is_expected_header() -> Column:
    """Check whether the record lists its entity's columns in order, each optionally quoted."""
    matches = lit(False)
    for entity in ENTITIES.values():
        pattern = ",".join(f'(?:{name}|"{name}")' for name in entity.columns)
        matches |= (col("entity") == entity.name) & col("record_text").rlike(
            rf"\A{pattern}\z"
        )
    return matches
