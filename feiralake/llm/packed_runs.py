"""Group large volumes of small integers by key using only built-in Spark functions.

Shuffling and sorting cost far more per row than per array element. Each key-value pair is therefore
bit-packed into one long (`entry`), and the entries of each `shard` are shuffled and sorted as an
array. Larger inputs increase the number of shards and tasks, not their size.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    when,
)

from feiralake.llm.runtime import configured

# Scans split only at row group boundaries, and dictionary-encoding hashes is not worth the cost.
PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.enable.dictionary": "false",
}

_ENTRIES_PER_SHARD = 1 << 17
_SHARDS_PER_TASK = 16
# Enough bits to index any array of longs within the 2 GB row size limit.
_POSITION_BITS = 28


@contextmanager
def sharding(spark: SparkSession, n_entries: int) -> Iterator[int]:
    """Yield the shard count for `n_entries` with the Spark settings `build_sorted_runs` requires.

    Runs must be computed inside this context. Arrays are collected on the heap, so tasks on both
    sides of the shuffle are sized by entry count.
    """
    n_shards = n_entries // _ENTRIES_PER_SHARD + 1
    n_tasks = max(
        n_shards // _SHARDS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": n_shards + 1,
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with configured(spark, settings | PARQUET_WRITE_OPTIONS):
        yield n_shards


def pack_key_value(key: Column, value: Column, value_bits: int) -> Column:
    return shiftleft(key, value_bits).bitwiseOR(value)


def low_bits(value: Column, bits: int) -> Column:
    return value.bitwiseAND((1 << bits) - 1)


def build_sorted_runs(
    entries: DataFrame, value_bits: int, keep_single: Column
) -> DataFrame:
    """Return a sorted `run` of entries for each `shard` and `key` (the bits above `value_bits`).

    Keys with a single `entry` are dropped unless `keep_single` is true. The generated code reads
    adjacent entries without copying the array and finds the end of each run by binary search.
    """
    shards = entries.groupBy("shard").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    df = shards.select("*", posexplode("entries").alias("start", "entry"))
    start = col("start")
    end = col("end")
    key = shiftright("entry", value_bits)

    def has_same_key(index: Column) -> Column:
        return shiftright(get("entries", index), value_bits).eqNullSafe(key)

    df = df.where((has_same_key(start + 1) | keep_single) & ~has_same_key(start - 1))
    upper_bound = col("entry").bitwiseOR((1 << value_bits) - 1)
    df = df.withColumns({"highest": upper_bound, "end": start})
    for power in reversed(range(_POSITION_BITS)):
        probe_index = end + (1 << power)
        is_in_run = get("entries", probe_index) <= col("highest")
        df = df.withColumn("end", when(is_in_run, probe_index).otherwise(end))
    # The generator blocks predicate pushdown; a pushed-down filter would repeat the binary search.
    df = df.withColumn("size", explode(array(end - start + 1)))
    run = F.slice("entries", start + 1, "size")
    return df.select("shard", key.alias("key"), run.alias("run"))
