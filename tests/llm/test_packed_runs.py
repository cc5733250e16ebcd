"""Tests for grouping packed entries into sorted runs and restoring the Spark session config."""

import pytest
from pyspark.sql.functions import col

from feiralake.llm.packed_runs import build_sorted_runs, sharding


def test_runs_contain_all_entries_per_key_in_sorted_order(spark):
    run_sizes = {-2: 3, -1: 1, 0: 2, 1: 1, 2: 1024, 3: 1025, 7: 7, (1 << 51) - 1: 2}
    groups = {
        (shard, key): [(key << 12) + value for value in (*range(size - 1), 4095)]
        for shard in (0, 1)
        for key, size in run_sizes.items()
    }
    rows = [(shard, entry) for (shard, _), run in groups.items() for entry in run]
    entries_df = spark.createDataFrame(rows[::-1], "shard long, entry long")
    with sharding(spark, len(rows)):
        actual = build_sorted_runs(
            entries_df, 12, keep_single=col("entry") < 0
        ).collect()
    expected = [(shard, key, run) for (shard, key), run in groups.items() if key != 1]
    assert sorted(map(tuple, actual)) == expected


def test_sharding_restores_spark_config_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), sharding(spark, 10**10):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 1000
        raise RuntimeError
    assert spark.conf.getAll == original_conf
