"""Tests for path-based tables, catalog tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col, lit

from feiralake import Warehouse
from feiralake.session import (
    OVERWRITE_MODE,
    apply_defaults,
    checkpoint_root,
    materialize,
    create_scratch_folder,
)
from feiralake.sources.tables import CatalogTable
from tests.comparing import assert_rows_equal


def make_partitioned_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, part string")


def test_append_creates_table_and_overwrite_replaces_it(spark, any_warehouse):
    table = any_warehouse.table("silver", "numbers")
    assert not table.exists()
    table.append(spark.range(2))
    table.append(spark.range(1))
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])
    table.rewrite(table.read().distinct())
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.overwrite(spark.range(0))
    assert_rows_equal(table.read(), [])


def test_partitions_are_overwritten_and_cleared_independently(spark, any_warehouse):
    table = any_warehouse.table("silver", "parts")
    table.overwrite_partitions(
        make_partitioned_df(spark, (1, "007"), (2, "b"), (3, "c"), (4, None)), ["part"]
    )
    unchanged_files = {path for path in table.read().inputFiles() if "part=007" in path}
    table.overwrite_partitions(make_partitioned_df(spark, (5, "b")), ["part"])
    for value in ("c", None, "missing"):
        table.clear_partition("part", value)
    assert_rows_equal(table.read(), [(1, "007"), (5, "b")])
    assert unchanged_files and unchanged_files <= set(table.read().inputFiles())


def test_full_overwrite_replaces_all_partitions(spark, any_warehouse):
    table = any_warehouse.table("silver", "parts")
    table.overwrite(make_partitioned_df(spark, (1, "a")), ["part"])
    table.overwrite(make_partitioned_df(spark, (2, "b")), ["part"])
    assert_rows_equal(table.read(), [(2, "b")])


def test_partition_overwrite_is_dynamic_in_static_mode_session(spark, any_warehouse):
    session = spark.newSession()
    session.conf.set(OVERWRITE_MODE, "static")
    original_conf = session.conf.getAll
    table = replace(any_warehouse, spark=session).table("silver", "parts")
    table.overwrite_partitions(
        make_partitioned_df(session, (1, "a"), (2, "b")), ["part"]
    )
    table.overwrite_partitions(make_partitioned_df(session, (3, "b")), ["part"])
    table.rewrite(table.read(), ["part"])
    table.overwrite_partitions(
        table.read().where("id = 3").withColumn("id", lit(4)), ["part"]
    )
    assert_rows_equal(table.read(), [(1, "a"), (4, "b")])
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("any_warehouse", ["spark_catalog"], indirect=True)
def test_externally_created_table_rejects_static_partition_overwrite(
    spark, any_warehouse
):
    session = spark.newSession()
    session.conf.set(OVERWRITE_MODE, "static")
    session.sql("CREATE DATABASE silver_prd")
    make_partitioned_df(session, (1, "a")).write.partitionBy("part").saveAsTable(
        "silver_prd.parts"
    )
    table = replace(any_warehouse, spark=session).table("silver", "parts")
    with pytest.raises(AnalysisException):
        table.overwrite_partitions(make_partitioned_df(session, (2, "b")), ["part"])
    assert_rows_equal(table.read(), [(1, "a")])


@pytest.mark.parametrize("renames_done", [0, 1, 2])
@pytest.mark.parametrize("any_warehouse", ["spark_catalog"], indirect=True)
def test_interrupted_swap_leaves_table_consistent(
    spark, any_warehouse, monkeypatch, renames_done
):
    table = any_warehouse.table("silver", "parts")
    table.append(make_partitioned_df(spark, (1, "a"), (2, "b")), ["part"])
    allowed_renames = iter([CatalogTable._rename] * renames_done)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            CatalogTable, "_rename", lambda *tables: next(allowed_renames)(*tables)
        )
        table.rewrite(table.read().withColumn("id", -col("id")), ["part"])
    sign = -1 if renames_done else 1
    assert table.exists() and len(table.superseded()) == 1
    assert_rows_equal(table.read(), [(sign, "a"), (2 * sign, "b")])


def test_failed_validation_preserves_existing_rows(spark, any_warehouse):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows")

    table = any_warehouse.table("silver", "numbers")
    table.overwrite(spark.range(1))
    with pytest.raises(ValueError, match="5 rows"):
        table.rewrite(spark.range(5), check=fail_validation)
    assert_rows_equal(table.read(), [(0,)])


def test_partial_write_failure_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.overwrite(spark.range(1))
    failing_df = spark.range(0, 8, 1, 8).where(
        assert_true(col("id") < 7, "broken").isNull()
    )
    for write in (table.overwrite, table.append):
        with pytest.raises(Exception, match="broken"):
            write(failing_df)
        assert_rows_equal(table.read(), [(0,)])
    table.overwrite(spark.range(2))
    assert table.read().count() == 2
    assert [Path(path).name for path in table.superseded()] == [
        "v00000001",
        "v00000002",
    ]


def test_append_ignores_uncommitted_files_from_killed_write(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.append(spark.range(0, 1, 1, 1))
    (data_file,) = Path(warehouse.root).rglob("*.parquet")
    task_output_dir = (
        data_file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    task_output_dir.mkdir(parents=True)
    (task_output_dir / "left-behind.parquet").write_bytes(data_file.read_bytes())
    table.append(spark.range(1, 2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="laid out"):
        table.append(spark.range(1).select(col("id").cast("string")))


def test_table_format_is_configurable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), table_format="orc")
    published_df = warehouse.publish("gold", "numbers", spark.range(1))
    assert_rows_equal(published_df, [(0,)])
    assert all(path.endswith(".orc") for path in published_df.inputFiles())


def test_invalid_names_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="environment"):
        Warehouse(spark, warehouse.root, env="prod")
    with pytest.raises(ValueError, match="layer"):
        warehouse.table("platinum", "numbers")
    with pytest.raises(ValueError, match="subfolder"):
        warehouse.table("gold", "../numbers")
    with pytest.raises(ValueError, match="mode"):
        warehouse.publish("gold", "numbers", spark.range(1), mode="ignore")
    with pytest.raises(FileNotFoundError):
        warehouse.read("gold", "numbers")


def test_scratch_data_is_stored_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert create_scratch_folder(spark).startswith(root)
    assert materialize(spark.range(3)).count() == 3
    assert root in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(conf_key, "false")
    apply_defaults(session)
    assert session.conf.get(conf_key) == "false"
    assert spark.conf.get(conf_key) == "true"
