"""Tests for loading, quarantining, compacting and sampling bronze tables."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feiralake.bronze import compaction, sql
from feiralake.bronze.compaction import CompactionError, compact
from feiralake.bronze.file_audit import audit_files
from feiralake.bronze.load import import_history, load_files, load_rows
from feiralake.bronze.quarantine import load_with_quarantine
from feiralake.bronze.queries import bronze_compaction
from feiralake.bronze.sampling import populate_dev
from feiralake.bronze.withdrawal import withdraw_loads
from feiralake.entities import ENTITIES, LOADED_AT, SELLERS
from feiralake.functions.times import utc_now
from feiralake.sources.snapshot import read_bronze, read_landing
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.snapshots import make_bronze_table, load_day, make_rows


@pytest.fixture
def seller_file(tmp_path):
    path = tmp_path / "sellers.csv"
    path.write_text("id,zip,city,state\ns1,01234,lua,SP\ns2,,,\n")
    return str(path)


@pytest.fixture
def nightly_sellers(spark, warehouse):
    """Import twelve nightly loads spanning two months, with duplicate rows and nulls."""
    rows = [
        (seller_id, load_day(day))
        for day in range(25, 37)
        for seller_id in ("s1", "s1", None)
    ]
    sellers = make_bronze_table(spark, SELLERS, make_rows("seller_id loaded", *rows))
    import_history(warehouse, SELLERS, sellers, by_day=True)
    return sellers.collect()


def test_first_load_is_full_and_later_loads_are_incremental(any_warehouse, seller_file):
    assert (
        load_files(any_warehouse, SELLERS, seller_file, load_day(0)).load_type == "full"
    )
    assert (
        load_files(any_warehouse, SELLERS, seller_file, load_day(1)).load_type
        == "incremental"
    )
    assert_rows_equal(
        any_warehouse.bronze.sellers.groupBy(LOADED_AT).count(),
        [(load_day(0), 2), (load_day(1), 2)],
    )
    assert not replace(any_warehouse, env="dev").table("bronze", "sellers").exists()


def test_load_timestamp_defaults_to_now(warehouse, seller_file):
    before = utc_now()
    load_files(warehouse, SELLERS, seller_file)
    ((loaded_at,),) = warehouse.bronze.sellers.select(LOADED_AT).distinct().collect()
    assert before <= loaded_at <= utc_now()


def test_load_fails_on_missing_input_path(warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_files(warehouse, SELLERS, str(tmp_path / "missing"))
    assert not warehouse.table("bronze", "sellers").exists()


def test_retrying_interrupted_load_is_idempotent(warehouse, seller_file, interrupted):
    with interrupted():
        load_files(warehouse, SELLERS, seller_file, load_day(0), "night")
    with pytest.raises(CompactionError, match="night"):
        compact(warehouse, SELLERS)
    assert (
        load_files(warehouse, SELLERS, seller_file, load_day(40), "night").load_type
        == "full"
    )
    compact(warehouse, SELLERS)
    load_files(warehouse, SELLERS, seller_file, load_day(41), "night")
    assert_rows_equal(
        warehouse.bronze.sellers.groupBy(LOADED_AT).count(), [(load_day(0), 2)]
    )


def test_failed_task_attempts_commit_no_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    columns = [
        col("id").cast("string").alias(name)
        for name in (*SELLERS.columns, "source_file")
    ]
    df = spark.range(0, 60_000, 1, 2).select(columns)
    for _ in range(2):
        load_rows(warehouse, SELLERS, df.mapInArrow(fail_first_attempt, df.schema))
    seller_counts = warehouse.bronze.sellers.groupBy("seller_id").count()
    assert_rows_equal(seller_counts.groupBy("count").agg(count("*")), [(2, 60_000)])


def test_accepted_and_rejected_counts_reconcile_with_source(spark, warehouse, awkward):
    rejected = load_with_quarantine(warehouse, read_landing(spark, awkward))
    rejected_counts = dict(rejected.groupBy("entity").count().collect())
    for name, entity in ENTITIES.items():
        source_rows = run_sql(sql.delivered_rows(entity), awkward)
        assert warehouse.bronze.read(entity).count() + rejected_counts[name] == len(
            source_rows
        )


def test_duplicate_files_are_detected_regardless_of_block_size(spark, awkward):
    audit = audit_files(read_landing(spark, awkward), records_per_block=2)
    assert_matches_sql(audit, sql.FILE_AUDIT, awkward)
    assert audit.where("repeat_of IS NOT NULL").count() >= len(ENTITIES)


def test_compaction_preserves_totals_and_writes_one_file_per_month(spark, awkward):
    report = bronze_compaction(spark, awkward)
    totals = report.drop("files_before", "files_after")
    assert_matches_sql(totals, sql.ITEMS_PER_LOAD_MONTH, awkward)
    assert {month.files_after for month in report.collect()} == {1}
    assert report.agg(F.max("files_before")).first()[0] > 1


def test_compaction_splits_months_above_target_size(warehouse, nightly_sellers):
    for month in compact(warehouse, SELLERS, target_bytes=5000).collect():
        assert 1 < month.files_after < month.files_before
    assert_rows_equal(warehouse.bronze.sellers, nightly_sellers)


def test_compaction_that_loses_rows_is_not_published(
    warehouse, nightly_sellers, monkeypatch
):
    files = warehouse.bronze.sellers.inputFiles()
    monkeypatch.setattr(
        compaction, "_one_partition_per_file", lambda df, *_: df.distinct()
    )
    with pytest.raises(CompactionError, match="differ"):
        compact(warehouse, SELLERS)
    assert sorted(warehouse.bronze.sellers.inputFiles()) == sorted(files)
    assert_rows_equal(warehouse.bronze.sellers, nightly_sellers)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_incremental_load_succeeds_after_compaction(
    any_warehouse, seller_file, table_format
):
    any_warehouse = replace(any_warehouse, table_format=table_format)
    for day in (0, 1):
        load_files(any_warehouse, SELLERS, seller_file, load_day(day))
    assert_rows_equal(compact(any_warehouse, SELLERS), [("2024-01", 2, 1)])
    load_files(any_warehouse, SELLERS, seller_file, load_day(2))
    assert any_warehouse.bronze.sellers.count() == 6


def test_withdrawn_rows_are_quarantined_exactly_once(
    any_warehouse, seller_file, interrupted
):
    for day in (0, 1):
        load_files(any_warehouse, SELLERS, seller_file, load_day(day))
    compact(any_warehouse, SELLERS)
    for day in (2, 3):
        load_files(any_warehouse, SELLERS, seller_file, load_day(day), f"night:{day}")
    with interrupted():
        withdraw_loads(any_warehouse, SELLERS, load_day(1), load_day(3))
    for _ in range(2):
        withdraw_loads(any_warehouse, SELLERS, load_day(1), load_day(3))
    withdrawn = any_warehouse.read("quarantine", "withdrawn_sellers")
    for df, days in ((withdrawn, (1, 2)), (any_warehouse.bronze.sellers, (0, 3))):
        assert_rows_equal(
            df.groupBy(LOADED_AT).count(), [(load_day(day), 2) for day in days]
        )


def test_populate_dev_rejects_production_warehouse(spark, warehouse, awkward):
    with pytest.raises(ValueError, match="only replace dev"):
        populate_dev(read_bronze(spark, awkward), warehouse)
