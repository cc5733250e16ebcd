"""Imported history is written without a shuffle and compressed with Zstandard."""

import pyarrow.parquet as pq

from feiralake.bronze.load import append_history, import_history
from feiralake.entities import ORDERS
from tests.shops import IDS, make_shop_row


def orders(spark):
    return spark.createDataFrame(
        [make_shop_row(ORDERS, key) for key in IDS], ORDERS.bronze_schema
    )


def test_history_is_written_without_a_shuffle(spark, warehouse):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "history")
    try:
        import_history(warehouse, ORDERS, orders(spark))
        append_history(warehouse, ORDERS, orders(spark), "again")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("history"))
    assert [len(job.stageIds) for job in jobs] == [1, 1]
    assert warehouse.bronze.orders.count() == 2 * len(IDS)


def test_tables_are_compressed_with_zstandard(spark, warehouse, tmp_path):
    import_history(warehouse, ORDERS, orders(spark))
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
