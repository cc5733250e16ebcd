"""Tests for streaming jobs across stops, crashes and restarts."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feiralake.bronze.compaction import compact
from feiralake.bronze.load import append_history
from feiralake.bronze.sql import ITEMS_WITH_FILE
from feiralake.entities import ITEMS, LOADED_AT, ORDERS, PAYMENTS, REVIEWS, SELLERS
from feiralake.gold.sql import PRODUCT_SUMMARY
from feiralake.silver.payments import read_running_summary
from feiralake.silver.sql import PAYMENT_TOTALS
from feiralake.sources.snapshot import read_bronze
from feiralake.streaming import queries, sql
from feiralake.streaming.payment_match import (
    PAYMENT_MATCHES,
    match_payments,
    settle_open_notices,
)
from feiralake.streaming.pickup import ingest_files
from feiralake.streaming.replay import replay
from feiralake.streaming.review_scores import track_review_scores
from feiralake.streaming.status_changes import track_status_changes
from feiralake.streaming.summaries import track_payments, track_product_summary
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.expected import EXPECTED_SQL
from tests.snapshots import make_bronze_table, load_day, make_rows

# Maps each streaming job to (source entities, result reader, expected result SQL).
JOBS = {
    track_payments: ([PAYMENTS], read_running_summary, PAYMENT_TOTALS),
    match_payments: ([ORDERS, PAYMENTS], settle_open_notices, sql.PAYMENT_MATCHES),
    track_product_summary: (
        [ITEMS],
        lambda warehouse: warehouse.read("gold", "product_summary"),
        PRODUCT_SUMMARY,
    ),
    track_review_scores: (
        [REVIEWS],
        lambda warehouse: warehouse.read("gold", "daily_review_scores"),
        sql.DAILY_REVIEW_SCORES,
    ),
    track_status_changes: (
        [ORDERS],
        lambda warehouse: warehouse.read("silver", "order_status_changes").drop(
            "batch_no"
        ),
        sql.STATUS_CHANGES,
    ),
}


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash after a batch is written."""
    last_commit = max(Path(warehouse.root).glob("streams_prd/*/commits/[0-9]"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def load(warehouse, entity, load_id, columns, *rows):
    df = make_bronze_table(warehouse.spark, entity, make_rows(columns, *rows))
    append_history(warehouse, entity, df, load_id)


@pytest.mark.parametrize("job", JOBS)
def test_replayed_batch_is_applied_exactly_once(spark, warehouse, awkward, job):
    entities, read_result, expected_sql = JOBS[job]
    warehouse = replace(warehouse, external_bronze=read_bronze(spark, awkward))
    replay(
        warehouse,
        {entity: warehouse.bronze.read(entity) for entity in entities},
        job,
        2,
    )
    delete_last_commit(warehouse)
    job(warehouse)
    assert_matches_sql(read_result(warehouse), expected_sql, awkward)


@pytest.mark.parametrize("job", [track_payments, match_payments, track_status_changes])
def test_processing_backlog_in_chunks_gives_same_result(
    spark, warehouse, marketplace, job
):
    entities, read_result, expected_sql = JOBS[job]
    bronze = read_bronze(spark, marketplace)
    chunked_job = partial(job, days_per_batch=250)
    replay(
        warehouse, {entity: bronze.read(entity) for entity in entities}, chunked_job, 1
    )
    assert list(Path(warehouse.root).glob("streams_prd/*/parts/0-1.finished.json"))
    delete_last_commit(warehouse)
    job(warehouse)
    assert_matches_sql(read_result(warehouse), expected_sql, marketplace)


def test_unmatched_hot_key_does_not_cause_join_explosion(spark, warehouse):
    row_count = 200_000
    offsets_df = spark.range(row_count).select(
        (col("id") * timedelta(seconds=1)).alias("later")
    )
    for entity, start_time in ((ORDERS, load_day(0)), (PAYMENTS, load_day(6))):
        (row,) = make_rows(
            "order_id order_status loaded", ("hot", "shipped", start_time)
        )
        df = offsets_df.crossJoin(
            make_bronze_table(spark, entity, [row]).hint("broadcast")
        )
        df = df.withColumn(LOADED_AT, col(LOADED_AT) + col("later"))
        append_history(warehouse, entity, df, "flood")
    match_payments(warehouse)
    matches_df = settle_open_notices(warehouse)
    assert_rows_equal(
        matches_df.groupBy("payment_loaded_at").count(), [(None, row_count)]
    )


def test_arrivals_outside_lookback_window_are_not_scanned(warehouse):
    for day in (0, 100, 200):
        for file in Path(warehouse.root).glob(
            "silver_prd/*arrivals/*/batch_no=0/*.parquet"
        ):
            if day == 200:
                file.write_bytes(b"made unreadable for the test")
        order = (f"o{day}", "shipped", load_day(day))
        load(warehouse, ORDERS, str(day), "order_id order_status loaded", order)
        load(warehouse, PAYMENTS, str(day), "order_id loaded", order[::2])
        match_payments(warehouse)
    payment_times_df = settle_open_notices(warehouse).select("payment_loaded_at")
    assert_rows_equal(payment_times_df, [(load_day(day),) for day in (0, 100, 200)])


@pytest.mark.parametrize(
    "query", [q for q in EXPECTED_SQL if q.__module__ == queries.__name__]
)
def test_stream_without_input_produces_empty_table(spark, empty, query):
    assert_matches_sql(query(spark, empty), EXPECTED_SQL[query], empty)


def test_streaming_file_ingestion_matches_batch_load(spark, snapshot):
    ingested_df = queries.stream_bronze_file_pickup(spark, snapshot)
    assert_matches_sql(ingested_df.drop(LOADED_AT), ITEMS_WITH_FILE, snapshot)
    assert ingested_df.select(LOADED_AT).distinct().dropna().count() == 2


def test_files_are_ingested_exactly_once_after_crash(any_warehouse, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    ingest_files(any_warehouse, SELLERS, str(input_dir))
    assert any_warehouse.bronze.sellers.count() == 0
    for name in ("a.csv", "b.csv"):
        (input_dir / name).write_text("id\ns1\n")
    ingest_files(any_warehouse, SELLERS, str(input_dir), files_per_batch=1)
    delete_last_commit(any_warehouse)
    ingest_files(any_warehouse, SELLERS, str(input_dir))
    sellers_df = any_warehouse.read("bronze", "sellers").select(
        "seller_id", "source_file"
    )
    assert_rows_equal(sellers_df, [("s1", "a.csv"), ("s1", "b.csv")])


def test_open_notice_is_updated_when_payment_arrives(warehouse):
    order_cols = "order_id order_status loaded"
    payment_cols = "order_id loaded"
    load(
        warehouse,
        ORDERS,
        "1",
        order_cols,
        ("unpaid", "shipped", load_day(0)),
        ("open", "shipped", load_day(9)),
    )
    load(
        warehouse,
        PAYMENTS,
        "1",
        payment_cols,
        ("unpaid", load_day(3.01)),
        ("other", load_day(9)),
    )
    match_payments(warehouse)
    assert_rows_equal(
        warehouse.read("silver", PAYMENT_MATCHES).select("order_id"), [("unpaid",)]
    )
    matches_df = settle_open_notices(warehouse).select("order_id", "payment_loaded_at")
    assert_rows_equal(matches_df, [("unpaid", None), ("open", None)])

    load(warehouse, PAYMENTS, "2", payment_cols, ("open", load_day(12)))
    match_payments(warehouse)
    matches_df = settle_open_notices(warehouse).select("order_id", "payment_loaded_at")
    assert_rows_equal(matches_df, [("unpaid", None), ("open", load_day(12))])


def test_out_of_order_notice_is_still_matched(warehouse):
    order_cols = "order_id order_status loaded"
    load(warehouse, ORDERS, "1", order_cols, ("recent", "shipped", load_day(90)))
    load(
        warehouse,
        PAYMENTS,
        "1",
        "order_id loaded",
        ("straggler", load_day(0)),
        ("recent", load_day(90)),
    )
    match_payments(warehouse)
    load(warehouse, ORDERS, "2", order_cols, ("straggler", "shipped", load_day(30)))
    match_payments(warehouse)
    matches_df = settle_open_notices(warehouse).select("order_id", "payment_loaded_at")
    assert_rows_equal(
        matches_df, [("recent", load_day(90)), ("straggler", load_day(0))]
    )


def test_stream_restart_fails_after_source_table_compaction(any_warehouse):
    for load_id in ("1", "2"):
        load(
            any_warehouse, PAYMENTS, load_id, "order_id payment_installments", ("o", 1)
        )
        track_payments(any_warehouse)
    compact(any_warehouse, PAYMENTS)
    with pytest.raises(RuntimeError, match="rewritten"):
        track_payments(any_warehouse)
    assert_rows_equal(read_running_summary(any_warehouse), [("o", None, 2, [])])
