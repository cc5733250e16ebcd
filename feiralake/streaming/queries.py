"""Run the streaming jobs against a snapshot folder, restarting each job between batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feiralake.bronze.load import PARTITION_COLUMNS
from feiralake.entities import ITEMS, ORDERS, PAYMENTS, REVIEWS, Entity
from feiralake.gold.summaries import PRODUCT_SUMMARY
from feiralake.session import create_scratch_folder
from feiralake.silver.payments import read_running_summary
from feiralake.sources.landing import restore_files
from feiralake.sources.snapshot import (
    DELIVERY_CUTOFF,
    create_empty_warehouse,
    read_landing,
    create_snapshot_warehouse,
    split_deliveries,
)
from feiralake.streaming.core import BATCH_NO
from feiralake.streaming.payment_match import match_payments, settle_open_notices
from feiralake.streaming.pickup import ingest_files
from feiralake.streaming.replay import replay
from feiralake.streaming.review_scores import DAILY_REVIEW_SCORES, track_review_scores
from feiralake.streaming.status_changes import STATUS_CHANGES, track_status_changes
from feiralake.streaming.summaries import track_payments, track_product_summary


def stream_bronze_file_pickup(
    spark: SparkSession,
    data_dir: str,
    entity: Entity = ITEMS,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Ingest early files, then late files, rerun with no new input, and return the bronze table."""
    warehouse = create_empty_warehouse(spark)
    input_dir = create_scratch_folder(spark)
    for records in split_deliveries(read_landing(spark, data_dir), cutoff):
        restore_files(records, entity, input_dir)
        ingest_files(warehouse, entity, input_dir)
    ingest_files(warehouse, entity, input_dir)
    return warehouse.read("bronze", entity.name).drop(*PARTITION_COLUMNS)


def stream_order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order versions and return the status change feed."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    replay(warehouse, {ORDERS: warehouse.bronze.orders}, track_status_changes)
    return warehouse.read("silver", STATUS_CHANGES).drop(BATCH_NO)


def stream_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payments and return the payment summary per order."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    replay(warehouse, {PAYMENTS: warehouse.bronze.payments}, track_payments)
    return read_running_summary(warehouse)


def stream_gold_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all items and return the gold product summary."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    replay(warehouse, {ITEMS: warehouse.bronze.items}, track_product_summary)
    return warehouse.read("gold", PRODUCT_SUMMARY)


def stream_daily_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reviews and return the daily review metrics."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    replay(warehouse, {REVIEWS: warehouse.bronze.reviews}, track_review_scores)
    return warehouse.read("gold", DAILY_REVIEW_SCORES)


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the payments in its match window, or nulls if there are none."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    history = {entity: warehouse.bronze.read(entity) for entity in (ORDERS, PAYMENTS)}
    replay(warehouse, history, match_payments)
    return settle_open_notices(warehouse)
