"""Streaming change feed for order statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from feiralake.entities import LOADED_AT, ORDERS
from feiralake.operators.changes import (
    detect_change_points,
    detect_incremental_change_points,
)
from feiralake.operators.joins import semi_join
from feiralake.operators.merge import (
    MERGE_PARTITION_COLUMN,
    resolve_key_partition,
    merge_batch,
)
from feiralake.operators.rows import drop_null_rows
from feiralake.session import materialize
from feiralake.silver.orders import drop_orders_missing_ids
from feiralake.sources.warehouse import Warehouse
from feiralake.streaming.core import BATCH_NO, append_batch, run_job, stream_bronze

STATUS_CHANGES = "order_status_changes"
LAST_CHANGES = "order_last_status"

# Maps `detect_change_points` output columns to change feed columns.
_FEED_COLUMNS = {
    "key": "order_id",
    "change_no": "change_no",
    "at": "changed_at",
    "previous_value": "previous_status",
    "value": "order_status",
}


def track_status_changes(
    warehouse: Warehouse, interval: str | None = None, days_per_batch: int | None = None
) -> None:
    """Append a row for each order's initial status and every subsequent status change.

    An order can change at any time, so its latest change is kept in a state table with one row
    per order. Loads must arrive in chronological order.
    """
    feed_table = warehouse.table("silver", STATUS_CHANGES)
    state_table = warehouse.table("silver", LAST_CHANGES)
    ledger = warehouse.ledger(STATUS_CHANGES)

    def detect_changes(statuses: DataFrame) -> DataFrame:
        if not state_table.exists():
            return detect_change_points(statuses)
        prev_state = semi_join(
            state_table.read().drop(MERGE_PARTITION_COLUMN), statuses, "key"
        )
        return detect_incremental_change_points(statuses, materialize(prev_state))

    def process_batch(versions: DataFrame, batch_no: int) -> None:
        # A retry cannot recompute this batch's changes once the state table has been updated.
        if not ledger.is_finished(str(batch_no)):
            changes = detect_changes(versions.toDF("key", "at", "value")).select(
                *_FEED_COLUMNS
            )
            append_batch(feed_table, changes.toDF(*_FEED_COLUMNS.values()), batch_no)
            ledger.finish(str(batch_no))
        batch_changes = (
            feed_table.read()
            .where(col(BATCH_NO) == batch_no)
            .drop(BATCH_NO)
            .toDF(*_FEED_COLUMNS)
        )
        merge_batch(
            state_table,
            batch_changes.withColumn(LOADED_AT, col("at")),
            "key",
            _get_latest_changes,
        )

    orders = drop_orders_missing_ids(stream_bronze(warehouse, STATUS_CHANGES, ORDERS))
    versions = drop_null_rows(orders, ["order_status"])
    versions = versions.select("order_id", LOADED_AT, "order_status")
    run_job(
        warehouse, STATUS_CHANGES, versions, process_batch, interval, days_per_batch
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest_change = F.max(struct("change_no", "at", "value")).alias("last")
    return (
        changes.groupBy("key")
        .agg(latest_change, resolve_key_partition())
        .select("key", "last.*", MERGE_PARTITION_COLUMN)
    )
