"""Merge a refreshed seller summary into the gold table and record a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feiralake.gold.sales import SELLER_GROUP
from feiralake.gold.summaries import SELLER_SUMMARY
from feiralake.operators.changes import apply_changes, table_changes
from feiralake.sources.warehouse import Warehouse

SELLER_SUMMARY_CHANGES = "seller_summary_changes"


def merge_seller_summary(
    warehouse: Warehouse, refreshed: DataFrame, merge_id: str
) -> DataFrame:
    """Sync the stored summary with `refreshed`; publish and return the changes for `merge_id`.

    Changes are written to the feed before they are applied, so retrying an interrupted merge with
    the same ID neither loses nor duplicates them. A completed merge is skipped.
    """
    summary_table = warehouse.table("gold", SELLER_SUMMARY)
    change_feed = warehouse.table("gold", SELLER_SUMMARY_CHANGES)
    ledger = warehouse.ledger(SELLER_SUMMARY_CHANGES)

    def read_changes() -> DataFrame:
        return change_feed.read().where(col("merge_id") == merge_id).drop("merge_id")

    if not ledger.is_finished(merge_id):
        existing = (
            summary_table.read() if summary_table.exists() else refreshed.limit(0)
        )
        changes = table_changes(existing, refreshed, SELLER_GROUP)
        change_feed.overwrite_partitions(
            changes.withColumn("merge_id", lit(merge_id)), ["merge_id"]
        )
        summary_table.rewrite(apply_changes(existing, read_changes(), SELLER_GROUP))
        ledger.finish(merge_id)
    return read_changes()
