"""Incremental refresh and backfill of the consolidated silver table."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from feiralake.bronze.increments import Increment, consume_loads
from feiralake.entities import ITEMS, LOADED_AT, ORDERS, REVIEWS, Bronze
from feiralake.functions.measures import line_revenue
from feiralake.operators.ids import pack_ids, unpack_ids
from feiralake.operators.joins import semi_join, lookup_join, screen_by_key
from feiralake.operators.merge import (
    null_safe_isin,
    partition_values,
    replace_partitions,
)
from feiralake.operators.rows import drop_null_rows, with_load_time, union_all
from feiralake.session import materialize, scratch_table, working_folder
from feiralake.silver.consolidated import (
    JOIN_KEYS,
    ORDERS_CONSOLIDATED,
    PURCHASE_MONTH,
    build_consolidated,
    consolidate,
    is_partitioned_by_month,
    with_purchase_month,
)
from feiralake.silver.orders import current_orders
from feiralake.sources.tables import Table
from feiralake.sources.warehouse import Warehouse


def refresh_consolidated(
    warehouse: Warehouse, load_time: datetime | None = None
) -> DataFrame:
    """Replace the orders affected by loads since the last refresh and return the table.

    The first refresh builds the full table, partitioned by purchase month. Later ones rewrite only
    partitions containing affected orders, and only those orders get the new `load_time`. Progress
    is committed last, so an interrupted refresh is safe to rerun. Refresh before compacting:
    compacting an unprocessed load forces a full rebuild on the next refresh.
    """
    table = warehouse.table("silver", ORDERS_CONSOLIDATED)

    def apply_increment(new: Increment) -> None:
        if new.is_everything:
            build_consolidated(warehouse, load_time, "overwrite", by_month=True)
        else:
            bronze = warehouse.bronze
            with working_folder(warehouse.spark) as work_dir:
                # Materialize for size stats, so the planner won't shuffle big tables for a few ids.
                affected_df = scratch_table(
                    find_affected_orders(bronze, new.rows), work_dir
                )
                rebuilt_df = _consolidate_orders(bronze, affected_df, load_time)
                _replace_orders(table, affected_df, rebuilt_df, work_dir)

    full_refresh = not is_partitioned_by_month(table)
    consume_loads(
        warehouse,
        ORDERS_CONSOLIDATED,
        [ORDERS, *JOIN_KEYS],
        apply_increment,
        full_refresh,
    )
    return table.read()


def restate_consolidated(
    warehouse: Warehouse, changed: Bronze, load_time: datetime | None = None
) -> DataFrame:
    """Update and return the table after `changed` rows were inserted into or deleted from bronze.

    Assumes the table was current before the change. Only affected orders are rebuilt and get the
    new `load_time`. Existing partitioning is preserved; a missing table is built in full.
    """
    table = warehouse.table("silver", ORDERS_CONSOLIDATED)
    bronze = warehouse.bronze
    if not table.exists():
        return build_consolidated(warehouse, load_time)
    with working_folder(warehouse.spark) as work_dir:
        affected_df = scratch_table(find_affected_orders(bronze, changed), work_dir)
        rebuilt_df = _consolidate_orders(bronze, affected_df, load_time)
        if is_partitioned_by_month(table):
            _replace_orders(table, affected_df, rebuilt_df, work_dir)
        else:
            unaffected_df = lookup_join(
                pack_ids(table.read()), pack_ids(affected_df), "order_id", "left_anti"
            )
            table.rewrite(
                unpack_ids(unaffected_df).unionByName(rebuilt_df.drop(PURCHASE_MONTH))
            )
    return table.read()


def find_affected_orders(bronze: Bronze, new: Bronze) -> DataFrame:
    """Return the ids of orders whose consolidated rows may be changed by the `new` bronze rows."""
    order_accounts_df = current_orders(
        bronze.orders.select("order_id", "customer_id", LOADED_AT)
    )
    affected_dfs = [
        new.orders,
        new.items,
        new.reviews,
        semi_join(order_accounts_df, new.customers, "customer_id"),
        semi_join(bronze.items, new.products, "product_id"),
        semi_join(bronze.items, new.sellers, "seller_id"),
    ]
    order_ids_df = union_all(df.select("order_id") for df in affected_dfs)
    return drop_null_rows(order_ids_df, ["order_id"]).distinct()


def backfill_months(
    warehouse: Warehouse,
    months: Collection[str | None],
    load_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the given purchase months ('yyyy-MM') from all of bronze and return the table.

    The table must be partitioned by month. Other partitions are not rewritten.
    """
    table = warehouse.table("silver", ORDERS_CONSOLIDATED)
    if not is_partitioned_by_month(table):
        raise ValueError(f"build {ORDERS_CONSOLIDATED} by month before backfilling it")
    is_target_month = null_safe_isin(PURCHASE_MONTH, months)
    # Select orders with any version in a target month, then filter on their current version.
    candidates_df = with_purchase_month(warehouse.bronze.orders).where(is_target_month)
    rebuilt_df = _consolidate_orders(warehouse.bronze, candidates_df, load_time).where(
        is_target_month
    )
    rebuilt_df = materialize(rebuilt_df)
    empty_months = set(months) - partition_values(rebuilt_df, PURCHASE_MONTH)
    replace_partitions(table, rebuilt_df, PURCHASE_MONTH, empty_months)
    return table.read()


def monthly_totals(consolidated_df: DataFrame) -> DataFrame:
    """Return row count, order count and revenue per purchase month, for validating a backfill."""
    return consolidated_df.groupBy(PURCHASE_MONTH).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum(line_revenue()).alias("revenue"),
    )


def _replace_orders(
    table: Table, affected_df: DataFrame, rebuilt_df: DataFrame, work_dir: str
) -> None:
    """Replace the affected orders with `rebuilt_df`, rewriting only partitions that contain them.

    Rows that the key prefilter rules out are copied to the new files without a shuffle.
    """
    rebuilt_df = scratch_table(rebuilt_df, f"{work_dir}/rebuilt")
    candidates_df, unaffected_df = screen_by_key(table.read(), affected_df, "order_id")
    candidates_df = pack_ids(candidates_df)
    affected_df = pack_ids(affected_df)
    orders_df = candidates_df.select("order_id", PURCHASE_MONTH).distinct()
    flagged_df = lookup_join(
        orders_df, affected_df.withColumn("touched", lit(True)), "order_id", "left"
    )
    flagged_df = flagged_df.unionByName(
        unaffected_df.select(PURCHASE_MONTH), allowMissingColumns=True
    )
    month_flags = flagged_df.select(PURCHASE_MONTH, "touched").distinct().collect()
    affected_months = {month for month, is_affected in month_flags if is_affected}
    retained_months = {month for month, is_affected in month_flags if not is_affected}
    rebuilt_months = partition_values(rebuilt_df, PURCHASE_MONTH)

    needs_rewrite = null_safe_isin(PURCHASE_MONTH, affected_months | rebuilt_months)
    empty_months = affected_months - retained_months - rebuilt_months
    retained_df = lookup_join(
        candidates_df.where(needs_rewrite), affected_df, "order_id", "left_anti"
    )
    replacement_df = unpack_ids(retained_df).unionByName(rebuilt_df)
    replace_partitions(
        table,
        replacement_df,
        PURCHASE_MONTH,
        empty_months,
        unaffected_df.where(needs_rewrite),
    )


def _consolidate_orders(
    bronze: Bronze, orders: DataFrame, load_time: datetime | None
) -> DataFrame:
    for entity in (ORDERS, ITEMS, REVIEWS):
        candidates_df, _ = screen_by_key(bronze.read(entity), orders, "order_id")
        bronze = bronze.replacing(entity, semi_join(candidates_df, orders, "order_id"))
    return with_purchase_month(with_load_time(consolidate(bronze), load_time))
