"""Entry points for running the silver jobs against a snapshot directory."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feiralake.bronze.load import append_history
from feiralake.entities import LOADED_AT, ORDERS, PAYMENTS, Bronze
from feiralake.functions.times import timestamp_ntz_literal
from feiralake.plans.merges import merge_load
from feiralake.session import map_concurrently
from feiralake.silver.consolidated import (
    CONSOLIDATED_COLUMNS,
    JOIN_KEYS,
    build_consolidated,
)
from feiralake.silver.customers import (
    addresses_at_purchase,
    build_standard_customers,
    identity_clusters,
    update_address_history,
)
from feiralake.silver.order_lines import build_order_facts, build_order_lines
from feiralake.silver.orders import upsert_orders
from feiralake.silver.payments import (
    PAYMENTS_SUMMARY,
    SUMMARY_COLUMNS,
    build_payments_summary,
)
from feiralake.silver.refresh import (
    backfill_months,
    monthly_totals,
    refresh_consolidated,
)
from feiralake.sources.landing import read_deliveries
from feiralake.sources.snapshot import (
    DELIVERY_CUTOFF,
    HISTORY_END,
    LOAD_TIME,
    as_of,
    create_empty_warehouse,
    loaded_before,
    read_bronze,
    read_landing,
    create_snapshot_warehouse,
    split_deliveries,
)


def silver_orders_consolidated(
    spark: SparkSession,
    data_dir: str,
    env: str = "prd",
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Return sold order items joined with their customer, product, seller and reviews."""
    return build_consolidated(
        create_snapshot_warehouse(spark, data_dir, env), load_time
    )


def silver_payments_summary(
    spark: SparkSession,
    data_dir: str,
    env: str = "prd",
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Return the total paid, instalment count and payment methods for each order."""
    return build_payments_summary(
        create_snapshot_warehouse(spark, data_dir, env), load_time
    )


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sold order item."""
    return build_order_lines(create_snapshot_warehouse(spark, data_dir))


def silver_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sold order with customer, revenue, review score and delivery times."""
    return build_order_facts(create_snapshot_warehouse(spark, data_dir))


def silver_customers_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized row per customer account."""
    return build_standard_customers(create_snapshot_warehouse(spark, data_dir))


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Build the consolidated table from history, apply later loads, and flag refreshed rows."""
    warehouse = create_empty_warehouse(spark)
    bronze = read_bronze(spark, data_dir)

    def append_batch(batch: Bronze, load_id: str) -> None:
        map_concurrently(
            spark,
            lambda entity: append_history(
                warehouse, entity, batch.read(entity), load_id
            ),
            [ORDERS, *JOIN_KEYS],
        )

    append_batch(bronze.where(loaded_before(history_end)), "history")
    refresh_consolidated(warehouse, history_end)
    append_batch(bronze.where(~loaded_before(history_end)), "later")
    is_refreshed = (col(LOADED_AT) != timestamp_ntz_literal(history_end)).alias(
        "refreshed"
    )
    return refresh_consolidated(warehouse).select(*CONSOLIDATED_COLUMNS, is_refreshed)


def silver_partitioned_backfill(
    spark: SparkSession,
    data_dir: str,
    months: Collection[str] = ("2024-10", "2024-11"),
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Partition history by purchase month, backfill `months`, and return monthly totals."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    build_consolidated(as_of(warehouse, history_end), history_end, by_month=True)
    return monthly_totals(backfill_months(warehouse, months, LOAD_TIME))


def orders_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Upsert bronze and both delivery batches, replay the early one, and return current orders."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    deliveries = split_deliveries(read_landing(spark, data_dir), cutoff)
    early_df, late_df = (
        read_deliveries(landing_df, ORDERS) for landing_df in deliveries
    )
    for batch_df in (warehouse.bronze.orders, early_df, late_df):
        upsert_orders(warehouse, batch_df)
    return upsert_orders(warehouse, early_df)


def payments_summary_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Merge bronze and both payment batches, replay the late one, and return the summary."""
    warehouse = create_empty_warehouse(spark)
    history_df = read_bronze(spark, data_dir).payments
    deliveries = split_deliveries(read_landing(spark, data_dir), cutoff)
    early_df, late_df = (
        read_deliveries(landing_df, PAYMENTS) for landing_df in deliveries
    )
    for load_id, payments_df in {
        "history": history_df,
        "early": early_df,
        "late": late_df,
    }.items():
        append_history(warehouse, PAYMENTS, payments_df, load_id)
        merge_load(warehouse, PAYMENTS, load_id)
    merge_load(warehouse, PAYMENTS, "late")
    return warehouse.read("silver", PAYMENTS_SUMMARY).select(SUMMARY_COLUMNS)


def customer_address_history(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Build each person's SCD Type 2 address history, then update it with later loads."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    customers_df = warehouse.bronze.customers
    update_address_history(warehouse, customers_df.where(loaded_before(history_end)))
    return update_address_history(
        warehouse, customers_df.where(~loaded_before(history_end))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cluster of accounts connected by shared person ids."""
    return identity_clusters(read_bronze(spark, data_dir).customers)


def silver_order_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold order with its account's address as of the purchase time."""
    bronze = read_bronze(spark, data_dir)
    return addresses_at_purchase(bronze.orders, bronze.customers)
