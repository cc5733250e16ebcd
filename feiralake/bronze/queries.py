"""Entry points that run the bronze jobs against a snapshot directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from feiralake.bronze.compaction import TARGET_FILE_BYTES, compact
from feiralake.bronze.file_audit import audit_files
from feiralake.bronze.load import import_history, load_files, load_report
from feiralake.bronze.quarantine import load_with_quarantine
from feiralake.bronze.sampling import populate_dev
from feiralake.entities import (
    CUSTOMERS,
    ENTITIES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from feiralake.operators.rows import union_all
from feiralake.session import map_concurrently, create_scratch_folder
from feiralake.sources.landing import restore_files
from feiralake.sources.snapshot import (
    DELIVERY_CUTOFF,
    LOAD_TIME,
    create_empty_warehouse,
    read_bronze,
    read_landing,
    split_deliveries,
)


def load_landing_files(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    env: str = "prd",
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load an entity's landing CSV files from the snapshot into a new bronze table."""
    warehouse = create_empty_warehouse(spark, env)
    files = restore_files(
        read_landing(spark, data_dir), entity, create_scratch_folder(spark)
    )
    load_files(warehouse, entity, files, load_time)
    return warehouse.bronze.read(entity)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer accounts. Zip prefixes remain strings to preserve leading zeros."""
    return load_landing_files(spark, data_dir, CUSTOMERS)


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order versions with their four lifecycle timestamps and estimated delivery date."""
    return load_landing_files(spark, data_dir, ORDERS)


def bronze_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order items with price and freight as decimals."""
    return load_landing_files(spark, data_dir, ITEMS)


def bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments with their method, installments and decimal amount."""
    return load_landing_files(spark, data_dir, PAYMENTS)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product catalog with categories, weights and dimensions."""
    return load_landing_files(spark, data_dir, PRODUCTS)


def bronze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews, which may contain multiline comments."""
    return load_landing_files(spark, data_dir, REVIEWS)


def bronze_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sellers and their shipping origins."""
    return load_landing_files(spark, data_dir, SELLERS)


def load_full_or_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Load each entity's directory before and after late files arrive, and report both loads.

    The earlier files remain in the directory, so the second load appends them again.
    """
    warehouse = create_empty_warehouse(spark)
    deliveries = split_deliveries(read_landing(spark, data_dir), cutoff)

    def load_deliveries(entity: Entity) -> DataFrame:
        landing_dir = create_scratch_folder(spark)
        reports = []
        for load_no, delivery_df in enumerate(deliveries, start=1):
            restore_files(delivery_df, entity, landing_dir)
            load = load_files(
                warehouse, entity, landing_dir, LOAD_TIME + timedelta(days=load_no - 1)
            )
            reports.append(
                load_report(warehouse, load).withColumn("load_no", lit(load_no))
            )
        return union_all(reports)

    reports_df = union_all(map_concurrently(spark, load_deliveries, ENTITIES.values()))
    return reports_df.select(
        "entity", "load_no", "load_type", "rows_loaded", "rows_in_table"
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of all landing records and return the rejected records with reasons."""
    return load_with_quarantine(
        create_empty_warehouse(spark), read_landing(spark, data_dir), LOAD_TIME
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landing files that are empty, have an unexpected header or duplicate an earlier file."""
    return audit_files(read_landing(spark, data_dir))


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the item table's daily partitions and report row and file counts per load month."""
    warehouse = create_empty_warehouse(spark)
    import_history(warehouse, ITEMS, read_bronze(spark, data_dir).items, by_day=True)
    file_stats_df = compact(warehouse, ITEMS, target_bytes)
    return (
        warehouse.read("bronze", ITEMS.name)
        .groupBy("load_month")
        .agg(count("*").alias("row_count"), F.sum("price").alias("total_price"))
        .join(file_stats_df, "load_month")
    )


def dev_environment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a dev environment with a 1/16 sample of orders and report its table sizes."""
    return populate_dev(
        read_bronze(spark, data_dir), create_empty_warehouse(spark, "dev")
    )
