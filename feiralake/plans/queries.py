"""End-to-end pipeline runs on a snapshot folder. Exports are written in parallel as part files."""

import uuid
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from feiralake.bronze.load import import_history
from feiralake.bronze.withdrawal import withdraw_loads, read_withdrawn_rows
from feiralake.entities import (
    CATEGORY,
    ENTITIES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SELLERS,
    Bronze,
    Entity,
)
from feiralake.gold.kpis import executive_report
from feiralake.gold.summaries import PRODUCT_SUMMARY
from feiralake.operators.rows import union_all
from feiralake.plans.erasure import erase_personal_data, personal_value_counts
from feiralake.plans.run import RUN_TABLES, Delivery, control_totals, run_warehouse
from feiralake.session import map_concurrently, create_scratch_folder, scratch_table
from feiralake.sources.folders import Folder
from feiralake.sources.landing import read_archive, restore_files, restore_input_folder
from feiralake.sources.snapshot import (
    DELIVERY_CUTOFF,
    LANDING_ARCHIVE,
    LOAD_TIME,
    create_empty_warehouse,
    read_bronze,
    read_landing,
    split_deliveries,
)
from feiralake.sources.warehouse import Warehouse


def warehouse_full_run(
    spark: SparkSession, data_dir: str, env: str = "prd"
) -> DataFrame:
    """Run an environment's initial load from the landing files and return the executive report."""
    warehouse = create_empty_warehouse(spark, env)
    run_warehouse(
        warehouse,
        *_prepare_folders(spark, data_dir),
        load_time=LOAD_TIME,
        single_file=False,
    )
    return executive_report(warehouse)


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load on the snapshot's bronze history and return the product summary."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    run_warehouse(
        warehouse,
        *_prepare_folders(spark, data_dir),
        load_time=LOAD_TIME,
        single_file=False,
    )
    return warehouse.read("gold", PRODUCT_SUMMARY)


def warehouse_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_stages: Sequence[str] = ("bronze.orders_items", "silver.orders_consolidated"),
) -> DataFrame:
    """Interrupt, resume and then rerun an initial load, and return its control totals."""
    root = create_scratch_folder(spark)
    folders = _prepare_folders(spark, data_dir)
    for stop_after in (*stop_stages, None, None):
        run_warehouse(
            Warehouse(spark, root),
            *folders,
            run_id="first",
            load_time=LOAD_TIME,
            single_file=False,
            stop_after=stop_after,
        )
    return control_totals(Warehouse(spark, root))


def warehouse_partial_delivery_run(
    spark: SparkSession, data_dir: str, undelivered: Collection[str] = (SELLERS.name,)
) -> DataFrame:
    """Run an incremental load from a flat landing folder, skipping the `undelivered` entities."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    records = read_landing(spark, data_dir)
    landing = Folder(spark, create_scratch_folder(spark))
    delivery = {}
    for name, entity in ENTITIES.items():
        existing = set(landing.names())
        restore_files(records, entity, landing.path)
        delivery[name] = [
            (landing / file).path for file in landing.names() if file not in existing
        ]
    delivery |= dict.fromkeys(undelivered)
    _run_pipeline(warehouse, delivery, run_id="partial")

    appended_counts = union_all(
        warehouse.read("bronze", name).agg(
            lit(name).alias("table_name"),
            count_if(col("load_id") == "partial").alias("rows_appended"),
        )
        for name in ENTITIES
    )
    totals = control_totals(warehouse).join(appended_counts, "table_name", "left")
    return totals.select("layer", "table_name", "rows_appended", "row_count", "amount")


def warehouse_catalog_run(
    spark: SparkSession,
    data_dir: str,
    env: str = "prd",
    database_prefix: str | None = None,
) -> DataFrame:
    """Run the pipeline twice against the session's catalog and return each run's control totals.

    The tables are not dropped afterwards and use a unique database prefix by default. The session
    configuration is not modified.
    """
    prefix = (
        f"trial_{uuid.uuid4().hex[:8]}_" if database_prefix is None else database_prefix
    )
    catalog = spark.catalog.currentCatalog()
    warehouse = Warehouse(
        spark, create_scratch_folder(spark), env, catalog, database_prefix=prefix
    )
    archive = read_archive(spark, f"{data_dir}/{LANDING_ARCHIVE}")
    load_times = (DELIVERY_CUTOFF.replace(hour=LOAD_TIME.hour), LOAD_TIME)

    def run_batch(run_no: int, records: DataFrame, load_time: datetime) -> DataFrame:
        tables = [
            (layer, name) for layer, names in RUN_TABLES.items() for name in names
        ]
        existing = [
            name for layer, name in tables if warehouse.table(layer, name).exists()
        ]
        _run_pipeline(
            warehouse,
            restore_input_folder(records, create_scratch_folder(spark)),
            load_time,
        )
        load_type = when(col("table_name").isin(existing), "incremental").otherwise(
            "full"
        )
        output_columns = [lit(run_no).alias("run_no"), "layer", "table_name"]
        output_columns += [load_type.alias("load_type"), "row_count", "amount"]
        return scratch_table(control_totals(warehouse).select(output_columns))

    return union_all(
        map(run_batch, (1, 2), split_deliveries(archive, DELIVERY_CUTOFF), load_times)
    )


def warehouse_undo_load(
    spark: SparkSession,
    data_dir: str,
    entities: Sequence[Entity] = (ORDERS, ITEMS, PAYMENTS),
    start: datetime = datetime(2024, 11, 25),
    end: datetime = datetime(2024, 12, 2),
) -> DataFrame:
    """Compare units and revenue per category before and after rolling back a week of loads."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    exports = create_scratch_folder(spark)

    def rebuild_summary(suffix: str, changed: Bronze | None = None) -> DataFrame:
        run_warehouse(
            warehouse,
            None,
            exports,
            load_time=LOAD_TIME,
            single_file=False,
            changed=changed,
        )
        summary = warehouse.read("gold", PRODUCT_SUMMARY)
        metrics = summary.select(CATEGORY, "total_units_sold", "total_revenue")
        return metrics.toDF(CATEGORY, f"units_{suffix}", f"revenue_{suffix}")

    before = scratch_table(rebuild_summary("before"))
    map_concurrently(
        spark, lambda entity: withdraw_loads(warehouse, entity, start, end), entities
    )
    after = rebuild_summary("after", read_withdrawn_rows(warehouse))
    combined = before.unionByName(after, allowMissingColumns=True)
    metric_columns = ("units_before", "units_after", "revenue_before", "revenue_after")
    return combined.groupBy(CATEGORY).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def warehouse_erase_personal_data(
    spark: SparkSession, data_dir: str, inactive_since: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Count the non-null values in each PII column before and after erasing inactive customers."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    exports = create_scratch_folder(spark)
    run_warehouse(warehouse, None, exports, load_time=LOAD_TIME, single_file=False)
    join_keys = ["layer", "table_name", "column_name"]
    before = personal_value_counts(warehouse).selectExpr(
        *join_keys, "filled AS filled_before"
    )
    before = scratch_table(before)
    erase_personal_data(
        warehouse, inactive_since, exports, load_time=LOAD_TIME, single_file=False
    )
    joined = personal_value_counts(warehouse).join(before, join_keys)
    return joined.selectExpr(
        *join_keys, "row_count", "filled_before", "filled AS filled_after"
    )


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its bronze tables seeded from the snapshot."""
    warehouse = create_empty_warehouse(spark)
    history = read_bronze(spark, data_dir)
    map_concurrently(
        spark,
        lambda entity: import_history(warehouse, entity, history.read(entity)),
        ENTITIES.values(),
    )
    return warehouse


def _run_pipeline(
    warehouse: Warehouse,
    delivery: Delivery | str,
    load_time: datetime = LOAD_TIME,
    run_id: str | None = None,
) -> None:
    exports = create_scratch_folder(warehouse.spark)
    run_warehouse(
        warehouse,
        delivery,
        exports,
        run_id=run_id,
        load_time=load_time,
        single_file=False,
    )


def _prepare_folders(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Create an input folder with the snapshot's landing files and an empty export folder."""
    records = read_landing(spark, data_dir)
    return restore_input_folder(
        records, create_scratch_folder(spark)
    ), create_scratch_folder(spark)
