"""Erasure of long-inactive buyers' PII across all layers, leaving revenue unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from feiralake.bronze.erasure import PII_COLUMNS, erase_from_bronze
from feiralake.operators.rows import union_all
from feiralake.plans.derived import DERIVED_TABLES, build_tables
from feiralake.plans.run import RUN_TABLES, run_warehouse
from feiralake.sources.tables import FolderTable, Table
from feiralake.sources.warehouse import Warehouse

_RUN_TABLES = [
    f"{layer}.{name}" for layer, names in RUN_TABLES.items() for name in names
]


def erase_personal_data(
    warehouse: Warehouse,
    inactive_since: datetime,
    export_folder: str,
    *,
    load_time: datetime | None = None,
    single_file: bool = True,
) -> list[str]:
    """Erase PII from bronze, then rebuild silver, gold, exports and existing derived tables.

    Superseded version directories written by this application are deleted. Those from earlier
    applications are returned along with superseded catalog tables; erasure is complete only once
    the retention job removes them. An interrupted erasure can be completed by rerunning it.
    The address history, star schema, quarantine and streaming tables are not rebuilt.
    """
    erase_from_bronze(warehouse, inactive_since)
    run_warehouse(
        warehouse, None, export_folder, load_time=load_time, single_file=single_file
    )
    derived_names = [
        name for name in DERIVED_TABLES if _get_table(warehouse, name).exists()
    ]
    build_tables(warehouse, [name for name in derived_names if name not in _RUN_TABLES])

    rewritten_names = [
        *(f"bronze.{entity.name}" for entity in PII_COLUMNS),
        *derived_names,
    ]
    tables = [_get_table(warehouse, name) for name in rewritten_names]
    for table in tables:
        if isinstance(table, FolderTable):
            table.discard_own_superseded()
    return [version for table in tables for version in table.superseded()]


def personal_value_counts(warehouse: Warehouse) -> DataFrame:
    """Return `row_count` and the non-null count (`filled`) per PII column in a run's tables."""
    pii_columns = [column for columns in PII_COLUMNS.values() for column in columns]
    table_counts = []
    for layer, name in (table.split(".") for table in _RUN_TABLES):
        df = warehouse.read(layer, name)
        non_null_counts = [
            struct(lit(column).alias("column_name"), count(column).alias("filled"))
            for column in pii_columns
            if column in df.columns
        ]
        if non_null_counts:
            totals = df.agg(
                count("*").alias("row_count"), array(*non_null_counts).alias("columns")
            )
            table_labels = lit(layer).alias("layer"), lit(name).alias("table_name")
            table_counts.append(
                totals.select(*table_labels, "row_count", inline("columns"))
            )
    return union_all(table_counts)


def _get_table(warehouse: Warehouse, qualified_name: str) -> Table:
    return warehouse.table(*qualified_name.split("."))
