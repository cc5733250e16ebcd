"""CSV exports of the gold summaries for external consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feiralake.gold.summaries import GROUPS, SUMMARIES
from feiralake.operators.rows import union_all
from feiralake.session import map_concurrently
from feiralake.sources.csv_files import export_csv, read_export
from feiralake.sources.warehouse import Warehouse

# Common schema used to union the three exports.
_COMBINED_COLUMNS = {
    "group_key": "string",
    "city": "string",
    "state": "string",
    "total_orders": "bigint",
    "total_units_sold": "bigint",
    "total_revenue": "decimal(30,2)",
    "avg_order_value": "decimal(12,2)",
    "avg_freight_value": "decimal(11,2)",
    "avg_review_score": "double",
}


def export_path(folder: str, name: str) -> str:
    return f"{folder}/gold_{name}_export.csv"


def export_summary(
    warehouse: Warehouse, name: str, folder: str, single_file: bool = True
) -> None:
    """Export one gold table as CSV under `folder`, overwriting any previous export."""
    export_csv(warehouse.read("gold", name), export_path(folder, name), single_file)


def export_summaries(
    warehouse: Warehouse, folder: str, single_file: bool = True
) -> None:
    map_concurrently(
        warehouse.spark,
        lambda name: export_summary(warehouse, name, folder, single_file),
        SUMMARIES,
    )


def read_summary_export(warehouse: Warehouse, name: str, folder: str) -> DataFrame:
    """Read a CSV export using the schema of its gold table."""
    schema = warehouse.read("gold", name).schema
    return read_export(warehouse.spark, export_path(folder, name), schema)


def read_all_exports(warehouse: Warehouse, folder: str) -> DataFrame:
    """Union the three exports, filling missing columns with nulls."""

    def read_aligned_export(name: str) -> DataFrame:
        column_mapping = dict(zip(GROUPS[name], ("group_key", "city", "state")))
        df = read_summary_export(warehouse, name, folder).withColumnsRenamed(
            column_mapping
        )
        columns = [
            (col(column) if column in df.columns else lit(None))
            .cast(dtype)
            .alias(column)
            for column, dtype in _COMBINED_COLUMNS.items()
        ]
        return df.select(lit(name).alias("export_name"), *columns)

    return union_all(map(read_aligned_export, SUMMARIES))
