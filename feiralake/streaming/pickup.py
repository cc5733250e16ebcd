"""Incremental ingestion of CSV files into bronze."""

from pyspark.sql import DataFrame

from feiralake.bronze.load import load_rows
from feiralake.entities import Entity
from feiralake.sources.csv_files import stream_entity_files
from feiralake.sources.warehouse import Warehouse
from feiralake.streaming.core import batch_id, run_job


def ingest_files(
    warehouse: Warehouse,
    entity: Entity,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append each new file under `folder` to bronze exactly once, with an ingestion timestamp."""
    job_name = f"pickup_{entity.name}"

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        load_rows(
            warehouse, entity, batch_df, load_id=batch_id(warehouse, job_name, batch_no)
        )

    stream_df = stream_entity_files(warehouse.spark, entity, folder, files_per_batch)
    run_job(warehouse, job_name, stream_df, process_batch, interval)
