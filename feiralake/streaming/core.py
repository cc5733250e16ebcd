"""Helpers for reading bronze tables as streams and running streaming queries."""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feiralake.bronze.load import rewrite_ledger
from feiralake.entities import LOADED_AT, Entity
from feiralake.functions.times import day_of
from feiralake.operators.merge import partition_values
from feiralake.sources.ledger import Ledger
from feiralake.sources.tables import Table
from feiralake.sources.warehouse import Warehouse

BATCH_NO = "batch_no"

BatchWriter = Callable[[DataFrame, int], None]


def stream_bronze(warehouse: Warehouse, job_name: str, entity: Entity) -> DataFrame:
    """Read the entity's bronze table as a streaming DataFrame.

    Compaction or re-import makes every row appear new. To avoid double counting, raise an error
    if the table has been rewritten since the job first started.
    """
    rewrite_count = len(rewrite_ledger(warehouse, entity).finished())
    first_run = warehouse.ledger(f"stream_{job_name}").start(
        entity.name, rewrites=rewrite_count
    )
    if first_run["rewrites"] != rewrite_count:
        raise RuntimeError(
            f"bronze {entity.name} was rewritten after the stream {job_name} began"
        )
    return warehouse.table("bronze", entity.name).read_stream(entity.bronze_schema)


def run_job(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    interval: str | None,
    days_per_batch: int | None = None,
) -> None:
    """Run `write_batch` on all available data, or every `interval` until stopped.

    Spark retries a failed micro-batch with the same data and batch number, so `write_batch` must
    be idempotent. `days_per_batch` splits a backlog into sub-batches of that many ingestion dates,
    oldest first. Rows with the same ingestion timestamp always stay together.
    """
    checkpoint = warehouse.stream_checkpoint(job_name)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.path)
    process_batch = _with_sub_batches(
        Ledger(checkpoint / "parts"), write_batch, days_per_batch
    )
    writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()
    if not (checkpoint / "commits").names():
        # No data has arrived yet. Write an empty batch so the output tables exist for readers.
        write_batch(warehouse.spark.createDataFrame([], stream_df.schema), -1)


def _with_sub_batches(
    ledger: Ledger, write_batch: BatchWriter, days_per_batch: int | None
) -> BatchWriter:
    """Wrap `write_batch` to write consecutively numbered sub-batches, committing each only once.

    Spark's batch size limits are file-based and could split a load. The sub-batch plan is
    persisted on a micro-batch's first attempt, so `days_per_batch` can change between restarts.
    """
    load_date = day_of(LOADED_AT).cast("string").alias("day")

    def process_batch(df: DataFrame, spark_batch_no: int) -> None:
        prev_step = str(spark_batch_no - 1)
        first_batch_no = (
            ledger.outcome(prev_step)["next"]
            if ledger.is_finished(prev_step)
            else spark_batch_no
        )
        dates = (
            sorted(partition_values(df.select(load_date), "day"))
            if days_per_batch
            else []
        )
        planned_batches = list(batched(dates, days_per_batch)) if dates else [None]
        sub_batches = ledger.start(str(spark_batch_no), parts=planned_batches)["parts"]
        for batch_no, batch_dates in enumerate(sub_batches, start=first_batch_no):
            step = f"{spark_batch_no}-{batch_no}"
            if not ledger.is_finished(step):
                write_batch(
                    df.where(load_date.isin(*batch_dates)) if batch_dates else df,
                    batch_no,
                )
            # Jobs can safely retry their latest batch, but not earlier ones.
            if batch_dates is not sub_batches[-1]:
                ledger.finish(step)
        ledger.finish(str(spark_batch_no), next=first_batch_no + len(sub_batches))

    return process_batch


def batch_id(warehouse: Warehouse, job_name: str, batch_no: int) -> str:
    """Return a batch ID that is stable across restarts and unique across streams."""
    stream_id = warehouse.stream_checkpoint(job_name).read_note("metadata")["id"]
    return f"{stream_id}-{batch_no}"


def append_batch(table: Table, df: DataFrame, batch_no: int) -> None:
    """Append a batch idempotently by writing it to its own partition, which retries overwrite."""
    table.overwrite_partitions(
        df.withColumn(BATCH_NO, lit(batch_no).cast("long")), [BATCH_NO]
    )


def read_earlier_batches(table: Table, batch_no: int) -> DataFrame:
    """Read rows `append_batch` wrote before `batch_no`, excluding that batch's failed attempts."""
    return table.read().where(col(BATCH_NO) < batch_no).drop(BATCH_NO)
