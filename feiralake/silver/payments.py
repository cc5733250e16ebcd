"""Payment aggregates per order: total paid, instalment count and payment methods."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    min_by,
    sort_array,
    when,
)

from feiralake.entities import LOADED_AT
from feiralake.operators.ids import pack_ids, unpack_ids
from feiralake.operators.merge import resolve_key_partition, is_target_row, merge_batch
from feiralake.operators.rows import with_load_time
from feiralake.sources.tables import Table
from feiralake.sources.warehouse import Warehouse

PAYMENTS_SUMMARY = "payments_summary"
RUNNING_PAYMENTS_SUMMARY = "running_payments_summary"

SUMMARY_COLUMNS = [
    "order_id",
    "total_pago",
    "quantidade_parcelas",
    "formas_pagamento_utilizadas",
]


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order, keeping the earliest load time.

    The input is not cleaned: duplicates are counted, and rows with a null order id form one group.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_pago"),
        F.sum("payment_installments").alias("quantidade_parcelas"),
        sort_array(collect_set("payment_type")).alias("formas_pagamento_utilizadas"),
        F.min(LOADED_AT).alias(LOADED_AT),
    )


def build_payments_summary(
    warehouse: Warehouse, load_time: datetime | None = None, mode: str = "append"
) -> DataFrame:
    """Aggregate all bronze payments into the silver table, and return the table."""
    summary = unpack_ids(summarize_payments(pack_ids(warehouse.bronze.payments)))
    df = with_load_time(summary, load_time)
    return warehouse.publish("silver", PAYMENTS_SUMMARY, df, mode)


def merge_payments_summary(
    table: Table, payments: DataFrame, batch_id: str, full_refresh: bool = False
) -> None:
    """Merge a payments batch into the summary table; `full_refresh` rebuilds it from the batch.

    Retrying the latest batch is safe, e.g. after an interruption: orders already updated carry its
    id and are not double-counted. The caller is responsible for rejecting earlier batches.
    """
    batch = summarize_payments(payments).withColumn("last_batch", lit(batch_id))
    merge_batch(
        table,
        batch,
        "order_id",
        lambda df: _combine_summaries(df, batch_id),
        full_refresh,
    )


def read_running_summary(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("silver", RUNNING_PAYMENTS_SUMMARY).select(SUMMARY_COLUMNS)


def _combine_summaries(summaries: DataFrame, batch_id: str) -> DataFrame:
    """Combine each order's stored and incoming summaries without double-counting a retried batch."""
    already_applied = bool_or(is_target_row() & (col("last_batch") == batch_id))

    def sum_measure(name: str) -> Column:
        return when(already_applied, F.sum(when(is_target_row(), col(name)))).otherwise(
            F.sum(name)
        )

    payment_methods = array_distinct(
        flatten(collect_list("formas_pagamento_utilizadas"))
    )
    return summaries.groupBy("order_id").agg(
        sum_measure("total_pago").cast("decimal(20,2)").alias("total_pago"),
        sum_measure("quantidade_parcelas").alias("quantidade_parcelas"),
        sort_array(payment_methods).alias("formas_pagamento_utilizadas"),
        F.max(LOADED_AT).alias(LOADED_AT),
        min_by("last_batch", is_target_row()).alias("last_batch"),
        resolve_key_partition(),
    )
