"""Summary tables updated incrementally from the payment and item streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from feiralake.entities import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Bronze,
)
from feiralake.gold.sales import CATEGORY_GROUP, sales_from_bronze
from feiralake.gold.summaries import (
    CATEGORY_SUMS,
    PRODUCT_SUMMARY,
    finalize_product_summary,
)
from feiralake.operators.joins import semi_join, null_safe_join
from feiralake.session import materialize
from feiralake.silver.payments import RUNNING_PAYMENTS_SUMMARY, merge_payments_summary
from feiralake.sources.warehouse import Warehouse
from feiralake.streaming.core import (
    append_batch,
    batch_id,
    read_earlier_batches,
    run_job,
    stream_bronze,
)

_CATEGORY_ORDER_KEYS = [*CATEGORY_GROUP, "order_id"]


def track_payments(
    warehouse: Warehouse, interval: str | None = None, days_per_batch: int | None = None
) -> None:
    """Merge bronze payment batches into the running summary. This job must be its only writer."""
    job_name = RUNNING_PAYMENTS_SUMMARY
    summary = warehouse.table("silver", RUNNING_PAYMENTS_SUMMARY)

    def process_batch(payments: DataFrame, batch_no: int) -> None:
        merge_payments_summary(
            summary, payments, batch_id(warehouse, job_name, batch_no), batch_no <= 0
        )

    run_job(
        warehouse,
        job_name,
        stream_bronze(warehouse, job_name, PAYMENTS),
        process_batch,
        interval,
        days_per_batch,
    )


def track_product_summary(
    warehouse: Warehouse, interval: str | None = None, days_per_batch: int | None = None
) -> None:
    """Update the gold product summary from each batch of bronze items.

    Each item is evaluated once, against the other six tables as of its arrival. Each batch appends
    per-category totals to one table and newly seen (category, order) pairs to another, which keeps
    the distinct order count exact.
    """
    counted_orders = warehouse.table("silver", "category_orders")
    batch_totals = warehouse.table("silver", "category_batch_totals")
    sum_exprs = [F.sum(name).alias(name) for name in (*CATEGORY_SUMS, "orders")]

    def process_batch(items: DataFrame, batch_no: int) -> None:
        sales = _aggregate_sales_by_category_and_order(
            _filter_bronze_by_items(warehouse.bronze, items)
        )
        seen_orders = sales.select(_CATEGORY_ORDER_KEYS).limit(0)
        if counted_orders.exists():
            seen_orders = semi_join(
                read_earlier_batches(counted_orders, batch_no), items, "order_id"
            )
        sales = null_safe_join(
            sales, seen_orders.withColumn("seen", lit(1)), _CATEGORY_ORDER_KEYS, "left"
        )
        sales = materialize(sales.withColumn("orders", isnull("seen").cast("int")))
        new_orders = sales.where(isnull("seen")).select(_CATEGORY_ORDER_KEYS)
        append_batch(counted_orders, new_orders, batch_no)
        append_batch(
            batch_totals, sales.groupBy(CATEGORY_GROUP).agg(*sum_exprs), batch_no
        )
        totals = batch_totals.read().groupBy(CATEGORY_GROUP).agg(*sum_exprs)
        warehouse.table("gold", PRODUCT_SUMMARY).overwrite(
            finalize_product_summary(totals)
        )

    items = stream_bronze(warehouse, PRODUCT_SUMMARY, ITEMS)
    run_job(warehouse, PRODUCT_SUMMARY, items, process_batch, interval, days_per_batch)


def _filter_bronze_by_items(bronze: Bronze, items: DataFrame) -> Bronze:
    """Return `items` with the other six bronze tables filtered to the rows it references."""
    join_keys = dict.fromkeys((ORDERS, PAYMENTS, REVIEWS), "order_id")
    join_keys |= {PRODUCTS: "product_id", SELLERS: "seller_id"}
    tables = {
        entity: semi_join(bronze.read(entity), items, key)
        for entity, key in join_keys.items()
    }
    customers = semi_join(bronze.customers, tables[ORDERS], "customer_id")
    return Bronze((tables | {ITEMS: items, CUSTOMERS: customers}).get)


def _aggregate_sales_by_category_and_order(bronze: Bronze) -> DataFrame:
    sales = sales_from_bronze(bronze, CATEGORY_GROUP)
    return sales.groupBy(_CATEGORY_ORDER_KEYS).agg(
        *[F.sum(name).alias(name) for name in CATEGORY_SUMS]
    )
