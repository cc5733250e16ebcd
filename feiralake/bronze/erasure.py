"""PII erasure for long-inactive buyers in the stored bronze tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from feiralake.bronze.load import PARTITION_COLUMNS, load_ledger, record_rewrite
from feiralake.entities import CUSTOMERS, LOADED_AT, ORDERS, REVIEWS, Bronze, Entity
from feiralake.functions.times import timestamp_ntz_literal
from feiralake.operators.ids import pack_ids, unpack_ids
from feiralake.operators.joins import semi_join, lookup_join
from feiralake.operators.rows import drop_null_rows
from feiralake.session import scratch_table, working_folder
from feiralake.sources.warehouse import Warehouse

PERSON_ID = "customer_unique_id"

PII_COLUMNS = {
    CUSTOMERS: (PERSON_ID, "customer_zip_code_prefix", "customer_city"),
    REVIEWS: ("review_comment_title", "review_comment_message"),
}


def find_inactive_persons(bronze: Bronze, inactive_since: datetime) -> DataFrame:
    """Return the IDs of persons whose customer and order rows were all loaded before `inactive_since`."""
    accounts = drop_null_rows(bronze.customers, [PERSON_ID]).groupBy(
        PERSON_ID, "customer_id"
    )
    accounts = accounts.agg(F.max(LOADED_AT).alias("last_sent"))
    orders = bronze.orders.groupBy("customer_id").agg(
        F.max(LOADED_AT).alias("last_order")
    )
    last_seen = F.max(greatest("last_sent", "last_order")).alias("last_seen")
    persons = (
        lookup_join(accounts, orders, "customer_id", "left")
        .groupBy(PERSON_ID)
        .agg(last_seen)
    )
    return persons.where(
        col("last_seen") < timestamp_ntz_literal(inactive_since)
    ).select(PERSON_ID)


def erase_from_bronze(warehouse: Warehouse, inactive_since: datetime) -> None:
    """Set `PII_COLUMNS` to null in inactive persons' customer records and order reviews.

    Reviews are erased first because they are looked up through customer records. This ordering
    ensures that a retry after an interruption does not miss them.
    """
    for entity in (CUSTOMERS, ORDERS, REVIEWS):
        if unfinished := load_ledger(warehouse, entity).unfinished():
            # An unfinished load could show that a person is active, or reintroduce erased PII.
            raise RuntimeError(f"finish the loads {unfinished} of {entity.name} first")
    bronze = Bronze(lambda entity: pack_ids(warehouse.bronze.read(entity)))
    with working_folder(warehouse.spark) as work_dir:
        inactive_persons = scratch_table(
            find_inactive_persons(bronze, inactive_since), work_dir
        )
        accounts = lookup_join(bronze.customers, inactive_persons, PERSON_ID, "semi")
        orders = semi_join(bronze.orders, accounts, "customer_id")
        _nullify_pii(warehouse, REVIEWS, orders.select("order_id").distinct())
        _nullify_pii(warehouse, CUSTOMERS, inactive_persons)


def _nullify_pii(warehouse: Warehouse, entity: Entity, keys: DataFrame) -> None:
    """Rewrite a table, nulling PII in rows that match `keys`. Keys must be distinct and packed."""
    table, (join_key,) = warehouse.table("bronze", entity.name), keys.columns
    flagged_df = lookup_join(
        pack_ids(table.read()), keys.withColumn("expired", lit(True)), join_key, "left"
    )
    is_active = col("expired").isNull()
    masked_columns = {name: when(is_active, col(name)) for name in PII_COLUMNS[entity]}
    record_rewrite(warehouse, entity)
    masked_df = (
        flagged_df.withColumns(masked_columns)
        .drop("expired")
        .hint("rebalance", *PARTITION_COLUMNS)
    )
    table.rewrite(unpack_ids(masked_df), PARTITION_COLUMNS)
