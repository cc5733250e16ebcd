"""Exact profiles of the bronze tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from feiralake.entities import (
    CUSTOMERS,
    ENTITIES,
    ITEMS,
    LOADED_AT,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    Bronze,
    Entity,
)
from feiralake.functions.measures import zero_if_null
from feiralake.functions.times import day_of, month_number, month_of
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import count_rows, drop_null_rows, union_all
from feiralake.silver.orders import current_orders

# ID columns to check for duplicates.
ID_COLUMNS = {
    CUSTOMERS: ["customer_id"],
    ORDERS: ["order_id"],
    ITEMS: ["order_id"],
    PAYMENTS: ["order_id"],
    PRODUCTS: ["product_id"],
    REVIEWS: ["review_id", "order_id"],
    SELLERS: ["seller_id"],
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = [
    (ORDERS, "customer_id", CUSTOMERS),
    (ITEMS, "product_id", PRODUCTS),
    (ITEMS, "seller_id", SELLERS),
    (ITEMS, "order_id", ORDERS),
    (PAYMENTS, "order_id", ORDERS),
    (REVIEWS, "order_id", ORDERS),
]


def profile_columns(
    bronze: Bronze, measures: Callable[[Column], list[Column]]
) -> DataFrame:
    """Return one row per bronze column with the named aggregates from `measures`.

    Each table is scanned once.
    """

    def profile_table(entity: Entity) -> DataFrame:
        column_stats = [
            struct(lit(name).alias("column_name"), *measures(col(name)))
            for name in entity.columns
        ]
        aggregated = bronze.read(entity).agg(array(*column_stats).alias("columns"))
        return aggregated.select(_table_name(entity), inline("columns"))

    return union_all(map(profile_table, ENTITIES.values()))


def null_counts(bronze: Bronze) -> DataFrame:
    """Return the row count and null count of every column."""
    return profile_columns(
        bronze,
        lambda column: [
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
        ],
    )


def duplicate_keys(bronze: Bronze) -> DataFrame:
    """Return the duplicate IDs in each table. `distinct_rows` is 1 for exact duplicates."""

    def find_duplicate_ids(entity: Entity) -> DataFrame:
        row_counts = bronze.read(entity).groupBy(entity.columns).count()
        ids = row_counts.unpivot(
            "count", ID_COLUMNS[entity], "column_name", "key_value"
        )
        return (
            drop_null_rows(ids, ["key_value"])
            .groupBy("column_name", "key_value")
            .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
            .where(col("row_count") > 1)
            .select(_table_name(entity), "*")
        )

    return union_all(map(find_duplicate_ids, ID_COLUMNS))


def identity_conflicts(customers: DataFrame) -> DataFrame:
    """Return the person IDs associated with multiple customer IDs or zip prefixes."""
    return (
        drop_null_rows(customers, [PERSON_ID])
        .groupBy(PERSON_ID)
        .agg(
            count_distinct("customer_id").alias("customer_ids"),
            count_distinct("customer_zip_code_prefix").alias("zip_prefixes"),
        )
        .where(greatest("customer_ids", "zip_prefixes") > 1)
    )


def orphan_keys(bronze: Bronze) -> DataFrame:
    """For each foreign key, count the rows whose key is null or missing from the parent table."""

    def check_foreign_key(child: Entity, column: str, parent: Entity) -> DataFrame:
        parent_keys = (
            bronze.read(parent).select(column).distinct().withColumn("known", lit(True))
        )
        key_counts = (
            bronze.read(child).groupBy(column).count().join(parent_keys, column, "left")
        )
        is_null = col(column).isNull()
        row_count = col("count")
        is_orphan = ~is_null & col("known").isNull()
        return key_counts.agg(
            _table_name(child),
            lit(column).alias("column_name"),
            zero_if_null(F.sum(row_count)).alias("row_count"),
            zero_if_null(F.sum(when(is_null, row_count))).alias("null_rows"),
            zero_if_null(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def load_volumes(bronze: Bronze) -> DataFrame:
    """Count total, new and duplicate rows per table and load date."""

    def get_load_events(entity: Entity) -> DataFrame:
        all_rows = bronze.read(entity).withColumn("load_date", day_of(LOADED_AT))
        first_seen = all_rows.groupBy(entity.columns).agg(
            F.min("load_date").alias("load_date")
        )
        return union_all(
            df.select(_table_name(entity), "load_date", lit(is_first).alias("is_first"))
            for df, is_first in ((all_rows, False), (first_seen, True))
        )

    return (
        union_all(map(get_load_events, ENTITIES.values()))
        .groupBy("table_name", "load_date")
        .agg(
            count_if(~col("is_first")).alias("row_count"),
            count_if("is_first").alias("new_rows"),
        )
        .withColumn("repeated_rows", col("row_count") - col("new_rows"))
    )


def load_delays(bronze: Bronze) -> DataFrame:
    """Count each order table's rows by ingestion lag, in calendar months from purchase to load.

    `loaded_share` is the cumulative share of rows loaded within that lag, which indicates the
    lookback window a backfill needs. Rows whose order is unknown or has no purchase date are
    excluded.
    """
    orders = drop_null_rows(current_orders(bronze.orders), [PURCHASED_AT])
    purchases = orders.select("order_id", month_of(PURCHASED_AT).alias("bought"))
    load_month = month_of(LOADED_AT).alias("came")
    loads = union_all(
        bronze.read(entity).select(_table_name(entity), "order_id", load_month)
        for entity in (ORDERS, ITEMS, PAYMENTS, REVIEWS)
    )
    months_late = (month_number("came") - month_number("bought")).alias("months_late")
    delays = (
        lookup_join(count_rows(loads, loads.columns, "rows"), purchases, "order_id")
        .groupBy("table_name", months_late)
        .agg(F.sum("rows").alias("row_count"))
    )
    window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(window.orderBy("months_late"))
    return delays.withColumn(
        "loaded_share", cumulative_count / F.sum("row_count").over(window)
    )


def _table_name(entity: Entity) -> Column:
    return lit(entity.name).alias("table_name")
