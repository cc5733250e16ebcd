"""Customer standardization, SCD Type 2 address history and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    first,
    last,
    lit,
    lower,
    struct,
    upper,
)

from feiralake.entities import CUSTOMERS, LOADED_AT, PERSON_ID, PURCHASED_AT
from feiralake.functions.text import normalize_whitespace, normalize_zip_prefix
from feiralake.functions.times import day_of
from feiralake.operators.changes import detect_change_points
from feiralake.operators.components import connected_components
from feiralake.operators.joins import lookup_join, null_safe_join
from feiralake.operators.merge import (
    MERGE_PARTITION_COLUMN,
    resolve_key_partition,
    merge_batch,
)
from feiralake.operators.rows import latest_per_key, drop_null_rows
from feiralake.session import materialize
from feiralake.silver.orders import sold_orders
from feiralake.sources.warehouse import Warehouse

STANDARD_CUSTOMERS = "customers_standardized"
ADDRESS_HISTORY = "customer_address_history"

ADDRESS_COLUMNS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Return each account's latest row with a five-digit zip, lowercase city and uppercase state."""
    return latest_per_key(customers, CUSTOMERS.key).select(
        "customer_id",
        PERSON_ID,
        normalize_zip_prefix(normalize_whitespace("customer_zip_code_prefix")).alias(
            "customer_zip_code_prefix"
        ),
        lower(normalize_whitespace("customer_city")).alias("customer_city"),
        upper(normalize_whitespace("customer_state")).alias("customer_state"),
    )


def build_standard_customers(warehouse: Warehouse) -> DataFrame:
    """Overwrite the silver table of standardized customers, and return it."""
    customers = standardize_customers(warehouse.bronze.customers)
    return warehouse.publish("silver", STANDARD_CUSTOMERS, customers)


def update_address_history(
    warehouse: Warehouse, customers: DataFrame, full_refresh: bool = False
) -> DataFrame:
    """Merge new customer batches into the SCD Type 2 address history, and return the history.

    An address change closes the person's current version and opens a new one. Batches must be
    merged in chronological order; replaying one is a no-op. `full_refresh` discards the existing
    history.
    """
    table = warehouse.table("silver", ADDRESS_HISTORY)
    address_records = drop_null_rows(customers, [PERSON_ID]).select(
        PERSON_ID, *ADDRESS_COLUMNS, LOADED_AT, col(LOADED_AT).alias("valid_from")
    )
    merge_batch(
        table, address_records, PERSON_ID, _build_address_versions, full_refresh
    )
    return table.read().drop(MERGE_PARTITION_COLUMN)


def _build_address_versions(address_records: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from timestamped address records.

    An existing version is treated as a record observed at its `valid_from`.
    """
    addresses = address_records.select(
        PERSON_ID, "valid_from", struct(*ADDRESS_COLUMNS)
    )
    version_starts = materialize(
        detect_change_points(addresses.toDF("key", "at", "value"))
    )
    version_ends = version_starts.select(
        "key", (col("change_no") - 1).alias("change_no"), col("at").alias("valid_to")
    )
    versions = version_starts.join(version_ends, ["key", "change_no"], "left").select(
        col("key").alias(PERSON_ID),
        col("change_no").alias("version"),
        "value.*",
        col("at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
    return lookup_join(
        versions,
        address_records.groupBy(PERSON_ID).agg(resolve_key_partition()),
        PERSON_ID,
    )


def addresses_at_purchase(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each sold order to its account's address as of the purchase (a point-in-time join).

    Uses the account's latest row loaded by the day after the purchase, when the nightly load
    ingests the purchase day's changes. Accounts first loaded later fall back to their earliest
    address. The address is null for orders without a purchase timestamp and for unknown accounts.
    """
    purchases = sold_orders(orders).select(
        "order_id", "customer_id", date_add(day_of(PURCHASED_AT), 1).alias("day")
    )
    join_keys = ["customer_id", "day"]
    customer_versions = customers.withColumn("day", day_of(LOADED_AT)).select(
        *join_keys, struct(LOADED_AT, PERSON_ID, *ADDRESS_COLUMNS).alias("row")
    )
    # Aggregate both sides to daily grain first to keep window partitions small, even for hot keys.
    timeline = customer_versions.unionByName(
        purchases.select(join_keys), allowMissingColumns=True
    )
    daily_versions = (
        drop_null_rows(timeline, join_keys)
        .groupBy(join_keys)
        .agg(F.max("row").alias("row"))
    )
    account_window = Window.partitionBy("customer_id").orderBy("day")
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_row = coalesce(
        last("row", ignorenulls=True).over(account_window),
        first("row", ignorenulls=True).over(unbounded_window),
    )
    joined = null_safe_join(
        purchases, daily_versions.withColumn("row", effective_row), join_keys, "left"
    )
    return joined.select(
        "order_id", "customer_id", *[f"row.{name}" for name in ADDRESS_COLUMNS]
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that share a person id, directly or transitively.

    Each account is represented by its smallest person id. Only the few accounts with multiple ids
    connect distinct vertices, so the graph stays small however many accounts one person has.
    """
    id_pairs = materialize(
        drop_null_rows(customers, ["customer_id"])
        .select("customer_id", PERSON_ID)
        .distinct()
    )
    accounts = id_pairs.groupBy("customer_id").agg(
        F.min(PERSON_ID).alias("first_person")
    )
    non_null_pairs = drop_null_rows(id_pairs, [PERSON_ID])
    edges = lookup_join(non_null_pairs, accounts, "customer_id").select(
        PERSON_ID, "first_person"
    )
    components = connected_components(edges).toDF(PERSON_ID, "component")

    def with_component(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, PERSON_ID, "left")
        return joined.withColumn("component", coalesce("component", PERSON_ID))

    clusters = (
        with_component(non_null_pairs)
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("cluster_id"),
            count_distinct("customer_id").alias("cluster_accounts"),
            count_distinct(PERSON_ID).alias("cluster_person_ids"),
        )
    )
    members = with_component(accounts.withColumnRenamed("first_person", PERSON_ID))
    return lookup_join(members, clusters, "component", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_accounts", lit(1)).alias("cluster_accounts"),
        coalesce("cluster_person_ids", lit(0)).alias("cluster_person_ids"),
    )
