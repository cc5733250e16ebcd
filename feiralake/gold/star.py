"""Sales star schema for BI tools: a fact table and dimensions with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from feiralake.entities import (
    CUSTOMERS,
    ITEMS,
    LOADED_AT,
    PERSON_ID,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
    Bronze,
    Entity,
)
from feiralake.functions.times import day_of
from feiralake.operators.ids import (
    pack_ids,
    pack_sortable_ids,
    unpack_ids,
    unpack_sortable_ids,
)
from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import latest_per_key
from feiralake.operators.running import running_totals
from feiralake.session import map_concurrently, scratch_table
from feiralake.silver.order_lines import order_lines
from feiralake.sources.warehouse import Warehouse

FACT_SALES = "fact_sales"
# Table name and surrogate key column for each dimension.
DIMENSIONS = {
    CUSTOMERS: ("dim_customer", "customer_key"),
    PRODUCTS: ("dim_product", "product_key"),
    SELLERS: ("dim_seller", "seller_key"),
}
# Surrogate key of the unknown member, used when the natural key is missing.
UNKNOWN_KEY = 0

_MEASURE_COLUMNS = ("price", "freight_value", "line_revenue")


def refresh_star(warehouse: Warehouse) -> None:
    """Upsert all dimensions, then overwrite the fact table.

    Dimension rows are never deleted, so referential integrity holds if a refresh is interrupted.
    """
    id_columns = [entity.key[0] for entity in DIMENSIONS]
    bronze = Bronze(
        lambda entity: pack_ids(warehouse.bronze.read(entity), ["order_id"])
    )
    lines = pack_ids(
        order_lines(bronze, *ITEMS.key, PURCHASED_AT, *id_columns, *_MEASURE_COLUMNS),
        id_columns,
    )
    lines = scratch_table(
        lines.withColumn("purchase_date", day_of(PURCHASED_AT)).drop(PURCHASED_AT)
    )
    map_concurrently(
        warehouse.spark,
        lambda entity: _upsert_dimension(warehouse, entity, lines),
        DIMENSIONS,
    )

    # Join the smallest dimension first: if it is broadcast, its id is dropped before any shuffle.
    facts = lines
    for id_column, (table_name, key_column) in zip(
        reversed(id_columns), reversed(DIMENSIONS.values())
    ):
        key_lookup = pack_ids(
            warehouse.read("gold", table_name).select(id_column, key_column)
        )
        facts = (
            lookup_join(facts, key_lookup, id_column, "left")
            .fillna({key_column: UNKNOWN_KEY})
            .drop(id_column)
        )
    columns = [
        *lines.drop(*id_columns).columns,
        *(key_column for _, key_column in DIMENSIONS.values()),
    ]
    warehouse.publish("gold", FACT_SALES, unpack_ids(facts.select(columns)))


def read_star(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to all of its dimensions."""
    facts = pack_ids(warehouse.read("gold", FACT_SALES))
    for table_name, key_column in DIMENSIONS.values():
        facts = lookup_join(
            facts, pack_ids(warehouse.read("gold", table_name)), key_column
        )
    return unpack_ids(facts)


def _upsert_dimension(warehouse: Warehouse, entity: Entity, lines: DataFrame) -> None:
    """Assign the next surrogate keys to new ids and apply the latest attributes (SCD Type 1).

    The id columns of `lines` must already be packed.
    """
    (table_name, key_column), (id_column,) = DIMENSIONS[entity], entity.key
    table = warehouse.table("gold", table_name)
    versions = warehouse.bronze.read(entity)
    if table.exists():
        existing_keys = table.read().select(key_column, id_column)
    else:
        unknown_member = warehouse.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1).toDF(
            key_column
        )
        existing_keys = unknown_member.withColumn(id_column, lit(None).cast("string"))
    (max_key,) = existing_keys.agg(F.max(key_column)).first()

    existing_keys = pack_ids(existing_keys)
    versions = pack_ids(versions, entity.key)
    ids = versions.select(id_column).union(lines.select(id_column))
    ids = ids.unionByName(existing_keys, allowMissingColumns=True).groupBy(id_column)
    new_ids = unpack_ids(
        ids.agg(F.max(key_column).alias(key_column))
        .where(isnull(key_column))
        .select(id_column)
    )
    numbered_ids = running_totals(new_ids, [], [id_column], {"members": lit(1)})
    all_keys = existing_keys.union(
        pack_ids(numbered_ids.select(col("running_members") + max_key, id_column))
    )
    latest = latest_per_key(pack_sortable_ids(versions, [PERSON_ID]), entity.key).drop(
        LOADED_AT
    )
    dimension = unpack_sortable_ids(
        all_keys.join(latest, id_column, "left"), [PERSON_ID]
    )
    table.rewrite(unpack_ids(dimension, entity.key))
