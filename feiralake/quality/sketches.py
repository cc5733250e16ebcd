"""Bronze profiling with fixed-size sketches, cheap enough to run after every load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_estimate,
    lit,
)

from feiralake.entities import CUSTOMERS, ITEMS, PERSON_ID, Bronze, Entity
from feiralake.functions.measures import distinct_sketch
from feiralake.operators.rows import drop_null_rows, union_all
from feiralake.quality.profiles import profile_columns

# Join and grouping columns, where a hot key would cause data skew.
HOT_KEY_COLUMNS = {
    ITEMS: ["order_id", "product_id", "seller_id"],
    CUSTOMERS: [PERSON_ID],
}


def column_cardinality(bronze: Bronze) -> DataFrame:
    """Return the non-null count and approximate distinct count of every column."""
    return profile_columns(
        bronze,
        lambda column: [
            count(column).alias("filled_rows"),
            hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        ],
    )


def hot_keys(bronze: Bronze, inverse_support: int = 500) -> DataFrame:
    """Return keys that account for at least `1 / inverse_support` of their column's non-null rows.

    The first pass builds a frequent-items sketch of `2 * inverse_support` keys per column, which
    has no false negatives. The second pass counts only these candidates, so the long tail of keys
    is never shuffled.
    """

    def count_candidate_keys(entity: Entity) -> DataFrame:
        columns = HOT_KEY_COLUMNS[entity]
        df = bronze.read(entity)
        candidates = (
            df.stat.freqItems(columns, 1 / (2 * inverse_support))
            .toDF(*columns)
            .unpivot([], columns, "column_name", "ids")
            .select("column_name", explode("ids").alias("id"))
            .withColumn("key_value", col("id"))
        )
        ids = drop_null_rows(df.unpivot([], columns, "column_name", "id"), ["id"])
        # The sketch bounds the broadcast size. All other ids are grouped under a null key.
        return (
            ids.join(broadcast(candidates), ["column_name", "id"], "left")
            .groupBy("column_name", "key_value")
            .agg(count("*").alias("approx_rows"))
            .select(lit(entity.name).alias("table_name"), "*")
        )

    non_null_count = F.sum("approx_rows").over(
        Window.partitionBy("table_name", "column_name")
    )
    counts = union_all(map(count_candidate_keys, HOT_KEY_COLUMNS)).withColumn(
        "filled_rows", non_null_count
    )
    is_hot = col("approx_rows") * inverse_support >= col("filled_rows")
    return drop_null_rows(counts, ["key_value"]).where(is_hot)
