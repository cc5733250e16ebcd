"""Exact co-occurrence counts for item pairs that share at least two baskets.

A full self-join is quadratic in the size of the largest basket. This module instead uses prefix
filtering from set-similarity joins (Chaudhuri et al., 2006): if a pair shares two baskets, the
smaller cannot be either item's largest basket. Each item is therefore first removed from its
largest basket, which prunes all items bought once and the entire largest basket overall. The
remaining rows still generate every qualifying pair, and a final join checks the one basket per
pair that may have been missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feiralake.operators.joins import lookup_join, null_safe_join
from feiralake.operators.rows import count_rows
from feiralake.session import materialize


def count_cooccurring_pairs(basket_items: DataFrame, tile_size: int = 256) -> DataFrame:
    """Count the `baskets` shared by each item pair `a` < `b`, keeping pairs with at least two.

    `basket_items` must contain distinct, non-null (basket, item) rows and is read several times.
    """
    candidates = _candidate_pairs(_exclude_largest_basket(basket_items), tile_size)
    # Of the two items' largest baskets, only the smaller can contain both items.
    a_has_smaller_basket = col("largest_a") <= col("largest_b")
    pair_counts = candidates.groupBy(
        "a",
        "b",
        least("largest_a", "largest_b")["basket"].alias("basket"),
        when(a_has_smaller_basket, col("b")).otherwise(col("a")).alias("item"),
    ).count()
    membership = basket_items.withColumn("found", lit(1))
    basket_count = col("count") + coalesce("found", lit(0))
    return (
        null_safe_join(pair_counts, membership, ["basket", "item"], "left")
        .select("a", "b", basket_count.alias("baskets"))
        .where(col("baskets") > 1)
    )


def _exclude_largest_basket(basket_items: DataFrame) -> DataFrame:
    with_sizes = _with_basket_size(basket_items)
    largest_baskets = with_sizes.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("largest")
    )
    filtered = lookup_join(with_sizes, largest_baskets, "item").where(
        col("basket") != col("largest.basket")
    )
    return materialize(filtered.drop("size"))


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    """Add the basket `size` to each row and drop single-item baskets."""
    basket_sizes = count_rows(basket_items, ["basket"], "size").where(col("size") > 1)
    return lookup_join(basket_items, basket_sizes, "basket")


def _candidate_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Self-join each basket's remaining items in tiles of about `tile_size` by `tile_size`."""
    with_sizes = _with_basket_size(basket_items)
    num_buckets = ceil(col("size") / tile_size)

    def build_join_side(
        item_alias: str, bucket_column: str, replica_column: str
    ) -> DataFrame:
        return with_sizes.select(
            "basket",
            col("item").alias(item_alias),
            col("largest").alias(f"largest_{item_alias}"),
            pmod(xxhash64("item"), num_buckets).alias(bucket_column),
            explode(sequence(lit(0), num_buckets - 1)).alias(replica_column),
        )

    join_keys = ["basket", "row", "column"]
    pairs = build_join_side("a", "row", "column").join(
        build_join_side("b", "column", "row"), join_keys
    )
    return pairs.where(col("a") < col("b"))
