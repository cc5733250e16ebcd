"""Item-based recommendations of unpurchased products, using only purchase history.

A buyer's profile consists of the most popular products they bought. Each of their purchases adds
one co-occurrence (`votes`) with each other profile product, and a product's neighbors are its
top-scoring co-occurring products. A buyer's candidates are the neighbors of all their purchases,
plus best sellers they have not bought. Neither step generates all product pairs for a buyer, so
the cost is linear in the number of purchases.

Candidates far outnumber purchases, so buyers and products use integer surrogate keys until the top
candidates are selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
)

from feiralake.entities import PERSON_ID
from feiralake.operators.joins import lookup_join
from feiralake.operators.ranking import ranking_order, top_k_per_group
from feiralake.operators.rows import count_rows, drop_null_rows
from feiralake.operators.running import running_totals
from feiralake.session import materialize

# Smoothing pseudo-counts, allocated by popularity. They dominate when co-occurrences are sparse.
PRIOR_VOTES = 100

_PURCHASE_KEY = [PERSON_ID, "product_id"]
_CANDIDATE_COLUMNS = ["person", "salts", "product", "buyers", "votes"]
_PURCHASES_PER_SALT = 1000
_CANDIDATES_PER_TASK = 1_000_000


def recommend(
    lines: DataFrame, k: int = 10, profile_size: int = 5, max_neighbors: int = 30
) -> DataFrame:
    """Return the top `k` products for each buyer in `lines`, ranked from 1.

    Each buyer is represented by up to `profile_size` products, and each product keeps up to
    `max_neighbors` neighbors.
    """
    interactions = materialize(
        drop_null_rows(lines, _PURCHASE_KEY).select(_PURCHASE_KEY).distinct()
    )
    total_purchases = interactions.count()
    product_ranks = _rank_best_sellers(interactions)
    buyer_index = _index_buyers(interactions)
    purchases = lookup_join(
        lookup_join(interactions, buyer_index, PERSON_ID), product_ranks, "product_id"
    )
    purchases = materialize(purchases.drop(*_PURCHASE_KEY))
    owned = purchases.select("person", "salts", col("product").alias("owned"))

    profiles = top_k_per_group(purchases, ["person"], [col("position")], profile_size)
    cooccurrences = lookup_join(owned.drop("salts"), profiles, "person").where(
        col("owned") != col("product")
    )
    cooccurrences = count_rows(cooccurrences, ["owned", "product", "buyers"], "votes")
    neighbors = _select_top_candidates(
        cooccurrences, ["owned"], max_neighbors, total_purchases
    )

    fallbacks = lookup_join(
        _candidate_positions(purchases, buyer_index, k), product_ranks, "position"
    )
    # Candidates compress so well that partitions sized by shuffle bytes would not fit in memory.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, total_purchases * (max_neighbors + k) // _CANDIDATES_PER_TASK
    )
    # The aggregation and top-k share one shuffle. Salting mitigates skew from very large buyers.
    candidates = (
        lookup_join(owned, neighbors, "owned")
        .select(_CANDIDATE_COLUMNS)
        .union(fallbacks.withColumn("votes", lit(0)).select(_CANDIDATE_COLUMNS))
        .union(purchases.withColumn("votes", lit(None)).select(_CANDIDATE_COLUMNS))
        .withColumn("salt", col("product") % col("salts"))
        .repartition(num_partitions, "person", "salt")
        .groupBy("person", "salt", "product")
        .agg(
            F.max("buyers").alias("buyers"),
            F.sum("votes").alias("votes"),
            bool_or(isnull("votes")).alias("is_owned"),
        )
        .where(~col("is_owned"))
    )
    top_per_salt = _select_top_candidates(
        candidates, ["person", "salt"], k, total_purchases
    )
    with_product_ids = lookup_join(
        top_per_salt, product_ranks.select("product", "product_id"), "product"
    )
    recommendations = _select_top_candidates(
        with_product_ids, ["person"], k, total_purchases
    ).join(buyer_index.select("person", PERSON_ID), "person")
    return recommendations.select(PERSON_ID, "rank", "product_id")


def _select_top_candidates(
    candidates: DataFrame, keys: list[str], k: int, total_purchases: int
) -> DataFrame:
    popularity = col("buyers") / total_purchases
    scored = candidates.withColumn(
        "worth", (col("votes") + PRIOR_VOTES * popularity) * sqrt(popularity)
    )
    return top_k_per_group(scored, keys, ranking_order("worth", ["product"]), k)


def _rank_best_sellers(interactions: DataFrame) -> DataFrame:
    """Assign each product a `position` by distinct `buyers` and a `product` index in ID order."""
    products = count_rows(interactions, ["product_id"], "buyers")
    indexed = running_totals(products, [], ["product_id"], {"ids": lit(1)})
    indexed = indexed.select(*products.columns, col("running_ids").alias("product"))
    ranked = running_totals(
        indexed, [], ranking_order("buyers", ["product"]), {"places": lit(1)}
    )
    return materialize(
        ranked.select(*indexed.columns, col("running_places").alias("position"))
    )


def _index_buyers(interactions: DataFrame) -> DataFrame:
    """Count each buyer's `products` and assign a `person` index, materialized to keep it stable."""
    buyers = count_rows(interactions, [PERSON_ID], "products")
    num_salts = ceil(col("products") / _PURCHASES_PER_SALT)
    indexed = buyers.withColumns(
        {"person": monotonically_increasing_id(), "salts": num_salts}
    )
    return materialize(indexed)


def _candidate_positions(
    purchases: DataFrame, buyer_index: DataFrame, k: int
) -> DataFrame:
    """Return ranking positions that cover each buyer's top `k` unpurchased best sellers.

    Each such product is within `k` positions after the start of the ranking or after a purchased
    product, and its position never exceeds `k` plus the buyer's product count.
    """
    top_purchases = purchases.where(col("position") < col("products") + k)
    start_positions = top_purchases.select("person", "salts", "position")
    start_positions = start_positions.union(
        buyer_index.select("person", "salts", lit(0))
    )
    next_positions = sequence(col("position") + 1, col("position") + k)
    return start_positions.withColumn("position", explode(next_positions))
