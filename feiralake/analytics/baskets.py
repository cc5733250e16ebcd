"""Market basket analysis: product co-occurrence and frequent category itemsets."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from feiralake.entities import CATEGORY
from feiralake.operators.joins import lookup_join
from feiralake.operators.pairs import count_cooccurring_pairs
from feiralake.operators.rows import count_rows, drop_null_rows
from feiralake.session import materialize


def product_pairs(lines: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders.

    A `lift` above 1 means the pair occurs more often than expected by chance.
    """
    basket_items = _distinct_basket_items(lines, "product_id")
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    order_counts = count_rows(basket_items, ["item"], "orders")
    pairs = count_cooccurring_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    expected_orders = col("orders_a").cast("double") * col("orders_b") / basket_count
    return pairs.withColumn("lift", col("pair_orders") / expected_orders)


def frequent_categories(
    lines: DataFrame, min_orders: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Find frequent category itemsets with FP-growth.

    An itemset needs at least `min_orders` baskets and a support of at least 1 / `support_denominator`.
    """
    basket_items = _distinct_basket_items(lines, CATEGORY)
    (basket_count,) = basket_items.agg(count_distinct("basket")).first()
    min_count = max(min_orders, -(-basket_count // support_denominator))
    # Collect only frequent categories to cap each list at `support_denominator` * mean basket size.
    frequent_items = count_rows(basket_items, ["item"], "orders").where(
        col("orders") >= min_count
    )
    items = collect_list(when(col("orders").isNotNull(), col("item"))).alias("items")
    baskets = (
        lookup_join(basket_items, frequent_items, "item", "left")
        .groupBy("basket")
        .agg(items)
    )
    # FP-growth uses ceil(minSupport * basket count); subtracting 0.5 keeps that threshold exact.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.where(col("freq") >= min_count).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )


def _distinct_basket_items(lines: DataFrame, item_column: str) -> DataFrame:
    basket_items = (
        drop_null_rows(lines, [item_column]).select("order_id", item_column).distinct()
    )
    return materialize(basket_items.toDF("basket", "item"))
