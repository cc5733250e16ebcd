"""Equi-joins that remain eligible for adaptive query execution (AQE) skew handling.

Spark splits a skewed join partition only when both inputs come directly from a shuffle. An input
that was just deduplicated or aggregated on the join key is already partitioned by it and needs no
shuffle, which disables skew handling: all of the largest seller's items end up in one task.
These joins use an expression of the key to force a separate shuffle of that input. Input tables
get no broadcast hint; Spark broadcasts them automatically when they are small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from feiralake.operators.rows import all_of

_SCREEN_WORDS = 1 << 18


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to `dimension` on `key`. Null keys never match.

    Unless a skewed partition was split, the result stays partitioned by `key` for the next step.
    """
    right_key = f"_right_{key}"
    # greatest(key, key) equals the key, but the planner does not recognize the equivalence.
    join_condition = col(key) == greatest(right_key, right_key)
    return facts.join(
        dimension.withColumnRenamed(key, right_key), join_condition, how
    ).drop(right_key)


def semi_join(facts: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of `facts` whose non-null `key` occurs in `other`, preserving duplicates."""
    return lookup_join(facts, other.select(key).distinct(), key, "left_semi")


def screen_by_key(
    facts: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into rows whose `key` may occur in `other` and definite non-matches.

    A bounded hash bitmap (a single-hash Bloom filter) avoids shuffling `facts`. Only the possible
    matches then need an exact join. The key must have the same type on both sides.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), _SCREEN_WORDS)
    bit_index = pmod(xxhash64(key), 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = facts.join(broadcast(bitmap), word_index == col("_word"), "left").drop(
        "_word"
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(is_set).drop("_bits"), joined.where(~is_set).drop("_bits")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the join keys.

    Each side gets its own shuffle, so either side of an inner join may be skewed.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
