"""Compare the generic operators with brute-force results on skewed data with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from statistics import median_low

import pytest
from pyspark.sql.functions import col, lit

from feiralake.functions.times import timestamp_ntz_literal
from feiralake.operators.changes import (
    detect_change_points,
    detect_incremental_change_points,
)
from feiralake.operators.components import connected_components
from feiralake.operators.pairs import count_cooccurring_pairs
from feiralake.operators.rows import latest_per_key
from feiralake.operators.running import lower_median, running_totals
from tests.comparing import assert_rows_equal
from tests.snapshots import load_day

OBSERVATION_SCHEMA = "key string, at timestamp_ntz, value int"


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session without AQE coalescing, so small data stays partitioned like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def chance():
    return random.Random(3)


def make_skewed_groups(rng, upper_bound):
    groups = defaultdict(list)
    for _ in range(400):
        groups[rng.choice(["hot", f"k{rng.randrange(20)}"])].append(
            rng.randrange(upper_bound)
        )
    return groups


def test_latest_row_breaks_ties_by_code_point_with_nulls_lowest(spread):
    rows = [
        ("a", None, load_day(1)),
        ("a", "～", load_day(1)),
        ("a", "😀", load_day(1)),
    ]
    rows += [
        ("b", "z", load_day(0)),
        ("b", None, load_day(1)),
        (None, "z", load_day(2)),
    ]
    schema = "id string, text string, ingestion_timestamp timestamp_ntz"
    df = spread.createDataFrame(rows, schema)
    assert_rows_equal(
        latest_per_key(df, ["id"]), [("a", "😀", load_day(1)), ("b", None, load_day(1))]
    )


def test_running_totals_accumulate_across_blocks(spread, chance):
    expected = [
        (key, position, value, total, sum(values))
        for key, values in make_skewed_groups(chance, 100).items()
        for position, (value, total) in enumerate(zip(values, accumulate(values)))
    ]
    df = spread.createDataFrame(
        [row[:3] for row in expected], "key string, at int, value int"
    )
    totals = running_totals(df, ["key"], ["at"], {"value": col("value")})
    assert_rows_equal(
        totals.select(*df.columns, "running_value", "total_value"), expected
    )


def test_lower_median_is_exact(spread, chance):
    groups = make_skewed_groups(chance, 60)
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = lower_median(
        spread.createDataFrame(rows, "key string, value int"), ["key"], "value"
    )
    assert_rows_equal(
        medians,
        [(key, median_low(values), len(values)) for key, values in groups.items()],
    )


@pytest.fixture
def histories(spread, chance):
    """Return observations at six-hour intervals and their expected change points."""
    rows, expected = [], []
    for key, values in make_skewed_groups(chance, 2).items():
        series = [(key, load_day(step / 4), value) for step, value in enumerate(values)]
        changes = [
            (*row, prev) for row, prev in zip(series, [None, *values]) if row[2] != prev
        ]
        rows += series
        expected += [
            (*change, change_no) for change_no, change in enumerate(changes, start=1)
        ]
    return spread.createDataFrame(rows, OBSERVATION_SCHEMA), expected


def test_change_points_are_detected_within_and_across_days(histories):
    observations, expected = histories
    assert_rows_equal(detect_change_points(observations), expected)


def test_incremental_change_points_resume_from_last_known_state(spread, histories):
    (observations, expected), cutoff = histories, load_day(1.3)
    state = {
        key: (key, ts, value, change_no)
        for key, ts, value, _, change_no in expected
        if ts < cutoff
    }
    last_changes = spread.createDataFrame(
        list(state.values()), f"{OBSERVATION_SCHEMA}, change_no int"
    )
    actual = detect_incremental_change_points(
        observations.where(col("at") > timestamp_ntz_literal(cutoff)), last_changes
    )
    assert_rows_equal(actual, [change for change in expected if change[1] > cutoff])


def test_connected_components_of_chains_stars_and_cycles(spark, chance):
    shuffled = chance.sample(range(300), 300)
    edges = [*pairwise(shuffled), *pairwise(range(300, 340)), (900, 900)]
    edges += [(799, leaf) for leaf in range(400, 799)] + [
        (801, 802),
        (802, 800),
        (800, 801),
    ] * 2
    components = [range(300), range(300, 340), range(400, 800), range(800, 803)]
    expected = [
        (node, component[0]) for component in components for node in component[1:]
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("tile_size", [3, 256])
def test_cooccurrence_counts_are_exact(spread, chance, tile_size):
    sizes = [*chance.choices(range(1, 6), k=80), 40, 40, 55]
    baskets = [sorted({0, *chance.sample(range(90), size)}) for size in sizes]
    pairs = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = count_cooccurring_pairs(
        spread.createDataFrame(rows, "basket int, item int"), tile_size
    )
    assert_rows_equal(
        actual, [(*pair, count) for pair, count in pairs.items() if count > 1]
    )


def test_large_basket_is_counted_without_pair_explosion(spark):
    large_df = spark.range(300_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)], large_df.schema
    )
    assert_rows_equal(count_cooccurring_pairs(large_df.union(small_df)), [(5, 6, 3)])
