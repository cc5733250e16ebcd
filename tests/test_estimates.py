"""Approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from feiralake.analytics.queries import (
    approx_buyers_rollup,
    approx_delivery_percentiles,
)
from feiralake.analytics.sql import DELIVERY_SECONDS, EXACT_BUYERS_ROLLUP
from feiralake.quality.queries import approx_column_cardinality
from feiralake.quality.sql import EXACT_CARDINALITY
from tests.comparing import run_sql

EXACT_COUNTS = {
    approx_buyers_rollup: EXACT_BUYERS_ROLLUP,
    approx_column_cardinality: EXACT_CARDINALITY,
}


@pytest.mark.parametrize("query", EXACT_COUNTS)
def test_distinct_counts_are_within_five_percent(spark, snapshot, query):
    exact = {row[:-1]: row[-1] for row in run_sql(EXACT_COUNTS[query], snapshot)}
    estimates = {row[:-1]: row[-1] for row in query(spark, snapshot).collect()}
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, snapshot):
    exact = dict(run_sql(DELIVERY_SECONDS, snapshot))
    rows = approx_delivery_percentiles(spark, snapshot).collect()
    assert {row[0]: row[1] for row in rows} == {
        state: len(values) for state, values in exact.items()
    }
    for state, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in exact[state]
            tolerance = 0.005 * count + 1
            assert (
                bisect_left(exact[state], estimate) + 1 <= quantile * count + tolerance
            )
            assert bisect_right(exact[state], estimate) >= quantile * count - tolerance
