"""Test sales summaries built from precomputed order counts."""

import pytest

from feiralake.gold.sales import sales_from_bronze, with_order_counts
from feiralake.gold.summaries import SUMMARIES
from feiralake.session import scratch_table
from feiralake.sources.snapshot import read_bronze
from tests.comparing import assert_rows_equal, executed_plan


@pytest.fixture(scope="module")
def sales(spark, awkward):
    return scratch_table(sales_from_bronze(read_bronze(spark, awkward)))


@pytest.mark.parametrize("name", SUMMARIES)
def test_precomputed_counts_give_same_summary_without_reading_order_id(sales, name):
    summary = SUMMARIES[name](scratch_table(with_order_counts(sales)))
    expected = SUMMARIES[name](sales)
    assert "order_id" not in executed_plan(summary)
    assert summary.dtypes == expected.dtypes
    assert_rows_equal(summary, expected.collect())
