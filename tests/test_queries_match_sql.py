"""Every exact query matches the column names, types and rows of its reference SQL."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from feiralake.gold.queries import gold_product_summary
from feiralake.gold.summaries import PRODUCT_SUMMARY, SUMMARIES
from tests.comparing import assert_matches_sql, executed_plan
from tests.expected import EXPECTED_SQL

UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


def assert_scalable(df: DataFrame) -> None:
    plan = executed_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check_query(spark: SparkSession, query: Callable, data_dir: str) -> None:
    result = query(spark, data_dir)
    assert_matches_sql(result, EXPECTED_SQL[query], data_dir)
    assert_scalable(result)


@pytest.fixture(scope="module", autouse=True)
def checked_writes(spark: SparkSession) -> Iterator[None]:
    """Check plans on write and checkpoint too, as a materialized result's plan is only a scan."""

    def with_plan_check(materialize: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            assert_scalable(df)
            return materialize(df)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        patch.setattr(df_class, "checkpoint", with_plan_check(df_class.checkpoint))
        yield


def test_cross_join_upstream_of_materialized_result_is_detected(
    spark, awkward, monkeypatch
):
    monkeypatch.setitem(
        SUMMARIES, PRODUCT_SUMMARY, lambda sales: sales.crossJoin(spark.range(2))
    )
    with pytest.raises(AssertionError, match="NestedLoop|Cartesian"):
        gold_product_summary(spark, awkward)


@pytest.fixture(scope="module")
def checks(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple, Future]]:
    """Run the selected checks concurrently, since a small query leaves most cores idle."""
    module_items = [
        item for item in request.session.items if item.parent is request.node
    ]
    cases = [
        item.callspec.params for item in module_items if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["query"], case["data"]): pool.submit(
                check_query, spark, case["query"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["marketplace", "awkward"])
@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(checks, query, data):
    checks[query, data].result()
