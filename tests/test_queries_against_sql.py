"""Test that every query with reference SQL matches DuckDB's result on the same files."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from barwright.queries.catalog import QUERIES
from barwright.queries.statements import has_statement, statement
from tests.comparison import assert_tables_equal, connect
from tests.conftest import LARGE_SCALE_CONF

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]


class QueryCase(NamedTuple):
    name: str
    market: str
    as_if_huge: bool = False

    def __str__(self) -> str:
        return f"{self.market}-{self.name}"


def parametrize_cases(names, *markets, as_if_huge=False):
    cases = [
        QueryCase(name, market, as_if_huge) for market in markets for name in names
    ]
    return pytest.mark.parametrize("case", cases, ids=str)


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run all selected cases concurrently, since a single small query leaves most cores idle."""
    large_scale_spark = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_spark.conf.set(key, value)

    def run_query(case: QueryCase, data_dir: str):
        return QUERIES[case.name](
            large_scale_spark if case.as_if_huge else spark, data_dir
        ).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_query, case, request.getfixturevalue(case.market))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, case):
    return runs[case].result()


@pytest.fixture
def expected(request, case):
    return (
        connect(request.getfixturevalue(case.market))
        .sql(statement(case.name))
        .to_arrow_table()
    )


@parametrize_cases(QUERIES_WITH_SQL, "sample_market", "odd_market")
def test_query_matches_reference_sql(result, expected):
    assert_tables_equal(result, expected)
    assert expected.num_rows > 0


@parametrize_cases(QUERIES_WITH_SQL, "odd_market", as_if_huge=True)
def test_splitting_hot_keys_preserves_results(result, expected):
    assert_tables_equal(result, expected)


@parametrize_cases(QUERIES_WITHOUT_SQL, "odd_market", as_if_huge=True)
def test_splitting_hot_keys_preserves_estimates_and_model_outputs(
    result, spark, case, odd_market
):
    assert_tables_equal(result, QUERIES[case.name](spark, odd_market).toArrow())


@parametrize_cases(QUERIES_WITH_SQL, "empty_market")
def test_query_matches_reference_sql_on_empty_tables(result, expected):
    assert_tables_equal(result, expected)


@parametrize_cases(QUERIES_WITHOUT_SQL, "empty_market")
def test_query_without_reference_sql_handles_empty_tables(result, case):
    rows = [tuple(row.values()) for row in result.to_pylist()]
    assert rows == ([("all", 0, 0, 0)] if case.name == "approx_feed_profile" else [])
