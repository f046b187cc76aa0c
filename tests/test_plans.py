"""Test the query plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from barwright.analytics.holdings import PositionBook
from barwright.queries.catalog import QUERIES
from tests.rows import (
    make_date,
    make_price_history,
    make_prices_df,
    make_table_df,
    values,
)

# Maximum number of shuffles allowed per query when no input is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "rule_violation_rows": 0,
    "plan_start_dates": 1,
    "daily_returns": 1,
    "cumulative_returns": 1,
    "annualized_performance": 1,
    "rolling_volatility": 1,
    "maximum_drawdown": 1,
    "drawdown_episodes": 1,
    "stale_price_runs": 1,
    "download_profile": 2,
    "unstored_bars": 2,
    "approx_return_quantiles": 3,
}


def explain_query(spark, name: str, data_dir: str, capsys) -> str:
    QUERIES[name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_query_stays_within_shuffle_budget(
    spark, sample_market, set_conf, capsys, name, budget
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = explain_query(spark, name, sample_market, capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= budget
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_similarity_search_does_not_shuffle_bucket_arrays(spark, sample_market, capsys):
    plan = explain_query(spark, "approx_lookalike_securities", sample_market, capsys)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert shuffle_inputs and not any(
        "buckets#" in columns for columns in shuffle_inputs
    )


def test_position_history_only_includes_prices_in_holding_period(spark):
    trades = [
        dict(
            trade_id=n,
            portfolio_id=1,
            ticker="A",
            trade_date=make_date(n),
            quantity=quantity,
        )
        for n, quantity in ((10, 5), (12, -5))
    ]
    prices = make_prices_df(spark, *make_price_history("A", range(1, 100), first_day=1))
    book = PositionBook.of(make_table_df(spark, "portfolio_trades", trades), prices)
    assert values(book.histories, "prices.values") == [([10, 11, 12],)]


def test_date_filter_is_pushed_down_to_feed_scan(spark, sample_market, capsys):
    plan = explain_query(spark, "extract_price_window", sample_market, capsys)
    assert "GreaterThanOrEqual(date,2020-01-01), LessThan(date,2023-01-03)" in plan


@pytest.mark.parametrize("name", ["plan_start_dates", "unstored_bars", "stored_gaps"])
def test_store_scan_is_pruned_to_key_columns(spark, sample_market, capsys, name):
    plan = explain_query(spark, name, sample_market, capsys)
    schemas = re.findall(
        r"raw_market_prices\.parquet\].*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert schemas == ["struct<date:date,ticker:string>"]
