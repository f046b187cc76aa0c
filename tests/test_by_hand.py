"""Small test cases with expected results computed by hand, independently of the reference SQL."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest

from barwright.analytics.economy import build_indicator_dashboard
from barwright.analytics.lots import compute_lot_gains
from barwright.analytics.momentum import compute_momentum_quintiles
from barwright.analytics.portfolio_risk import (
    compute_realized_risk,
    compute_shortfall_contributions,
)
from barwright.analytics.risk import drawdown_episodes
from barwright.analytics.trade_checks import find_off_market_trades
from barwright.operators.coverage import build_extraction_requests, plan_start_dates
from barwright.operators.downloads import find_unfulfilled_ranges
from barwright.operators.revisions import get_bars_as_of
from tests.rows import (
    RUN_WINDOW,
    make_bar,
    make_date,
    make_feed_df,
    make_price_history,
    make_prices_df,
    make_table_df,
    values,
)


def make_trades_df(spark, *trades: tuple):
    """Build one portfolio's trades from (ticker, day, quantity, price) tuples, with IDs from 1."""
    rows = (
        dict(
            trade_id=trade_id,
            portfolio_id=1,
            ticker=ticker,
            trade_date=make_date(day),
            quantity=quantity,
            price=price,
        )
        for trade_id, (ticker, day, quantity, price) in enumerate(trades, start=1)
    )
    return make_table_df(spark, "portfolio_trades", rows)


def test_extraction_requests_batch_each_group_in_list_order(spark):
    plan = plan_start_dates(
        list("EDCBA"),
        make_feed_df(spark),
        make_prices_df(spark, make_bar("D", 3)),
        RUN_WINDOW,
    )
    start = RUN_WINDOW.history_start
    expected = [(start, 1, 3, "E,C,B"), (start, 2, 1, "A"), (make_date(3), 1, 1, "D")]
    assert values(build_extraction_requests(plan, size=3)) == expected


def test_unfulfilled_ranges_are_failed_minus_fulfilled_ranges(spark):
    ranges = [(0, 10, ["A", "B"]), (8, 20, ["A"]), (4, 6, ["A"])]
    requests = (
        {
            "download_id": n,
            "start_date": make_date(start),
            "end_date": make_date(end),
            "tickers": tickers,
        }
        for n, (start, end, tickers) in enumerate(ranges)
    )
    feed = make_feed_df(
        spark,
        make_bar("A", 9, low=-1.0, download_id=1),
        make_bar("A", 4, download_id=2),
    )
    assert values(
        find_unfulfilled_ranges(make_table_df(spark, "downloads", requests), feed)
    ) == [
        ("A", make_date(0), make_date(4)),
        ("A", make_date(6), make_date(20)),
        ("B", make_date(0), make_date(10)),
    ]


def test_drawdown_episodes_exclude_shallow_and_include_unrecovered_drawdowns(spark):
    prices = make_prices_df(
        spark, *make_price_history("A", [100, 80, 50, 120, 115, 160, 120, 140])
    )
    assert values(drawdown_episodes(prices)) == [
        ("A", make_date(0), make_date(2), make_date(3), -0.5, 2),
        ("A", make_date(5), make_date(6), None, -0.25, 2),
    ]


def test_realized_risk_does_not_count_sale_as_loss(spark):
    prices = make_prices_df(
        spark, *make_price_history("A", [10] * 10 + [8] * 10 + [9.6])
    )
    (row,) = values(
        compute_realized_risk(
            make_trades_df(spark, ("A", 0, 100, 10), ("A", 5, -90, 10)), prices
        )
    )
    # Twenty returns, of which one is -0.2, one is 0.2 and the rest are 0.
    volatility = math.sqrt(0.08 / 19 * 252)
    downside = math.sqrt(0.04 / 20 * 252)
    assert row == pytest.approx((1, 20, volatility, downside, -0.2, -0.2))


def test_hedge_has_negative_shortfall_contribution(spark):
    prices = make_prices_df(
        spark,
        *make_price_history("A", [10] + [8] * 20),
        *make_price_history("B", [10] + [11] * 20)
    )
    contributions = compute_shortfall_contributions(
        make_trades_df(spark, ("A", 0, 10, 10), ("B", 0, 5, 10)), prices
    )
    # On the only tail day, A (now worth 80) lost 20% and B (now worth 55) gained 10%.
    assert values(contributions) == [
        (1, "A", 80, pytest.approx(16)),
        (1, "B", 55, pytest.approx(-5.5)),
    ]


def test_off_market_check_uses_adjusted_price_range(spark):
    prices = make_prices_df(spark, make_bar("A", 0, 16.0, adj_close=8.0))
    trades = make_trades_df(
        spark,
        *(("A", 0, 1, price) for price in (3, 6, 10.04, 15, None)),
        ("A", 1, 1, 99)
    )
    actual = values(
        find_off_market_trades(trades, prices),
        "trade_id",
        "day_low",
        "day_high",
        "deviation",
    )
    assert actual == [(1, 6, 10, -0.5), (4, 6, 10, 0.5)]


def test_lots_close_fifo_and_overselling_opens_short_lot(spark):
    quantities_and_prices = [(10, 1), (5, 2), (-12, 4), (0, 9), (-7, 5), (1, None)]
    trades = make_trades_df(
        spark, *(("A", n, *trade) for n, trade in enumerate(quantities_and_prices))
    )
    lots = compute_lot_gains(
        trades.union(trades), make_prices_df(spark, make_bar("A", 9, 3.0))
    )
    assert [row[2:] for row in values(lots)] == [
        (1, 1, 3, 10, 2, 30),
        (2, 1, 3, 2, 1, 4),
        (2, 2, 5, 3, 3, 9),
        (5, 1, 6, -1, 1, None),
        (5, 2, None, -3, None, 6),
    ]


def test_lots_of_large_holding_are_matched_across_tasks(spark, as_if_huge):
    trades = make_trades_df(spark, *[("A", 0, 50, 1)] * 2, *[("A", 1, -1, 2)] * 70)
    lots = values(
        compute_lot_gains(trades, make_prices_df(spark)),
        "open_trade_id",
        "lot_no",
        "close_trade_id",
    )
    assert lots == [
        *((1 + n // 50, 1 + n % 50, 3 + n) for n in range(70)),
        (2, 21, None),
    ]


def test_momentum_skips_last_month_and_treats_delisting_as_zero_return(spark):
    months = [date(2021 + n // 12, n % 12 + 1, 1) for n in range(15)]
    price_paths = {"A": [1] * 11 + [3, 1, 2, 3], "B": [1] * 11 + [2, 4, 3]}
    bars = (
        make_bar(t, month, float(price))
        for t, path in price_paths.items()
        for month, price in zip(months, path)
    )
    assert values(compute_momentum_quintiles(make_prices_df(spark, *bars))) == [
        (months[13], 1, 1, 1.0, 1.0, 1.0),
        (months[13], 3, 1, -0.25, -0.25, 1.0),
        (months[14], 1, 1, 0.0, 1.0, 1.0),
        (months[14], 3, 1, 0.5, 0.125, 1.0),
    ]


def test_dashboard_ranks_tied_regions_and_does_not_fill_missing_values(spark):
    year_ago = date(2020, 3, 1)
    current = date(2021, 3, 1)
    readings = [
        ("X", year_ago, "1"),
        ("X", current, "4"),
        ("X_R1", current, "5"),
        ("X_R2", current, " 5.0"),
    ]
    readings += [
        ("X_R3", current, "2"),
        ("X_R4", current, "n/a"),
        ("X_R", current, "9"),
    ]
    releases = (
        dict(
            obs_id=n,
            series_code=code,
            obs_date=obs_date,
            released_on=obs_date,
            reading=reading,
        )
        for n, (code, obs_date, reading) in enumerate(readings)
    )
    assert values(
        build_indicator_dashboard(make_table_df(spark, "econ_observations", releases))
    ) == [
        ("X", year_ago, "X", 1, None, None, None, None),
        ("X", current, "X", 4, None, 3, None, None),
        ("X_R", current, "X_R", 9, None, None, None, None),
        ("X_R1", current, "X", 5, None, None, 1, 1),
        ("X_R2", current, "X", 5, None, None, 1, 1),
        ("X_R3", current, "X", 2, None, None, -2, 3),
    ]


def test_bars_as_of_excludes_later_and_incomplete_records(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    bars_by_hour = {
        10: make_bar("A", 0, 1.0),
        11: make_bar("A", 0, 2.0, low=None),
        12: make_bar("A", 0, -3.0),
    }
    feed = make_feed_df(
        spark,
        *(
            row | {"fetched_at": datetime(2022, 1, 1, hour)}
            for hour, row in bars_by_hour.items()
        )
    )
    timestamps = (
        datetime(2022, 1, 1, hour + 2, tzinfo=timezone(timedelta(hours=2)))
        for hour in (9, 11, 12)
    )
    assert [values(get_bars_as_of(feed, as_of), "close") for as_of in timestamps] == [
        [],
        [(1,)],
        [(-3,)],
    ]
