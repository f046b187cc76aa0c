"""Check approximations, searches and solvers against brute-force results on the same files."""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest

from barwright.analytics import correlations, risk
from barwright.analytics.benchmarks import factor_exposures
from barwright.analytics.returns import QUANTILES
from barwright.analytics.risk_parity import compute_risk_parity_weights
from barwright.learning.factors import extract_return_factors
from barwright.operators.downloads import estimate_feed_size
from barwright.queries.catalog import QUERIES
from barwright.queries.folder import DataFolder
from barwright.queries.statements import statement
from tests.comparison import assert_tables_equal, connect
from tests.rows import make_price_history, make_prices_df, values


@cache
def returns_of(market: str) -> pd.DataFrame:
    """Load daily returns with one row per date and one column per ticker."""
    returns = connect(market).sql(statement("shared/bar_returns")).df()
    return returns.pivot(index="date", columns="ticker", values="r")


def filter_eligible_returns(returns: pd.DataFrame) -> pd.DataFrame:
    return returns.loc[:, (returns.count() >= 60) & (returns.min() < returns.max())]


def make_prices_from_returns(spark, returns: dict[str, np.ndarray]):
    histories = (
        make_price_history(ticker, np.cumprod([1, *(1 + r)]))
        for ticker, r in returns.items()
    )
    return make_prices_df(spark, *(bar for history in histories for bar in history))


def test_feed_size_estimates_are_within_tolerance(spark, market):
    exact_counts = connect(market).sql(
        "SELECT coalesce(month, 'all'), count(*),"
        " count(DISTINCT ticker), count(DISTINCT (date, ticker))"
        " FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM price_feed)"
        " WHERE date IS NOT NULL AND ticker IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1"
    )
    estimates = values(QUERIES["approx_feed_profile"](spark, market))
    for actual, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_distinct_count_estimates(spark):
    feed = spark.range(0, 60_000, 1, 1).selectExpr(
        "DATE '2021-01-04' AS date", "string(id) ticker"
    )
    duplicated_feed = feed.union(feed).repartition(5)
    baseline, with_duplicates = (
        values(estimate_feed_size(df).drop("rows_landed"))
        for df in (feed, duplicated_feed)
    )
    assert baseline == with_duplicates
    assert baseline[0][1:] == pytest.approx((60_000, 60_000), rel=0.05)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, market):
    groups = connect(market).sql(
        "SELECT coalesce(asset_class, 'unknown'), year(date), list(r ORDER BY r)"
        f" FROM ({statement('shared/bar_returns')}) LEFT JOIN securities USING (ticker)"
        " GROUP BY ALL ORDER BY ALL"
    )
    rows = values(QUERIES["approx_return_quantiles"](spark, market))
    for row, (asset_class, year, returns) in zip(rows, groups.fetchall(), strict=True):
        assert row[:3] == (asset_class, year, len(returns))
        for estimate, quantile in zip(row[3:], QUANTILES.values(), strict=True):
            ranks = np.flatnonzero(np.array(returns) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(returns)).min()
                <= 0.002 * len(returns) + 1
            )


def test_factor_exposures_match_least_squares_fit(spark, market):
    returns = returns_of(market)
    factors = ["ZUVA", "ZUVI", "ZUVB"]
    expected = {}
    for ticker in returns.columns.drop(factors):
        observations = returns[[ticker, *factors]].dropna().to_numpy()
        if len(observations) >= 60:
            y = observations[:, 0]
            x = np.column_stack([np.ones(len(observations)), observations[:, 1:]])
            coefficients, (rss,), _, _ = np.linalg.lstsq(x, y)
            expected[ticker] = (
                len(y),
                *coefficients,
                1 - rss / y.var() / len(y) if np.ptp(y) else np.nan,
            )
    rows = QUERIES["factor_exposures"](spark, market).collect()
    assert sorted(row.ticker for row in rows) == sorted(expected)
    for row in rows:
        np.testing.assert_allclose(
            np.array(row[1:], float), expected[row.ticker], 1e-8, 1e-11
        )
        assert (row.r_squared is None) == np.isnan(expected[row.ticker][-1])


def test_collinear_or_constant_factors_produce_no_exposures(spark):
    a, b, y = np.random.default_rng(4).normal(0, 0.01, (3, 80))
    prices = make_prices_from_returns(
        spark, {"A": a, "B": b, "SUM": a + b, "FLAT": a * 0, "Y": y}
    )
    for degenerate_factor in ("SUM", "FLAT"):
        assert factor_exposures(
            prices, {"a": "A", "b": "B", "c": degenerate_factor}
        ).isEmpty()


def test_money_weighted_returns_solve_irr_equation(spark, market):
    portfolios = connect(market).sql(
        "SELECT portfolio_id, count(*), sum(quantity * latest), list(quantity * price), list(age)"
        " FROM (SELECT DISTINCT *, (SELECT max(date) FROM raw_market_prices) - trade_date AS age"
        "       FROM portfolio_trades)"
        " JOIN (SELECT ticker, arg_max(adj_close, date) AS latest"
        f"      FROM ({statement('shared/usable_bars')}) GROUP BY ALL) USING (ticker)"
        " WHERE age >= 0 AND isfinite(price) GROUP BY ALL ORDER BY 1"
    )
    rows = values(QUERIES["portfolio_money_weighted_return"](spark, market))
    for row, portfolio in zip(rows, portfolios.fetchall(), strict=True):
        (*totals, solved, rate), (*expected, cash_flows, age_days) = row, portfolio
        rates = np.array([-0.99, 10, (rate or 0) - 1e-7, (rate or 0) + 1e-7])
        residuals = (
            expected[2]
            - (1 + rates[:, None]) ** (np.array(age_days) / 365) @ cash_flows
        )
        assert totals[:2] == expected[:2] and totals[2] == pytest.approx(
            expected[2], abs=1e-6
        )
        assert solved == (residuals[0] * residuals[1] < 0) == (rate is not None)
        assert not solved or residuals[2] * residuals[3] <= 0


@pytest.mark.parametrize(
    ("name", "holdings_per_task"),
    [("sample_market", None), ("odd_market", None), ("odd_market", 8)],
)
def test_holdings_contribute_equal_risk(spark, request, name, holdings_per_task):
    market = request.getfixturevalue(name)
    data = DataFolder(spark, market)
    returns = filter_eligible_returns(returns_of(market))
    scaled_returns = ((returns - returns.mean()) / np.sqrt(returns.count() - 1)).fillna(
        0
    )
    holdings = connect(market).sql(
        "SELECT portfolio_id, ticker FROM (SELECT DISTINCT * FROM portfolio_trades)"
        " GROUP BY ALL HAVING sum(quantity) > 0 ORDER BY ALL"
    )
    rows = values(
        compute_risk_parity_weights(data.trades, data.prices, holdings_per_task)
    )
    assert [row[:2] for row in rows] == [
        row for row in holdings.fetchall() if row[1] in returns
    ]
    for _, portfolio in pd.DataFrame(rows, columns=["id", "ticker", "weight"]).groupby(
        "id"
    ):
        series = scaled_returns[portfolio.ticker].to_numpy()
        weights = portfolio.weight.to_numpy()
        shrunk_covariance = series.T @ series * (0.9 + 0.1 * np.eye(len(weights)))
        risk_contributions = weights * (shrunk_covariance @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        assert risk_contributions / risk_contributions.mean() == pytest.approx(
            1, rel=1e-7
        )


def test_factors_match_leading_singular_vectors(spark, market):
    returns = filter_eligible_returns(returns_of(market)).dropna(how="all")
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy().T
    _, singular_values, vectors = np.linalg.svd(z_scores, full_matrices=False)
    rows = values(extract_return_factors(DataFolder(spark, market).prices))
    assert len(rows) == 3 * len(returns)
    for i, vector in enumerate(vectors[:3]):
        _, dates, scores, variance_ratios = zip(
            *(row for row in rows if row[0] == i + 1), strict=True
        )
        assert list(dates) == list(returns.index.date)
        assert scores == pytest.approx(
            vector * np.sign(vector[np.abs(vector).argmax()]), abs=1e-8
        )
        assert variance_ratios[0] == pytest.approx(
            singular_values[i] ** 2 / (z_scores**2).sum()
        )


def test_factors_match_exact_svd_for_long_history(spark):
    returns = np.random.default_rng(10).normal(0, 0.01, (5, 2100))
    z_scores = (returns - returns.mean(axis=1, keepdims=True)) / returns.std(
        axis=1, keepdims=True
    )
    rows = values(
        extract_return_factors(
            make_prices_from_returns(spark, dict(zip("ABCDE", returns, strict=True)))
        )
    )
    scores = np.array([row[2] for row in rows]).reshape(3, -1)
    np.testing.assert_allclose(
        abs(scores), abs(np.linalg.svd(z_scores, full_matrices=False).Vh[:3]), atol=1e-9
    )


def test_factor_count_does_not_exceed_matrix_rank(spark):
    returns = np.random.default_rng(5).normal(0, 0.01, 70)
    scores = extract_return_factors(
        make_prices_from_returns(spark, {"A": returns, "B": -2 * returns})
    )
    assert values(scores.select("factor", "explained_share").distinct()) == [
        (1, pytest.approx(1))
    ]


def assert_finds_correlated_pairs(actual_pairs, returns: pd.DataFrame):
    pairwise_corr = returns.loc[:, returns.min() < returns.max()].corr().stack()
    expected = {
        (a, b): value
        for (a, b), value in pairwise_corr[pairwise_corr >= 0.95].items()
        if a < b
    }
    rows = values(actual_pairs)
    assert len(expected) - len({row[:2] for row in rows}) <= math.ceil(
        len(expected) / 10
    )
    assert len(rows) == len({row[:2] for row in rows}) > 0
    assert [row[2] for row in rows] == pytest.approx(
        [expected[row[:2]] for row in rows], rel=1e-9
    )


def test_approx_search_finds_correlated_pairs(spark, market):
    recent_dates_sql = (
        "SELECT DISTINCT date FROM raw_market_prices ORDER BY date DESC LIMIT 64"
    )
    bars = (
        connect(market)
        .sql(statement("shared/usable_bars"))
        .filter(f"date IN ({recent_dates_sql})")
    )
    closes = (
        bars.df()
        .pivot(index="date", columns="ticker", values="adj_close")
        .dropna(axis=1)
    )
    pairs = QUERIES["approx_lookalike_securities"](spark, market)
    assert_finds_correlated_pairs(pairs, closes.pct_change().iloc[1:])


def test_finds_pairs_near_threshold_with_small_buckets_and_blocks(spark):
    rng = np.random.default_rng(6)
    factor_returns = rng.normal(0, 0.01, (60, 63))
    factor_ids = [0] * 60 + list(range(60)) * 2
    returns = {
        f"T{i:03}": factor_returns[factor_id] + rng.normal(0, 0.0022, 63)
        for i, factor_id in enumerate(factor_ids)
    }
    pairs = correlations.find_correlated_pairs(
        make_prices_from_returns(spark, returns), bucket_size=2, block_size=8
    )
    assert_finds_correlated_pairs(pairs, pd.DataFrame(returns))


def test_tiling_peer_groups_does_not_change_results(spark, odd_market):
    data = DataFolder(spark, odd_market)
    sql = connect(odd_market).sql
    for compute, query_name in [
        (correlations.peer_covariances, "peer_correlations"),
        (correlations.correlation_clusters, "correlation_clusters"),
    ]:
        tiled = compute(data.prices, data.securities, block_size=2)
        assert_tables_equal(
            tiled.toArrow(), sql(statement(query_name)).to_arrow_table()
        )


def test_ewma_volatility_matches_pandas_over_sixty_years(spark):
    returns = np.random.default_rng(7).normal(0, 0.01, 15_000)
    returns[2000:4500] = 0
    expected_variance = pd.Series(returns**2).ewm(alpha=0.06, adjust=False).mean() * 252
    rows = values(
        risk.rolling_volatility(make_prices_from_returns(spark, {"A": returns})),
        "date",
        "vol_ewma",
    )
    np.testing.assert_allclose(
        [volatility for _, volatility in rows], np.sqrt(expected_variance), rtol=1e-9
    )
