"""Queries for security-level returns, risk, valuation and correlations."""

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import (
    benchmarks,
    correlations,
    economy,
    fundamentals,
    returns,
    risk,
)
from barwright.analytics.momentum import compute_momentum_quintiles
from barwright.queries.folder import DataFolder

# Funds used as proxies for each market factor.
FACTOR_TICKERS = {"home": "ZUVA", "foreign": "ZUVI", "bond": "ZUVB"}


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's daily simple and log returns."""
    return returns.daily_returns(DataFolder(spark, data_dir).prices)


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's total return since its first bar and year to date."""
    return returns.cumulative_returns(DataFolder(spark, data_dir).prices)


def annualized_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's total return, annualized return and annualized volatility."""
    return returns.annualized_performance(DataFolder(spark, data_dir).prices)


def trailing_return_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank securities within their asset class by trailing 1-, 3- and 12-month return."""
    data = DataFolder(spark, data_dir)
    return returns.rank_trailing_returns(data.prices, data.securities)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per asset class and year."""
    data = DataFolder(spark, data_dir)
    return returns.estimate_return_quantiles(data.prices, data.securities)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling one-month, one-quarter and exponentially weighted volatility per security."""
    return risk.rolling_volatility(DataFolder(spark, data_dir).prices)


def maximum_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's maximum drawdown, including its dates and recovery."""
    return risk.maximum_drawdown(DataFolder(spark, data_dir).prices)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's drawdowns of 10% or more and their durations."""
    return risk.drawdown_episodes(DataFolder(spark, data_dir).prices)


def risk_adjusted_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Sharpe and Sortino ratios against the point-in-time policy rate."""
    data = DataFolder(spark, data_dir)
    return risk.compute_risk_adjusted_performance(
        data.prices, data.read("econ_observations")
    )


def benchmark_relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess return, beta, alpha and tracking error against each security's benchmark."""
    data = DataFolder(spark, data_dir)
    return benchmarks.compute_relative_performance(data.prices, data.securities)


def rolling_benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each security with its benchmark over a rolling quarter."""
    data = DataFolder(spark, data_dir)
    return benchmarks.compute_rolling_comparison(data.prices, data.securities)


def factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's exposure to domestic equities, foreign equities and bonds."""
    return benchmarks.factor_exposures(
        DataFolder(spark, data_dir).prices, FACTOR_TICKERS
    )


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return covariance and correlation matrices for each peer group."""
    data = DataFolder(spark, data_dir)
    return correlations.peer_covariances(data.prices, data.securities)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster peers into connected components linked by highly correlated returns."""
    data = DataFolder(spark, data_dir)
    return correlations.correlation_clusters(data.prices, data.securities)


def approx_lookalike_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all securities for pairs with highly correlated returns in the latest quarter."""
    return correlations.find_correlated_pairs(DataFolder(spark, data_dir).prices)


def valuation_ratios_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end market cap and valuation ratios from point-in-time fundamentals."""
    data = DataFolder(spark, data_dir)
    return fundamentals.compute_valuation_ratios(
        data.prices, data.read("company_facts")
    )


def indicator_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each security's monthly returns with changes in rates, prices and unemployment."""
    data = DataFolder(spark, data_dir)
    return economy.compute_indicator_correlations(
        data.prices, data.read("econ_observations")
    )


def inflation_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's nominal and real monthly returns."""
    data = DataFolder(spark, data_dir)
    return economy.compute_real_returns(data.prices, data.read("econ_observations"))


def returns_by_economic_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize asset class returns by regime: rising or falling rates, high or low inflation."""
    data = DataFolder(spark, data_dir)
    return economy.summarize_returns_by_regime(
        data.prices, data.read("econ_observations"), data.securities
    )


def backtest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns and turnover for quintiles of securities ranked by past return."""
    return compute_momentum_quintiles(DataFolder(spark, data_dir).prices)
