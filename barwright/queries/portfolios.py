"""Queries for portfolio valuation, performance, allocation and risk."""

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import (
    lots,
    portfolio_risk,
    portfolios,
    risk_parity,
    trade_checks,
)
from barwright.queries.folder import DataFolder


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's holdings and market value for every trading day."""
    data = DataFolder(spark, data_dir)
    return portfolios.compute_daily_values(data.trades, data.prices)


def portfolio_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's monthly and since-inception time-weighted returns."""
    data = DataFolder(spark, data_dir)
    return portfolios.compute_monthly_performance(data.trades, data.prices)


def portfolio_return_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each portfolio's yearly return to its holdings."""
    data = DataFolder(spark, data_dir)
    return portfolios.compute_return_contributions(data.trades, data.prices)


def portfolio_benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's time-weighted return with its benchmark's over the same days."""
    data = DataFolder(spark, data_dir)
    return portfolios.compare_to_benchmark(
        data.trades, data.prices, data.read("portfolios")
    )


def portfolio_asset_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's current asset allocation with its target allocation."""
    data = DataFolder(spark, data_dir)
    targets = data.read("portfolios")
    return portfolios.compute_asset_allocation(
        data.trades, data.prices, data.securities, targets
    )


def portfolio_money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's internal rate of return."""
    data = DataFolder(spark, data_dir)
    return portfolios.compute_money_weighted_returns(data.trades, data.prices)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk and expected shortfall."""
    data = DataFolder(spark, data_dir)
    return portfolio_risk.compute_value_at_risk(data.trades, data.prices)


def portfolio_shortfall_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each portfolio's expected shortfall to its holdings."""
    data = DataFolder(spark, data_dir)
    return portfolio_risk.compute_shortfall_contributions(data.trades, data.prices)


def portfolio_realized_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's volatility, downside deviation, worst day and maximum drawdown."""
    data = DataFolder(spark, data_dir)
    return portfolio_risk.compute_realized_risk(data.trades, data.prices)


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that equalize the risk contributions of each portfolio's holdings."""
    data = DataFolder(spark, data_dir)
    return risk_parity.compute_risk_parity_weights(data.trades, data.prices)


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades booked at a price outside the security's trading range for that day."""
    data = DataFolder(spark, data_dir)
    return trade_checks.find_off_market_trades(data.trades, data.prices)


def portfolio_lot_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to purchases using FIFO and compute each lot's realized or unrealized gain."""
    data = DataFolder(spark, data_dir)
    return lots.compute_lot_gains(data.trades, data.prices)
