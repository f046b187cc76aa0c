"""Queries that fit a model to the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.learning.anomalies import score_bars
from barwright.learning.factors import extract_return_factors
from barwright.learning.profiles import cluster_risk_profiles
from barwright.learning.regimes import detect_market_regimes
from barwright.learning.volatility import backtest_volatility
from barwright.queries.folder import DataFolder

TEST_FROM = date(2022, 6, 1)


def market_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three statistical factors that explain the most variance in daily returns."""
    return extract_return_factors(DataFolder(spark, data_dir).prices)


def cluster_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into five risk and return profiles."""
    return cluster_risk_profiles(DataFolder(spark, data_dir).prices)


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts of monthly volatility."""
    data = DataFolder(spark, data_dir)
    return backtest_volatility(
        data.prices, TEST_FROM, data.output("volatility_model")
    ).forecasts


def learn_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day's market regime as calm or stressed."""
    data = DataFolder(spark, data_dir)
    return detect_market_regimes(data.prices, data.read("econ_observations"))


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored bar's anomaly score relative to its security's history and peers."""
    data = DataFolder(spark, data_dir)
    return score_bars(data.prices, data.securities, data.read("corporate_actions"))
