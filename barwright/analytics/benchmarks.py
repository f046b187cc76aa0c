"""Security performance relative to benchmarks and market factors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    stddev_samp,
    try_divide,
    when,
)

from barwright.analytics.prices import (
    MIN_RETURNS,
    TRADING_DAYS_PER_QUARTER,
    compute_bar_returns,
    ticker_window,
    filter_valid_bars,
)
from barwright.functions.numbers import (
    TRADING_DAYS_PER_YEAR,
    annualize,
    relative_change,
    varies,
)
from barwright.operators.regression import fit_per_group
from barwright.operators.rolling import with_rolling_moments
from barwright.operators.skew import lookup_join
from barwright.runtime.sizing import repartition_across_cores

MIN_PAIRED_RETURNS = 20


def join_benchmark_returns(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Join each security's bars to its benchmark's bars by date and compute both returns.

    Returns are measured from the previous common date. Most securities share a few benchmarks, so
    the join key is benchmark and date to limit skew. Benchmark bars are broadcast if small enough.
    """
    benchmark_mapping = securities.filter("benchmark_ticker != ticker").select(
        "ticker", "benchmark_ticker"
    )
    bars = filter_valid_bars(prices)
    benchmark_bars = lookup_join(
        bars.toDF("benchmark_ticker", "date", "benchmark_close"),
        benchmark_mapping.select("benchmark_ticker").distinct(),
        ["benchmark_ticker"],
        "left_semi",
    )
    security_bars = lookup_join(bars, benchmark_mapping, ["ticker"])
    paired_bars = lookup_join(
        security_bars, benchmark_bars, ["benchmark_ticker", "date"]
    )
    return repartition_across_cores(paired_bars, "ticker").withColumns(
        {
            "own_return": _trailing_return("adj_close"),
            "market_return": _trailing_return("benchmark_close"),
        }
    )


def compute_relative_performance(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute excess return, beta, annualized alpha and tracking error over all common dates."""

    def growth_factor(price_col: str) -> Column:
        return max_by(price_col, "date") / min_by(price_col, "date")

    has_market_variance = varies("market_return")
    daily_alpha = regr_intercept("own_return", "market_return")
    active_return = col("own_return") - col("market_return")
    return (
        join_benchmark_returns(prices, securities)
        .groupBy("ticker", "benchmark_ticker")
        .agg(
            count("own_return").alias("n_returns"),
            (growth_factor("adj_close") - growth_factor("benchmark_close")).alias(
                "excess_return"
            ),
            when(has_market_variance, regr_slope("own_return", "market_return")).alias(
                "beta"
            ),
            when(has_market_variance, daily_alpha * TRADING_DAYS_PER_YEAR).alias(
                "alpha"
            ),
            annualize(stddev_samp(active_return)).alias("tracking_error"),
        )
        .filter(col("n_returns") >= MIN_PAIRED_RETURNS)
    )


def compute_rolling_comparison(
    prices: DataFrame,
    securities: DataFrame,
    window_days: int = TRADING_DAYS_PER_QUARTER,
) -> DataFrame:
    """Compute rolling security return, benchmark return and beta over `window_days` common dates."""
    paired_returns = join_benchmark_returns(prices, securities)
    return (
        with_rolling_moments(
            paired_returns,
            "moments",
            "market_return",
            "own_return",
            ticker_window(),
            window_days,
        )
        .select(
            "ticker",
            "date",
            _trailing_return("adj_close", window_days).alias("security_return"),
            _trailing_return("benchmark_close", window_days).alias("benchmark_return"),
            try_divide("moments_xy", "moments_xx").alias("beta"),
        )
        .filter("security_return IS NOT NULL")
    )


def factor_exposures(prices: DataFrame, factors: Mapping[str, str]) -> DataFrame:
    """Regress each non-factor ticker's returns on the factor returns.

    `factors` maps factor names to tickers. Returns the daily `alpha`, a `beta_<name>` per factor
    and `r_squared` where the regression has a unique solution.
    """
    is_factor = col("ticker").isin(*factors.values())
    ticker_by_beta_col = {f"beta_{name}": ticker for name, ticker in factors.items()}
    pivot_exprs = (
        F.max(when(col("ticker") == ticker, col("daily_return"))).alias(name)
        for name, ticker in ticker_by_beta_col.items()
    )
    factor_returns = (
        compute_bar_returns(prices.filter(is_factor))
        .groupBy("date")
        .agg(*pivot_exprs)
        .dropna()
    )
    # Safe to broadcast: there is at most one row per market day.
    joined_returns = compute_bar_returns(prices.filter(~is_factor)).join(
        broadcast(factor_returns), "date"
    )
    return (
        fit_per_group(
            joined_returns, "ticker", "daily_return", list(ticker_by_beta_col)
        )
        .filter(col("rows") >= MIN_RETURNS)
        .selectExpr(
            "ticker",
            "rows AS n_days",
            "intercept AS alpha",
            *ticker_by_beta_col,
            "r_squared",
        )
    )


def _trailing_return(price_col: str, periods: int = 1) -> Column:
    return relative_change(price_col, lag(price_col, periods).over(ticker_window()))
