"""Return metrics by security, sector and asset class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    expr,
    first,
    grouping,
    lag,
    last,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
    year,
)

from barwright.analytics.prices import (
    UNKNOWN,
    compute_bar_returns,
    ticker_window,
    cumulative_window,
    filter_valid_bars,
    with_security_attributes,
)
from barwright.functions.numbers import annualize, relative_change
from barwright.operators.ordering import OrderedGroups

DAYS_PER_YEAR = 365.25
TRAILING_MONTHS = (1, 3, 12)
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute each valid bar's simple and log return since `prev_date` (null for the first bar)."""
    growth = col("adj_close") / lag("adj_close").over(ticker_window())
    return filter_valid_bars(prices).select(
        "ticker",
        "date",
        lag("date").over(ticker_window()).alias("prev_date"),
        (growth - 1).alias("daily_return"),
        log(growth).alias("log_return"),
    )


def cumulative_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's cumulative and year-to-date returns at every valid bar."""
    window = ticker_window()
    is_new_year = year(lag("date").over(window)) < year("date")
    first_price = first("adj_close").over(cumulative_window(window))
    ytd_base_price = coalesce(
        last("year_end_price", True).over(cumulative_window(window)), first_price
    )
    return (
        filter_valid_bars(prices)
        .withColumn("year_end_price", when(is_new_year, lag("adj_close").over(window)))
        .select(
            "ticker",
            "date",
            relative_change("adj_close", first_price).alias("cumulative_return"),
            relative_change("adj_close", ytd_base_price).alias("ytd_return"),
        )
    )


def annualized_performance(prices: DataFrame) -> DataFrame:
    """Compute total return and annualized return and volatility over each ticker's full history."""
    daily_return = relative_change("adj_close", lag("adj_close").over(ticker_window()))
    growth = max_by("adj_close", "date") / min_by("adj_close", "date")
    periods_per_year = try_divide(
        lit(DAYS_PER_YEAR), datediff(F.max("date"), F.min("date"))
    )
    return (
        filter_valid_bars(prices)
        .withColumn("daily_return", daily_return)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("daily_return").alias("n_returns"),
            (growth - 1).alias("total_return"),
            (F.pow(growth, periods_per_year) - 1).alias("annualized_return"),
            annualize(stddev_samp("daily_return")).alias("volatility"),
        )
    )


def rank_trailing_returns(
    prices: DataFrame, securities: DataFrame, horizons: Sequence[int] = TRAILING_MONTHS
) -> DataFrame:
    """Rank securities by trailing return within their asset class, for each horizon in months.

    Only securities priced on the latest date are ranked. A single aggregation finds the base price
    for every horizon, which avoids shuffling individual bars.
    """
    bars = filter_valid_bars(prices)
    base_date_candidates = {
        f"day_{months}": when(col("date") <= add_months("as_of", -months), col("date"))
        for months in horizons
    }
    horizon_structs_sql = ", ".join(
        f"struct({m} AS months, date_{m} AS base_date, price / price_{m} - 1 AS trailing_return)"
        for m in horizons
    )
    returns = (
        bars.withColumn("as_of", bars.agg(F.max("date")).scalar())
        .withColumns(base_date_candidates)
        .groupBy("ticker")
        .agg(
            expr("max(adj_close) FILTER (WHERE date = as_of) AS price"),
            *(expr(f"max(day_{m}) AS date_{m}") for m in horizons),
            *(expr(f"max_by(adj_close, day_{m}) AS price_{m}") for m in horizons),
        )
        .join(
            securities.select("ticker", "asset_class").fillna(UNKNOWN, "asset_class"),
            "ticker",
        )
        .selectExpr("ticker", "asset_class", f"inline(array({horizon_structs_sql}))")
        .filter("trailing_return IS NOT NULL")
    )
    rank_groups = OrderedGroups(keys=("asset_class", "months"), order=("loss",))
    losses = returns.withColumn("loss", -col("trailing_return"))
    return rank_groups.rank_with_ties(losses, unique="ticker").selectExpr(
        "ticker",
        "months",
        "asset_class",
        "base_date",
        "trailing_return",
        "position AS class_rank",
    )


def roll_up_returns(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Roll up daily returns by year at the `sector`, asset `class` and `market` levels.

    Pre-aggregating to one row per ticker and year avoids a distinct count of tickers.
    """
    per_ticker = (
        compute_bar_returns(prices)
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count("*").alias("n_returns"),
            expr("count_if(daily_return > 0) AS advances"),
            expr("count_if(daily_return < 0) AS declines"),
            F.sum("daily_return").alias("total"),
        )
    )
    group_cols = ["year", "asset_class", "sector"]
    level = (
        when(grouping("asset_class") == 1, "market")
        .when(grouping("sector") == 1, "class")
        .otherwise("sector")
    )
    count_cols = ("n_returns", "advances", "declines")
    return (
        with_security_attributes(per_ticker, securities, "asset_class", "sector")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            count("*").alias("tickers"),
            *(F.sum(name).alias(name) for name in count_cols),
            (F.sum("total") / F.sum("n_returns")).alias("mean_return"),
        )
        .fillna("all", subset=["asset_class", "sector"])
        .select("level", *group_cols, "tickers", *count_cols, "mean_return")
    )


def estimate_return_quantiles(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute approximate median and tail quantiles of daily returns per asset class and year."""
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        with_security_attributes(compute_bar_returns(prices), securities, "asset_class")
        .groupBy("asset_class", year("date").alias("year"))
        .agg(count("*").alias("n_returns"), estimates.alias("estimates"))
        .select("asset_class", "year", "n_returns", *quantile_cols)
    )
