"""Value, performance and allocation of portfolios. Cash is not tracked."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    datediff,
    expr,
    lit,
    product,
    sequence,
    signum,
    stddev_samp,
    trunc,
    try_divide,
    when,
    year,
)

from barwright.analytics.holdings import (
    PositionBook,
    forward_fill_prices,
    collect_forward_filled,
    get_current_holdings,
    deduplicate_trades,
    last_market_day,
    get_latest_prices,
    value_on,
)
from barwright.analytics.prices import UNKNOWN, cumulative_window
from barwright.functions.numbers import (
    annualize,
    compound_returns,
    is_finite,
    relative_change,
    zero_if_negligible,
)
from barwright.operators.skew import lookup_join, salted_join
from barwright.runtime.sizing import materialize_for_reuse

# Search bounds and precision for the annual internal rate of return (IRR).
MIN_RATE = -0.99
MAX_RATE = 10.0
RATE_PRECISION = 1e-10


def compute_daily_values(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each portfolio's holding counts and value per market day since its first trade."""
    # A null-ticker placeholder guarantees a row per day without exploding closed positions.
    placeholders = trades.groupBy("portfolio_id").agg(
        F.min("trade_date").alias("trade_date")
    )
    book = PositionBook.of(
        trades.unionByName(placeholders, allowMissingColumns=True), prices
    )
    return (
        book.days("position != 0 OR ticker IS NULL")
        .withColumn("price", value_on("prices"))
        .groupBy("portfolio_id", book.calendar.date_of("day").alias("date"))
        .agg(
            expr("count(position) AS holdings"),
            expr("count(position) - count(price) AS unpriced"),
            expr("coalesce(sum(position * price), 0) AS market_value"),
        )
    )


def compute_monthly_performance(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute monthly and since-inception time-weighted returns, unaffected by cash flows."""
    book = PositionBook.of(trades, prices)
    running_window = cumulative_window(
        Window.partitionBy("portfolio_id").orderBy("month")
    )
    return (
        book.daily_returns()
        .groupBy(
            "portfolio_id", trunc(book.calendar.date_of("day"), "month").alias("month")
        )
        .agg(
            count("*").alias("n_days"), product(col("daily_return") + 1).alias("growth")
        )
        .select(
            "portfolio_id",
            "month",
            "n_days",
            zero_if_negligible(col("growth") - 1).alias("monthly_return"),
            zero_if_negligible(product("growth").over(running_window) - 1).alias(
                "since_inception"
            ),
        )
    )


def compute_return_contributions(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each ticker's contribution to the sum of its portfolio's daily returns, per year."""
    book = PositionBook.of(trades, prices)
    capital_series = (
        book.daily_returns()
        .groupBy("portfolio_id")
        .agg(collect_forward_filled("capital", book.calendar).alias("capitals"))
    )
    contribution = F.sum(col("gain") / value_on("capitals"))
    return (
        book.joined_with(capital_series)
        .overnight_holdings()
        .groupBy(
            "portfolio_id", year(book.calendar.date_of("day")).alias("year"), "ticker"
        )
        .agg(
            count("*").alias("days_held"),
            zero_if_negligible(contribution).alias("contribution"),
        )
    )


def compare_to_benchmark(
    trades: DataFrame, prices: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compare time-weighted portfolio returns with benchmark returns on days when both exist."""
    book = PositionBook.of(trades, prices)
    benchmark_tickers = portfolios.selectExpr(
        "portfolio_id", "benchmark_ticker AS ticker"
    )
    benchmark_bars = lookup_join(
        prices, benchmark_tickers.select("ticker").distinct(), ["ticker"], "left_semi"
    )
    # Forward-filled series can be far larger than Spark estimates, so they must not be broadcast.
    price_series = forward_fill_prices(benchmark_bars, book.calendar).hint("merge")
    benchmarks = salted_join(benchmark_tickers, price_series, ["ticker"]).hint("merge")
    market_return = relative_change(value_on("prices"), value_on("prices", "day - 1"))
    active_return = col("daily_return") - col("market_return")
    return (
        book.daily_returns()
        .join(benchmarks, "portfolio_id")
        .select("portfolio_id", "daily_return", market_return.alias("market_return"))
        .filter("market_return IS NOT NULL")
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("n_days"),
            zero_if_negligible(compound_returns("daily_return")).alias(
                "portfolio_return"
            ),
            zero_if_negligible(compound_returns("market_return")).alias(
                "benchmark_return"
            ),
            zero_if_negligible(annualize(stddev_samp(active_return))).alias(
                "tracking_error"
            ),
        )
        .filter("n_days >= 2")
    )


def compute_asset_allocation(
    trades: DataFrame, prices: DataFrame, securities: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compute current and target asset class weights per portfolio. Targets are not normalized."""
    asset_classes = securities.select("ticker", "asset_class")
    holdings = lookup_join(
        get_current_holdings(trades, prices), asset_classes, ["ticker"], "left"
    )
    targets = (
        portfolios.selectExpr(
            "portfolio_id", "inline(targets) AS (asset_class, target_weight)"
        )
        .filter(col("asset_class").isNotNull())
        .filter(is_finite("target_weight"))
    )
    total_value = F.sum("market_value").over(Window.partitionBy("portfolio_id"))
    return (
        holdings.fillna(UNKNOWN, "asset_class")
        .unionByName(targets, allowMissingColumns=True)
        .groupBy("portfolio_id", "asset_class")
        .agg(
            expr("coalesce(sum(market_value), 0) AS market_value"),
            expr("coalesce(sum(target_weight), 0) AS target_weight"),
        )
        .withColumn("weight", try_divide("market_value", total_value))
        .join(portfolios, "portfolio_id", "left_semi")
        .select(
            "portfolio_id", "asset_class", "market_value", "weight", "target_weight"
        )
    )


def compute_money_weighted_returns(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each portfolio's annual internal rate of return from its trades and ending value.

    Cash flows are netted per day first, so each portfolio's array has at most one entry per day.
    """
    trades_with_age = (
        deduplicate_trades(trades.filter(is_finite("price")), "trade_date", "price")
        .withColumn("age", datediff(last_market_day(prices), "trade_date"))
        .filter("age >= 0")
    )
    priced_trades = materialize_for_reuse(
        lookup_join(trades_with_age, get_latest_prices(prices), ["ticker"])
    )
    end_values = (
        priced_trades.groupBy("portfolio_id", "ticker")
        .agg(
            expr("count(*) AS trades"), expr("sum(quantity) * max(last_price) AS value")
        )
        .groupBy("portfolio_id")
        .agg(expr("sum(trades) AS trades"), expr("sum(value) AS end_value"))
    )
    cash_flows = (
        priced_trades.groupBy("portfolio_id", "age")
        .agg(expr("sum(quantity * price) AS paid"))
        .groupBy("portfolio_id")
        .agg(
            expr("sort_array(collect_list(struct(age / 365 AS years, paid))) AS flows")
        )
    )
    endpoint_signs = [
        signum(_net_future_value(lit(rate))) for rate in (MIN_RATE, MAX_RATE)
    ]
    return (
        end_values.join(cash_flows, "portfolio_id")
        .withColumns({"low_sign": endpoint_signs[0], "high_sign": endpoint_signs[1]})
        .withColumn("solved", col("low_sign") * col("high_sign") == -1)
        .withColumn("annual_rate", when(col("solved"), _bisect_rate()))
        .select("portfolio_id", "trades", "end_value", "solved", "annual_rate")
    )


def _net_future_value(rate: Column) -> Column:
    """Return `end_value` minus the future value of `flows` compounded at `rate`."""
    future_value = aggregate(
        "flows",
        lit(0.0),
        lambda acc, flow: acc + flow.paid * F.pow(1 + rate, flow.years),
    )
    return col("end_value") - future_value


def _bisect_rate() -> Column:
    """Find the rate at which net future value is zero, using bisection."""
    bracket_width = MAX_RATE - MIN_RATE
    iterations = sequence(
        lit(1), lit(math.ceil(math.log2(bracket_width / RATE_PRECISION)))
    )

    def update_lower_bound(low: Column, iteration: Column) -> Column:
        mid = low + bracket_width * F.pow(lit(0.5), iteration)
        return when(signum(_net_future_value(mid)) == col("low_sign"), mid).otherwise(
            low
        )

    return aggregate(iterations, lit(MIN_RATE), update_lower_bound)
