"""Volatility, drawdown and risk-adjusted return of individual securities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lead,
    least,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from barwright.analytics.economy import POLICY_RATE, get_readings_as_of
from barwright.analytics.prices import (
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_QUARTER,
    compute_bar_returns,
    ticker_window,
    cumulative_window,
    unbounded_window,
    filter_valid_bars,
)
from barwright.functions.numbers import (
    TRADING_DAYS_PER_YEAR,
    annualize,
    relative_change,
    varies,
)
from barwright.operators.rolling import with_pooled_moments, with_rolling_moments
from barwright.runtime.sizing import repartition_across_cores

EWMA_DECAY = 0.94
MIN_RETURNS_WITH_RATE = 20
CORRECTION_THRESHOLD = 0.1

# Small enough that EWMA_DECAY ** -EWMA_BLOCK_SIZE stays far below the maximum double value.
EWMA_BLOCK_SIZE = 1024


def rolling_volatility(prices: DataFrame) -> DataFrame:
    """Compute annualized rolling one-month, rolling one-quarter and EWMA volatility."""

    def compute_volatility(prefix: str, size: int) -> Column:
        return annualize(expr(f"sqrt({prefix}_xx * {size} / {size - 1})")).alias(
            f"vol_{size}"
        )

    window = ticker_window()
    return_col = "daily_return"
    df = compute_bar_returns(repartition_across_cores(prices, "ticker"))
    df = _with_ewma_variance(df.withColumn("step", row_number().over(window) - 1))
    df = with_rolling_moments(
        df, "month", return_col, return_col, window, TRADING_DAYS_PER_MONTH
    )
    df = with_pooled_moments(
        df,
        "quarter",
        "month",
        window,
        TRADING_DAYS_PER_MONTH,
        TRADING_DAYS_PER_QUARTER // TRADING_DAYS_PER_MONTH,
    )
    return df.select(
        "ticker",
        "date",
        compute_volatility("month", TRADING_DAYS_PER_MONTH),
        compute_volatility("quarter", TRADING_DAYS_PER_QUARTER),
        annualize(sqrt("ewma_variance")).alias("vol_ewma"),
    )


def _with_ewma_variance(returns: DataFrame) -> DataFrame:
    """Solve v[t] = decay * v[t-1] + (1 - decay) * r[t]^2 with running sums.

    Dividing each term by decay^t turns the recurrence into a sum, but overflows on long histories.
    The sum therefore restarts in every block, adding the decayed final values of earlier blocks.
    """
    decay = lit(EWMA_DECAY)
    offset = col("step") % EWMA_BLOCK_SIZE
    weight = when(col("step") == 0, 1.0).otherwise(1 - EWMA_DECAY)
    term = weight * col("daily_return") * col("daily_return")
    block_window = Window.partitionBy("ticker", col("step") - offset).orderBy("date")
    block_variance = F.sum(term * F.pow(decay, -offset)).over(
        cumulative_window(block_window)
    ) * F.pow(decay, offset)

    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    block_ends = collect_list(
        when(offset == EWMA_BLOCK_SIZE - 1, col("in_block"))
    ).over(preceding_window)
    prior_variance = aggregate(
        "block_ends", lit(0.0), lambda acc, x: acc * EWMA_DECAY**EWMA_BLOCK_SIZE + x
    )
    return (
        returns.withColumn("in_block", block_variance)
        .withColumn("block_ends", block_ends)
        .withColumn(
            "ewma_variance", col("in_block") + prior_variance * F.pow(decay, offset + 1)
        )
    )


def compute_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each valid bar's `drawdown` from the running `peak`, last reached on `peak_date`."""
    running_window = cumulative_window(ticker_window())
    date_if_peak = when(col("adj_close") == col("peak"), col("date"))
    return (
        filter_valid_bars(prices)
        .withColumn("peak", F.max("adj_close").over(running_window))
        .withColumn("peak_date", F.max(date_if_peak).over(running_window))
        .withColumn("drawdown", relative_change("adj_close", "peak"))
    )


def maximum_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and its dates, breaking ties by earliest trough."""
    trough = F.min(struct("drawdown", "date", "peak", "peak_date")).over(
        unbounded_window(ticker_window())
    )
    date_if_recovered = expr(
        "if(date > worst.date AND adj_close >= worst.peak, date, NULL)"
    )
    return (
        compute_drawdowns(prices)
        .withColumn("worst", when(trough["drawdown"] < 0, trough))
        .groupBy("ticker")
        .agg(
            F.min("drawdown").alias("max_drawdown"),
            F.min("worst.peak_date").alias("peak_date"),
            F.min("worst.date").alias("trough_date"),
            F.min(date_if_recovered).alias("recovery_date"),
        )
    )


def drawdown_episodes(
    prices: DataFrame, min_depth: float = CORRECTION_THRESHOLD
) -> DataFrame:
    """Find every drawdown of at least `min_depth`, with its trough date and any recovery date."""
    return (
        compute_drawdowns(prices)
        .withColumn("next_date", lead("date").over(ticker_window()))
        .groupBy("ticker", "peak_date")
        .agg(
            expr("min(struct(drawdown, date)).date AS trough_date"),
            expr("max_by(next_date, date) AS recovery_date"),
            expr("min(drawdown) AS drawdown"),
            expr("count(*) - 1 AS bars_under_water"),
        )
        .filter(col("drawdown") <= -min_depth)
    )


def compute_risk_adjusted_performance(
    prices: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute Sharpe and Sortino ratios with the point-in-time policy rate as the risk-free rate."""
    rates = get_readings_as_of(observations, prices, [POLICY_RATE])
    excess_return = col("daily_return") - col("reading") / (100 * TRADING_DAYS_PER_YEAR)
    volatility = when(varies("daily_return"), stddev_samp("daily_return"))
    downside_deviation = sqrt(avg(F.pow(least(excess_return, lit(0.0)), 2)))
    return (
        compute_bar_returns(prices)
        # Safe to broadcast: there is only one rate per market day.
        .join(broadcast(rates), "date")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_returns"),
            annualize(try_divide(avg(excess_return), volatility)).alias("sharpe"),
            annualize(try_divide(avg(excess_return), downside_deviation)).alias(
                "sortino"
            ),
        )
        .filter(col("n_returns") >= MIN_RETURNS_WITH_RATE)
    )
