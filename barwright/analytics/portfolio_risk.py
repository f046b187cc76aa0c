"""Realized portfolio risk and historical-simulation risk of current holdings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    product,
    row_number,
    stddev_samp,
)

from barwright.analytics.holdings import (
    PositionBook,
    repartition_by_portfolio,
    get_current_holdings,
    find_large_portfolios,
    prefilter_prices,
)
from barwright.analytics.prices import (
    compute_bar_returns,
    cumulative_window,
    unbounded_window,
)
from barwright.functions.numbers import annualize, zero_if_negligible
from barwright.operators.skew import salted_join
from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import materialize_for_reuse

# At 95% confidence, one day in 20 falls in the tail. Also used as the minimum sample size.
DAYS_PER_TAIL_DAY = 20


def compute_realized_risk(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute volatility, downside deviation, worst day and maximum drawdown per portfolio.

    Volatility and downside deviation are annualized. All metrics use time-weighted returns, so
    withdrawals are not counted as losses.
    """
    running_window = cumulative_window(
        Window.partitionBy("portfolio_id").orderBy("day")
    )
    downside_deviation = expr("sqrt(avg(pow(least(daily_return, 0), 2)))")
    return (
        PositionBook.of(trades, prices)
        .daily_returns()
        .withColumn("wealth", product(col("daily_return") + 1).over(running_window))
        .withColumn("peak", greatest(F.max("wealth").over(running_window), lit(1.0)))
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("n_days"),
            annualize(stddev_samp("daily_return")).alias("volatility"),
            annualize(downside_deviation).alias("downside_deviation"),
            F.min("daily_return").alias("worst_day"),
            zero_if_negligible(expr("min(wealth / peak) - 1")).alias("max_drawdown"),
        )
        .filter(col("n_days") >= DAYS_PER_TAIL_DAY)
    )


def compute_value_at_risk(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute one-day 95% value at risk and expected shortfall per portfolio, in currency units."""
    holdings = _materialize_holding_values(trades, prices)
    return (
        _select_tail_scenarios(holdings, _pack_returns(holdings, prices))
        .groupBy("portfolio_id")
        .agg(
            expr("max(scenarios) AS scenarios"),
            expr("max(total_value) AS market_value"),
            expr("0 - max(total_value * scenario_return) AS var_95"),
            expr("0 - avg(total_value * scenario_return) AS expected_shortfall"),
        )
    )


def compute_shortfall_contributions(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each holding's contribution to portfolio expected shortfall (negative for hedges)."""
    holdings = _materialize_holding_values(trades, prices)
    returns = materialize_for_reuse(_pack_returns(holdings, prices))
    tail_day_sql = "struct(date, total_value / covered_value / tail_size AS weight)"
    tails = (
        _select_tail_scenarios(holdings, returns)
        .groupBy("portfolio_id")
        .agg(expr(f"collect_list({tail_day_sql}) AS tail"))
    )
    with_tails = materialize_for_reuse(salted_join(holdings, tails, ["portfolio_id"]))
    holding_return_sql = (
        "coalesce(get(returns, int(array_position(dates, day.date)) - 1), 0)"
    )
    loss_sql = (
        f"aggregate(tail, 0d, (loss, day) -> loss - day.weight * {holding_return_sql})"
    )
    return salted_join(with_tails, returns, ["ticker"], "left").selectExpr(
        *holdings.columns, f"market_value * {loss_sql} AS shortfall_contribution"
    )


def _materialize_holding_values(trades: DataFrame, prices: DataFrame) -> DataFrame:
    holdings = get_current_holdings(trades, prices)
    return materialize(holdings.select("portfolio_id", "ticker", "market_value"))


def _pack_returns(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Collect each held ticker's returns into arrays, exploded only in the task that sums them."""
    return (
        compute_bar_returns(prefilter_prices(holdings, prices))
        .groupBy("ticker")
        .agg(expr("collect_list(struct(date, daily_return)) AS series"))
        .selectExpr("ticker", "series.date AS dates", "series.daily_return AS returns")
    )


def _select_tail_scenarios(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Select the worst 5% of each portfolio's scenarios, breaking ties by earliest date.

    Each scenario is a historical date. Its return is the mean over holdings with a return on that
    date, weighted by current market value.
    """
    totals = holdings.groupBy("portfolio_id").agg(
        expr("sum(market_value) AS total_value")
    )
    rank_window = Window.partitionBy("portfolio_id").orderBy("scenario_return", "date")
    return (
        repartition_by_portfolio(
            salted_join(holdings, returns, ["ticker"]), find_large_portfolios(holdings)
        )
        .selectExpr("*", "posexplode(dates) AS (i, date)")
        .groupBy("portfolio_id", "date")
        .agg(
            expr("sum(market_value) AS covered_value"),
            expr(
                "sum(market_value * returns[i]) / sum(market_value) AS scenario_return"
            ),
        )
        .withColumn("place", row_number().over(rank_window))
        .withColumn("scenarios", count("*").over(unbounded_window(rank_window)))
        .withColumn("tail_size", ceil(col("scenarios") / DAYS_PER_TAIL_DAY))
        .filter(f"place <= tail_size AND scenarios >= {DAYS_PER_TAIL_DAY}")
        .join(totals, "portfolio_id")
    )
