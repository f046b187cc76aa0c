"""Price adjustments and checks for dividends and splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lit,
    product,
)

from barwright.analytics.prices import (
    ticker_window,
    cumulative_window,
    filter_valid_bars,
)
from barwright.functions.numbers import is_finite_positive
from barwright.operators.skew import salted_join

JUMP_UP_RATIO = 1.25
JUMP_DOWN_RATIO = 0.8


def filter_valid_actions(actions: DataFrame, *action_types: str) -> DataFrame:
    """Return deduplicated corporate actions of the given types with a finite, positive amount."""
    return (
        actions.filter(
            col("action_type").isin(*action_types) & is_finite_positive("amount")
        )
        .select("action_id", "ticker", "ex_date", "action_type", "amount")
        .distinct()
    )


def with_actions_since_prev_date(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the combined splits and dividends with an ex-date in (`prev_date`, `date`].

    `split_factor` is the number of new shares per old share (default 1), and `dividends` is the
    cash per share (default 0).
    """
    events = (
        filter_valid_actions(actions, "split", "dividend")
        .groupBy("ticker", "ex_date")
        .agg(
            product(expr("if(action_type = 'split', amount, 1)")).alias("shares"),
            expr("sum(if(action_type = 'dividend', amount, 0)) AS cash"),
        )
        .groupBy("ticker")
        .agg(expr("sort_array(collect_list(struct(ex_date, shares, cash))) AS events"))
    )
    events_in_range = "filter(events, e -> e.ex_date > prev_date AND e.ex_date <= date)"
    return bars.join(events, "ticker", "left").selectExpr(
        *bars.columns,
        f"coalesce(aggregate({events_in_range}, 1d, (f, e) -> f * e.shares), 1) AS split_factor",
        f"coalesce(aggregate({events_in_range}, 0d, (c, e) -> c + e.cash), 0) AS dividends",
    )


def find_unexplained_jumps(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Find large close-to-close moves that remain after adjusting for reported splits."""
    bars_with_prev = filter_valid_bars(prices, "close").withColumns(
        {f"prev_{name}": lag(name).over(ticker_window()) for name in ("date", "close")}
    )
    return (
        with_actions_since_prev_date(
            bars_with_prev, actions.filter("action_type = 'split'")
        )
        .withColumn("ratio", expr("close * split_factor / prev_close"))
        .filter((col("ratio") > JUMP_UP_RATIO) | (col("ratio") < JUMP_DOWN_RATIO))
        .select("ticker", "date", "prev_date", "split_factor", "ratio")
    )


def compute_adjusted_closes(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each close by the cumulative `factor` of its ticker's later splits and dividends."""
    bars = filter_valid_bars(prices, "close")
    splits = filter_valid_actions(actions, "split").withColumn(
        "step", 1 / col("amount")
    )
    daily_factors = (
        splits.unionByName(
            _with_dividend_factors(filter_valid_actions(actions, "dividend"), bars)
        )
        .groupBy("ticker", col("ex_date").alias("date"))
        .agg(product("step").alias("step"))
    )
    # Sort each bar before same-day actions, because an ex-date close already reflects them.
    reverse_date_window = Window.partitionBy("ticker").orderBy(
        desc("date"), asc_nulls_first("step")
    )
    cumulative_factor = product("step").over(cumulative_window(reverse_date_window))
    return (
        bars.unionByName(daily_factors, allowMissingColumns=True)
        .withColumn("factor", coalesce(cumulative_factor, lit(1.0)))
        .filter("close IS NOT NULL")
        .selectExpr("ticker", "date", "factor", "close * factor AS rebuilt_adj_close")
    )


def _with_dividend_factors(dividends: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the adjustment factor `step`, keeping only dividends smaller than the prior close."""
    ex_dates = dividends.selectExpr("ticker", "ex_date AS date").distinct()
    as_of_window = cumulative_window(
        Window.partitionBy("ticker").orderBy("date", asc_nulls_first("close"))
    )
    prior_closes = (
        bars.unionByName(ex_dates, allowMissingColumns=True)
        .withColumn("prior_close", last("close", ignorenulls=True).over(as_of_window))
        .filter("close IS NULL")
        .selectExpr("ticker", "date AS ex_date", "prior_close")
    )
    return (
        salted_join(dividends, prior_closes, ["ticker", "ex_date"])
        .filter("amount < prior_close")
        .selectExpr(*dividends.columns, "1 - amount / prior_close AS step")
    )
