"""Derive each portfolio's holdings on each market day from a trade ledger.

One row per holding and day is far larger than any input, so those rows are never shuffled. Instead,
each holding stores the prices for its holding period in an array, is shuffled once by portfolio,
and is exploded in the task that aggregates it. Very large portfolios are salted across several
tasks and aggregated in parts.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    col,
    expr,
    flatten,
    max_by,
    struct,
    transform,
)

from barwright.analytics.prices import filter_valid_bars
from barwright.functions.numbers import TRADING_DAYS_PER_YEAR
from barwright.operators.calendar import MarketCalendar
from barwright.operators.skew import TASKS_COL, HotKeys, lookup_join, salted_join
from barwright.runtime.sizing import (
    is_small_input,
    repartition_across_cores,
    materialize_for_reuse,
    get_rows_per_task,
)


def deduplicate_trades(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct rows of trade ID, portfolio, ticker, quantity and any `extra_cols`."""
    return trades.select(
        "trade_id", "portfolio_id", "ticker", "quantity", *extra_cols
    ).distinct()


def get_long_positions(trades: DataFrame) -> DataFrame:
    """Return the net `position` per portfolio and ticker, keeping only positive positions."""
    return (
        deduplicate_trades(trades)
        .groupBy("portfolio_id", "ticker")
        .agg(F.sum("quantity").alias("position"))
        .filter("position > 0")
    )


def prefilter_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Semi-join `prices` to the tickers in `df`, or return it unfiltered if it is already small."""
    if is_small_input(prices):
        return prices
    return lookup_join(prices, df.select("ticker").distinct(), ["ticker"], "left_semi")


def last_market_day(prices: DataFrame) -> Column:
    """Return the latest stored date as a scalar subquery."""
    return prices.agg(F.max("date")).scalar()


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return each ticker's latest valid adjusted close as `last_price`."""
    last_price = max_by("adj_close", "date").alias("last_price")
    return filter_valid_bars(prices).groupBy("ticker").agg(last_price)


def get_current_holdings(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return priced long positions and their `market_value` as of the last market day."""
    positions = get_long_positions(
        trades.filter(col("trade_date") <= last_market_day(prices))
    )
    priced_positions = lookup_join(
        materialize_for_reuse(positions), get_latest_prices(prices), ["ticker"]
    )
    return priced_positions.withColumn(
        "market_value", col("position") * col("last_price")
    )


def collect_day_spans(value_col: str, calendar: MarketCalendar) -> Column:
    """Aggregate `value_col` into sorted spans, each with its start day and the days until the next.

    Expects at most one row per `day` in each group.
    """
    points = f"sort_array(collect_list(struct(day, {value_col})))"
    end_days = f"slice({points}.day, 2, {len(calendar)})"
    span = (
        f"struct(p.day, coalesce(next, {len(calendar)}) - p.day AS days, p.{value_col})"
    )
    return expr(f"zip_with({points}, {end_days}, (p, next) -> {span})")


def collect_forward_filled(value_col: str, calendar: MarketCalendar) -> Column:
    """Aggregate `value_col` into a series forward-filled over every market day from its first value.

    Expects at most one row per `day` in each group.
    """
    filled_spans = transform(
        collect_day_spans(value_col, calendar),
        lambda span: array_repeat(span[value_col], span.days),
    )
    return struct(
        F.min("day").alias("first_day"), flatten(filled_spans).alias("values")
    )


def value_on(series_col: str, day_expr: str = "day") -> Column:
    """Look up a forward-filled series at the SQL expression `day_expr`; null before its first day."""
    return expr(f"get({series_col}.values, {day_expr} - {series_col}.first_day)")


def forward_fill_prices(prices: DataFrame, calendar: MarketCalendar) -> DataFrame:
    """Collect each ticker's valid adjusted closes into the forward-filled series `prices`."""
    return (
        filter_valid_bars(prices)
        .select("ticker", calendar.day_of("date").alias("day"), "adj_close")
        .groupBy("ticker")
        .agg(collect_forward_filled("adj_close", calendar).alias("prices"))
    )


def find_large_portfolios(df: DataFrame) -> HotKeys:
    """Find portfolios in `df` with so many tickers that their daily rows would overload one task."""
    estimated_rows = approx_count_distinct("ticker", rsd=0.2) * TRADING_DAYS_PER_YEAR
    estimated_tasks = estimated_rows / get_rows_per_task(df.sparkSession)
    return HotKeys.by_load(
        df.groupBy("portfolio_id").agg(estimated_tasks.alias(TASKS_COL))
    )


def repartition_by_portfolio(
    holdings: DataFrame, large_portfolios: HotKeys
) -> DataFrame:
    """Repartition holdings by portfolio, salting `large_portfolios` across several partitions."""
    return repartition_across_cores(
        large_portfolios.salt(holdings, by=["ticker"]), *large_portfolios.salted_keys
    )


def _holding_period_prices() -> Column:
    """Slice the forward-filled `prices` from the first of the `spans` to the final sale, if any."""
    first_day = "greatest(spans[0].day, prices.first_day)"
    closed_on = (
        "if(element_at(spans, -1).position = 0, element_at(spans, -1).day, NULL)"
    )
    num_days = (
        f"greatest(coalesce({closed_on} - {first_day} + 1, size(prices.values)), 0)"
    )
    values = f"slice(prices.values, {first_day} - prices.first_day + 1, {num_days})"
    return expr(
        f"nvl2(prices, struct({first_day} AS first_day, {values} AS values), NULL)"
    )


@dataclass(frozen=True)
class PositionBook:
    """Position history for every portfolio.

    `histories` has one row per portfolio and ticker, with the `spans` of its position and the
    ticker's `prices`. A trade on a non-trading day takes effect on the next market day.
    """

    calendar: MarketCalendar
    large: HotKeys
    histories: DataFrame

    @classmethod
    def of(cls, trades: DataFrame, prices: DataFrame) -> "PositionBook":
        calendar = MarketCalendar.of(prices)
        large_portfolios = find_large_portfolios(trades)
        holding_window = Window.partitionBy("portfolio_id", "ticker").orderBy("day")
        spans = (
            deduplicate_trades(trades, "trade_date")
            .withColumn("day", calendar.day_of("trade_date"))
            .filter(col("day") < len(calendar))
            .groupBy("portfolio_id", "ticker", "day")
            .agg(F.sum("quantity").alias("traded"))
            .withColumn("position", F.sum("traded").over(holding_window))
            .groupBy("portfolio_id", "ticker")
            .agg(collect_day_spans("position", calendar).alias("spans"))
        )
        # Prevent a broadcast: forward-filled series can be far larger than Spark estimates.
        price_series = forward_fill_prices(
            prefilter_prices(trades, prices), calendar
        ).hint("merge")
        priced_spans = salted_join(
            materialize_for_reuse(spans), price_series, ["ticker"], "left"
        )
        return cls(
            calendar,
            large_portfolios,
            repartition_by_portfolio(
                priced_spans.withColumn("prices", _holding_period_prices()),
                large_portfolios,
            ),
        )

    def joined_with(self, portfolio_attributes: DataFrame) -> "PositionBook":
        """Join portfolio-level columns onto `histories` without reshuffling the histories."""
        joined_histories = self.histories.join(
            self.large.replicate(portfolio_attributes), self.large.salted_keys
        )
        return replace(self, histories=joined_histories)

    def days(self, condition: str) -> DataFrame:
        """Explode the spans whose `position` matches the SQL `condition` into one row per `day`."""
        return (
            self.histories.selectExpr(
                "*", "inline_outer(spans) AS (first_day, days, position)"
            )
            .filter(condition)
            .withColumn(
                "day", expr("explode(sequence(first_day, first_day + days - 1))")
            )
        )

    def overnight_holdings(self) -> DataFrame:
        """Return one row per `day` and priced long position held on the previous market day.

        `value_before` is the previous day's market value, and `gain` is the profit or loss since.
        """
        return (
            self.days("position > 0")
            .withColumn("day", col("day") + 1)
            .withColumns(
                {
                    "old_price": value_on("prices", "day - 1"),
                    "price": value_on("prices"),
                }
            )
            .filter("old_price IS NOT NULL AND price IS NOT NULL")
            .selectExpr(
                "*",
                "position * old_price AS value_before",
                "position * (price - old_price) AS gain",
            )
        )

    def daily_returns(self) -> DataFrame:
        """Compute the `daily_return` on the `capital` held overnight, per portfolio and `day`."""
        return (
            self.overnight_holdings()
            .groupBy("portfolio_id", "day")
            .agg(
                expr("sum(value_before) AS capital"),
                expr("sum(gain) / sum(value_before) AS daily_return"),
            )
        )
