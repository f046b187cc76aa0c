"""Cross-sectional momentum backtest over the whole market, rebalanced monthly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, coalesce, col, expr, lit, product

from barwright.analytics.holdings import last_market_day
from barwright.analytics.prices import get_month_end_prices, cumulative_window
from barwright.functions.days import value_at_month_offset
from barwright.functions.numbers import relative_change, zero_if_negligible
from barwright.operators.ordering import OrderedGroups

QUINTILES = 5

_BY_MOMENTUM_DESC = OrderedGroups(("month",), ("weakness", "ticker"))


def compute_momentum_quintiles(prices: DataFrame) -> DataFrame:
    """Compute the holding count, returns and turnover per month and momentum quintile.

    Securities are ranked at the previous month end by 12-1 momentum: the trailing one-year return
    excluding the most recent month. Quintiles are equal-weighted, and a security with no price in
    the holding month gets a return of 0.
    """
    price_by_offset = {
        offset: value_at_month_offset("adj_close", offset, "ticker")
        for offset in (-12, -1, 1)
    }
    candidates = (
        get_month_end_prices(prices)
        .select(
            "ticker",
            add_months("month", 1).alias("held_in"),
            (-price_by_offset[-1] / price_by_offset[-12]).alias("weakness"),
            coalesce(relative_change(price_by_offset[1], "adj_close"), lit(0.0)).alias(
                "own_return"
            ),
        )
        .withColumnRenamed("held_in", "month")
        .filter(col("weakness").isNotNull() & (col("month") <= last_market_day(prices)))
    )
    quintile_window = cumulative_window(Window.partitionBy("quintile").orderBy("month"))
    cumulative_return = product(col("mean_return") + 1).over(quintile_window) - 1
    return (
        _BY_MOMENTUM_DESC.rank(candidates)
        .withColumn(
            "quintile", expr(f"int({QUINTILES} * (position - 1) DIV group_size) + 1")
        )
        .withColumn(
            "stayed",
            value_at_month_offset("quintile", -1, "ticker").eqNullSafe(col("quintile")),
        )
        .groupBy("month", "quintile")
        .agg(
            expr("count(*) AS holdings"),
            expr("avg(own_return) AS mean_return"),
            expr("count_if(NOT stayed) / count(*) AS turnover"),
        )
        .select(
            "month",
            "quintile",
            "holdings",
            zero_if_negligible(col("mean_return")).alias("monthly_return"),
            zero_if_negligible(cumulative_return).alias("cumulative_return"),
            "turnover",
        )
    )
