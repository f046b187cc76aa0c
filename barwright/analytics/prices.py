"""Base price and return series shared by all analytics."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import add_months, col, count, expr, lag, max_by, size, when

from barwright.functions.days import month_start
from barwright.functions.numbers import is_finite_positive, relative_change, varies

UNKNOWN = "unknown"

# Periods in trading days.
TRADING_DAYS_PER_MONTH = 21
TRADING_DAYS_PER_QUARTER = 63

# Minimum number of daily returns required to estimate a covariance, regression or profile.
MIN_RETURNS = 60


def ticker_window(order_col: str = "date") -> WindowSpec:
    """Return a window partitioned by ticker and ordered by `order_col`."""
    return Window.partitionBy("ticker").orderBy(order_col)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the whole partition. Keeping the order lets Spark reuse the sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def filter_valid_bars(prices: DataFrame, price_col: str = "adj_close") -> DataFrame:
    """Select ticker, date and `price_col` from bars where that price is finite and positive."""
    return prices.filter(is_finite_positive(price_col)).select(
        "ticker", "date", price_col
    )


def compute_bar_returns(prices: DataFrame) -> DataFrame:
    """Compute `daily_return` between a ticker's consecutive valid bars. A gap yields one return."""
    daily_return = relative_change("adj_close", lag("adj_close").over(ticker_window()))
    returns = filter_valid_bars(prices).select(
        "ticker", "date", daily_return.alias("daily_return")
    )
    return returns.filter("daily_return IS NOT NULL")


def get_month_end_prices(prices: DataFrame) -> DataFrame:
    """Return the valid bar count (`bars`) and last valid `adj_close` per ticker and `month`."""
    last_price = max_by("adj_close", "date").alias("adj_close")
    monthly_groups = filter_valid_bars(prices).groupBy("ticker", month_start("date"))
    return monthly_groups.agg(count("*").alias("bars"), last_price)


def compute_monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute `monthly_return` between the last valid bars of consecutive months."""
    window = ticker_window("month")
    is_consecutive = add_months(lag("month").over(window), 1) == col("month")
    monthly_return = when(
        is_consecutive, relative_change("adj_close", lag("adj_close").over(window))
    )
    return (
        get_month_end_prices(prices)
        .select("ticker", "month", monthly_return.alias("monthly_return"))
        .filter("monthly_return IS NOT NULL")
    )


def build_return_series(prices: DataFrame) -> DataFrame:
    """Collect returns into one row per ticker for matrix operations within tasks.

    Tickers with fewer than `MIN_RETURNS` returns are dropped. `days` (since the Unix epoch) and
    `returns` are unsorted parallel arrays. `varies` is false if all returns are equal.
    """
    return (
        compute_bar_returns(prices)
        .groupBy("ticker")
        .agg(
            expr(
                "collect_list(struct(unix_date(date) AS day, daily_return)) AS series"
            ),
            varies("daily_return").alias("varies"),
        )
        .filter(size("series") >= MIN_RETURNS)
        .selectExpr(
            "ticker", "series.day AS days", "series.daily_return AS returns", "varies"
        )
    )


def with_security_attributes(
    df: DataFrame, securities: DataFrame, *attributes: str
) -> DataFrame:
    """Join string attributes from `securities`, filling null or unmatched values with `unknown`."""
    enriched = df.join(securities.select("ticker", *attributes), "ticker", "left")
    return enriched.fillna(UNKNOWN, subset=list(attributes))
