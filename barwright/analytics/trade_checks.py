"""Check the trade ledger against stored prices, since a mistyped price distorts every return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.analytics.holdings import deduplicate_trades
from barwright.functions.numbers import is_finite, is_finite_positive
from barwright.operators.skew import salted_join

# Allows for fees, and for adjusted closes that are stale after a small dividend.
PRICE_TOLERANCE = 0.005


def find_off_market_trades(
    trades: DataFrame, prices: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Find trades priced outside the day's range, with their `deviation` from the nearest bound.

    Trade prices are on the same basis as the adjusted close, so the range is adjusted to match.
    """
    for price_col in ("low", "high", "close", "adj_close"):
        prices = prices.filter(is_finite_positive(price_col))
    daily_ranges = prices.selectExpr(
        "ticker",
        "date AS trade_date",
        "low * adj_close / close AS day_low",
        "high * adj_close / close AS day_high",
    )
    priced_trades = deduplicate_trades(
        trades.filter(is_finite("price")), "trade_date", "price"
    )
    return (
        salted_join(priced_trades, daily_ranges, ["ticker", "trade_date"])
        .selectExpr(
            *priced_trades.columns,
            "day_low",
            "day_high",
            "price / least(greatest(price, day_low), day_high) - 1 AS deviation",
        )
        .filter(F.abs("deviation") > tolerance)
    )
