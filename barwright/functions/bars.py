"""Column definitions and cleaning expressions for daily bars."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Ticker comes first because it is more selective, which speeds up every sort on the key.
BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close", "adj_close")
MEASURES = (*PRICES, "volume")
BAR_COLUMNS = ("date", "ticker", *MEASURES)

# Maps the price source's column names to the standard names.
SOURCE_COLUMN_MAPPING = {
    "Date": "date",
    "Ticker": "ticker",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}


def is_complete() -> Column:
    """Check that none of the eight bar columns is null or NaN. The result is never null."""
    not_null_checks = [f"{name} IS NOT NULL" for name in BAR_COLUMNS]
    not_nan_checks = [f"NOT isnan({name})" for name in MEASURES]
    return expr(" AND ".join(not_null_checks + not_nan_checks))


def rounded_prices() -> dict[str, Column]:
    """Return `withColumns` expressions that round the five price columns to six decimals.

    Rounding is half-to-even on the scaled double. Spark's `round` and `bround` use the decimal
    string representation instead, and would differ from stored prices in the last digit.
    """
    return {name: expr(f"rint({name} * 1e6) / 1e6") for name in PRICES}


def nan_as_null() -> dict[str, Column]:
    """Return `withColumns` expressions that replace NaN with null in the six measure columns."""
    return {name: expr(f"if(isnan({name}), NULL, {name})") for name in MEASURES}
