"""Tables derived from the price store for dashboards and downstream models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day, lit, trunc

from barwright.analytics.economy import build_indicator_dashboard
from barwright.analytics.history import resample_monthly_bars, build_price_panel
from barwright.analytics.returns import roll_up_returns
from barwright.functions.bars import MEASURES
from barwright.functions.days import month_start
from barwright.operators.revisions import build_bar_versions
from barwright.schemas import LANDED_BAR, STORED_BAR
from barwright.tables.parquet import TableLayout, ParquetTable, TimePartition
from barwright.tables.price_store import YEAR_PARTITION

log = logging.getLogger(__name__)

PRICE_PANEL = TableLayout(
    schema={
        "ticker": "string",
        "date": "date",
        "price_date": "date",
        "close": "double",
        "adj_close": "double",
        "days_carried": "int",
    },
    key=("ticker", "date"),
    period=YEAR_PARTITION,
    dense=True,
)
MONTHLY_BARS = TableLayout(
    schema={
        "ticker": "string",
        "month": "date",
        **{name: STORED_BAR[name] for name in MEASURES},
        "bars": "bigint",
    },
    key=("ticker", "month"),
    period=TimePartition("period", "month"),
)
RETURN_ROLLUP = TableLayout(
    schema={
        "level": "string",
        "year": "int",
        "asset_class": "string",
        "sector": "string",
        **dict.fromkeys(("tickers", "n_returns", "advances", "declines"), "bigint"),
        "mean_return": "double",
    },
    key=("level", "year", "asset_class", "sector"),
)
ECONOMIC_DASHBOARD = TableLayout(
    schema={
        "series_code": "string",
        "month": "date",
        "indicator": "string",
        **dict.fromkeys(
            ("level", "month_change", "year_change", "national_gap"), "double"
        ),
        "region_rank": "bigint",
    },
    key=("series_code", "month"),
    dense=True,
)
BAR_HISTORY = TableLayout(
    schema={
        "date": "date",
        "ticker": "string",
        "version": "int",
        **dict.fromkeys(("from_feed_id", "to_feed_id", "deliveries"), "bigint"),
        **{name: LANDED_BAR[name] for name in MEASURES},
    },
    key=("ticker", "date", "version"),
    period=YEAR_PARTITION,
    dense=True,
)


def write_price_panel(prices: DataFrame, location: str) -> DataFrame:
    """Write one price per ticker and market day, and return the table."""
    return _rebuild(build_price_panel(prices), location, PRICE_PANEL)


def write_return_rollup(
    prices: DataFrame, securities: DataFrame, location: str
) -> DataFrame:
    """Write the return rollup for the performance dashboard, and return the table."""
    return _rebuild(roll_up_returns(prices, securities), location, RETURN_ROLLUP)


def write_economic_dashboard(observations: DataFrame, location: str) -> DataFrame:
    """Write the monthly metrics for the indicators dashboard, and return the table."""
    return _rebuild(
        build_indicator_dashboard(observations), location, ECONOMIC_DASHBOARD
    )


def write_bar_history(feed: DataFrame, location: str) -> DataFrame:
    """Write the full version history of each source bar, and return the table."""
    return _rebuild(build_bar_versions(feed), location, BAR_HISTORY)


def write_monthly_bars(prices: DataFrame, location: str) -> DataFrame:
    """Write one bar per ticker and month, partitioned by month, and return the table."""
    return _rebuild(resample_monthly_bars(prices), location, MONTHLY_BARS)


def refresh_months(prices: DataFrame, new_bars: DataFrame, location: str) -> DataFrame:
    """Overwrite the month partitions affected by `new_bars`, and return the table.

    `prices` must include `new_bars`. Each month is fully recomputed, so the refresh is idempotent.
    """
    table = ParquetTable(prices.sparkSession, location, MONTHLY_BARS)
    months = sorted(
        row.month for row in new_bars.select(month_start("date")).distinct().collect()
    )
    if months:
        # The range filter is redundant, but unlike the month filter it is pushed down to the scan.
        in_range = col("date").between(lit(months[0]), last_day(lit(months[-1])))
        affected_prices = prices.filter(in_range & trunc("date", "month").isin(months))
        table.overwrite_periods(resample_monthly_bars(affected_prices), months)
    log.info("Replaced %d months of %s", len(months), location)
    return table.read()


def _rebuild(df: DataFrame, location: str, layout: TableLayout) -> DataFrame:
    written = ParquetTable(df.sparkSession, location, layout).overwrite(df)
    log.info("Wrote %s", location)
    return written
