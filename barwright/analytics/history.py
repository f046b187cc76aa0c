"""Gap detection, stale price detection, forward filling and resampling for price histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from barwright.analytics.prices import ticker_window, cumulative_window
from barwright.functions.bars import PRICES
from barwright.functions.days import month_start
from barwright.functions.numbers import is_finite, is_finite_positive
from barwright.operators.calendar import MarketCalendar

MIN_STALE_BARS = 5


def find_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of missing market days between each ticker's consecutive stored bars."""
    calendar = MarketCalendar.of(prices)
    day, next_day = col("day"), col("next_day")
    return (
        prices.select("ticker", calendar.day_of("date").alias("day"))
        .withColumn("next_day", lead("day").over(ticker_window("day")))
        .filter(next_day > day + 1)
        .select(
            "ticker",
            calendar.date_of(day + 1).alias("gap_start"),
            calendar.date_of(next_day - 1).alias("gap_end"),
            (next_day - day - 1).cast("bigint").alias("missing_days"),
        )
    )


def find_stale_runs(prices: DataFrame, min_bars: int = MIN_STALE_BARS) -> DataFrame:
    """Find runs of consecutive bars with an identical close, indicating a halt or a stale feed."""
    close_changed = ~col("close").eqNullSafe(lag("close").over(ticker_window()))
    return (
        prices.filter(is_finite("close"))
        .withColumn("moved_on", when(close_changed, col("date")))
        .withColumn(
            "run_start", F.max("moved_on").over(cumulative_window(ticker_window()))
        )
        .groupBy("ticker", "run_start")
        .agg(
            F.max("date").alias("run_end"),
            F.max("close").alias("close"),
            count("*").alias("bars"),
            expr("count_if(volume = 0) AS zero_volume_bars"),
        )
        .filter(col("bars") >= min_bars)
    )


def build_price_panel(prices: DataFrame) -> DataFrame:
    """Forward-fill prices to one row per market day from each ticker's first bar to its last."""
    calendar = MarketCalendar.of(prices)
    days_to_fill = coalesce(lead("day").over(ticker_window()) - col("day") - 1, lit(0))
    return (
        prices.filter(is_finite_positive("close") & is_finite_positive("adj_close"))
        .withColumn("day", calendar.day_of("date"))
        .withColumn("days_to_carry", days_to_fill)
        .withColumn("days_carried", explode(sequence(lit(0), "days_to_carry")))
        .select(
            "ticker",
            calendar.date_of(col("day") + col("days_carried")).alias("date"),
            col("date").alias("price_date"),
            "close",
            "adj_close",
            "days_carried",
        )
    )


def resample_monthly_bars(prices: DataFrame) -> DataFrame:
    """Resample daily bars to one per ticker and calendar month, skipping any with non-finite prices."""
    for price_col in PRICES:
        prices = prices.filter(is_finite(price_col))
    return prices.groupBy("ticker", month_start("date")).agg(
        min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "date").alias("close"),
        max_by("adj_close", "date").alias("adj_close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bars"),
    )
