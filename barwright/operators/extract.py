"""Extract landed bars by ticker and date range."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, mode

from barwright.config import RunWindow
from barwright.functions.bars import BAR_COLUMNS, nan_as_null
from barwright.operators.ordering import rank_all
from barwright.operators.skew import lookup_join
from barwright.runtime.literals import literal_frame
from barwright.runtime.sizing import fits_broadcast, is_small_input

# A DataFrame with one row per `ticker` and an optional `list_position`, or symbols in list order.
Universe = DataFrame | Iterable[str]


def as_universe(spark: SparkSession, tickers: Universe) -> DataFrame:
    """Convert the universe to a DataFrame with `ticker` and `list_position`.

    Duplicate symbols in a list keep their first occurrence. A DataFrame without `list_position`
    is ranked by ticker.
    """
    if isinstance(tickers, DataFrame):
        if "list_position" in tickers.columns:
            return tickers
        return rank_all(tickers.select("ticker").distinct(), "ticker").selectExpr(
            "ticker", "position AS list_position"
        )
    symbols = [tickers] if isinstance(tickers, str) else dict.fromkeys(tickers)
    records = (
        {"ticker": name, "list_position": i} for i, name in enumerate(symbols, start=1)
    )
    return literal_frame(
        spark, records, {"ticker": "string", "list_position": "bigint"}
    )


def extract_window(feed: DataFrame, tickers: Universe, window: RunWindow) -> DataFrame:
    """Return the tickers' raw feed rows within the window, with NaN replaced by null."""
    requested_tickers = as_universe(feed.sparkSession, tickers).select("ticker")
    window_rows = feed.filter(window.covers()).select("feed_id", *BAR_COLUMNS)
    matched = lookup_join(window_rows, requested_tickers, ["ticker"], "left_semi")
    return matched.withColumns(nan_as_null()).select(*window_rows.columns)


def extract_from_start_dates(
    df: DataFrame, plan: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each planned ticker's rows on or after its `start_date`.

    The result includes `start_date` and `extra_cols` from the plan. Joining a plan that is too
    large to broadcast would shuffle the full history only to discard most of it. Since most tickers
    share a start date, older rows are joined only to the few tickers that start earlier.
    """
    start_dates = plan.select("ticker", "start_date", *extra_cols)
    if is_small_input(df) or fits_broadcast(start_dates):
        return lookup_join(df, start_dates, ["ticker"]).filter("date >= start_date")
    most_common_start = lit(start_dates.agg(mode("start_date")).first()[0])
    early_starts = start_dates.filter(col("start_date") < most_common_start)
    recent = lookup_join(
        df.filter(col("date") >= most_common_start), start_dates, ["ticker"]
    )
    older = lookup_join(
        df.filter(col("date") < most_common_start), early_starts, ["ticker"]
    )
    return recent.unionByName(older).filter("date >= start_date")
