"""Compare source and stored coverage to plan each ticker's extraction start date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    when,
)

from barwright.config import RunWindow
from barwright.functions.bars import BAR_COLUMNS, is_complete
from barwright.functions.days import day_bit, day_block, count_distinct_days_in_block
from barwright.operators.extract import Universe, as_universe
from barwright.operators.ordering import OrderedGroups
from barwright.operators.skew import lookup_join
from barwright.schemas import require_columns

TICKERS_PER_REQUEST = 100


def compute_source_coverage(
    universe: Universe, feed: DataFrame, window: RunWindow
) -> DataFrame:
    """Return the date range and distinct day count of each universe ticker's complete bars."""
    block_stats = (
        feed.filter(window.covers() & is_complete())
        .groupBy("ticker", day_block("date"))
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            count_distinct_days_in_block("date").alias("days"),
        )
    )
    coverage = block_stats.groupBy("ticker").agg(
        F.min("first").alias("source_min_date"),
        F.max("last").alias("source_max_date"),
        F.sum("days").alias("source_days"),
    )
    tickers = as_universe(feed.sparkSession, universe).select("ticker")
    return tickers.join(coverage, "ticker", "left").fillna({"source_days": 0})


def compute_stored_coverage(stored: DataFrame) -> DataFrame:
    """Return each stored ticker's date range, bar count and days behind the latest stored date."""
    latest_date = stored.agg(F.max("date")).scalar()
    return (
        stored.groupBy("ticker")
        .agg(
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            count("*").alias("bars"),
        )
        .withColumn("days_behind", datediff(latest_date, "max_date"))
    )


def plan_start_dates(
    universe: Universe, feed: DataFrame, stored: DataFrame, window: RunWindow
) -> DataFrame:
    """Assign a `start_date` and a `reason` to each ticker in the universe.

    `new` tickers load their full history, as do `backfill` tickers, whose source data starts before
    their stored data. `incremental` and `no_source` tickers re-extract from their last stored date,
    which is safe because loading skips existing keys. `stored` needs only date and ticker.
    """
    stored_coverage = stored.selectExpr(
        "ticker", "date(date) AS min_date", "date(date) AS max_date"
    )
    return plan_from_coverage(
        universe, to_source_coverage_rows(feed, window), stored_coverage, window
    )


def to_source_coverage_rows(feed: DataFrame, window: RunWindow) -> DataFrame:
    """Return one source coverage row per complete bar, to be aggregated in the planning shuffle."""
    bars = require_columns(feed, BAR_COLUMNS, "The feed").filter(
        window.covers() & is_complete()
    )
    return bars.selectExpr("ticker", "date AS source_min_date")


def plan_from_coverage(
    universe: Universe,
    source_coverage: DataFrame,
    stored_coverage: DataFrame,
    window: RunWindow,
) -> DataFrame:
    """Build the same plan as `plan_start_dates` from coverage tables instead of bars.

    The inputs are shaped like the output of `compute_source_coverage` and
    `compute_stored_coverage`. Either may have several rows per ticker.
    """
    combined_coverage = (
        as_universe(source_coverage.sparkSession, universe)
        .selectExpr("ticker", "list_position", "true AS listed")
        .unionByName(
            source_coverage.select("ticker", "source_min_date"),
            allowMissingColumns=True,
        )
        .unionByName(
            stored_coverage.select("ticker", "min_date", "max_date"),
            allowMissingColumns=True,
        )
    )
    reason = (
        when(F.min("min_date").isNull(), "new")
        .when(F.min("source_min_date").isNull(), "no_source")
        .when(F.min("min_date") > F.min("source_min_date"), "backfill")
        .otherwise("incremental")
    )
    is_full_load = col("reason").isin("new", "backfill")
    start_date = when(is_full_load, lit(window.history_start)).otherwise(
        col("last_stored")
    )
    return (
        combined_coverage.groupBy("ticker")
        .agg(
            F.max("listed").alias("listed"),
            F.min("list_position").alias("list_position"),
            F.max("max_date").alias("last_stored"),
            reason.alias("reason"),
        )
        .filter("listed")
        .select("ticker", "list_position", start_date.alias("start_date"), "reason")
    )


def build_extraction_requests(
    plan: DataFrame, size: int = TICKERS_PER_REQUEST
) -> DataFrame:
    """Batch tickers that share a start date into requests of at most `size`, in list order."""
    ranked = OrderedGroups(("start_date",), ("list_position", "ticker")).rank(plan)
    request_no = expr(f"(position - 1) DIV {size} + 1 AS request_no")
    return ranked.groupBy("start_date", request_no).agg(
        count("*").alias("ticker_count"),
        expr("listagg(ticker, ',') WITHIN GROUP (ORDER BY position) AS tickers"),
    )


def build_extraction_groups(plan: DataFrame) -> DataFrame:
    """Return one row per start date, with its tickers as a comma-separated string in list order.

    The string grows with the group, so it is concatenated from separately sorted requests. If a
    group is too large for one value, use `build_extraction_requests` directly. Ingestion does not
    depend on either function.
    """
    return (
        build_extraction_requests(plan)
        .groupBy("start_date")
        .agg(
            F.sum("ticker_count").alias("ticker_count"),
            expr("listagg(tickers, ',') WITHIN GROUP (ORDER BY request_no) AS tickers"),
        )
    )


def filter_new_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose (date, ticker) key is not already stored.

    Duplicates are preserved, and null keys never match. An anti join would shuffle every stored
    key, so the keys are first compressed into bitmasks with one bit per key.
    """
    masks = stored.groupBy("ticker", day_block("date").alias("_block")).agg(
        bit_or(day_bit("date")).alias("_stored_days")
    )
    with_block = df.withColumn("_block", day_block("date"))
    return (
        lookup_join(with_block, masks, ["ticker", "_block"], "left")
        .filter(coalesce(day_bit("date").bitwiseAND(col("_stored_days")), lit(0)) == 0)
        .select(*df.columns)
    )
