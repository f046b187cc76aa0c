"""Company fundamentals and valuation ratios derived from filings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    expr,
    get,
    lag,
    lead,
    least,
    max_by,
    sort_array,
    struct,
    unix_date,
    when,
)

from barwright.analytics.prices import filter_valid_bars
from barwright.functions.days import month_start
from barwright.functions.numbers import is_finite

CONCEPTS = ("revenue", "net_income", "equity", "shares", "assets")
QUARTERS_PER_YEAR = 4

# Four consecutive quarter ends span about 275 days; a longer span indicates a missing quarter.
MAX_EARNINGS_SPAN_DAYS = 300


def quarterly_fundamentals(facts: DataFrame) -> DataFrame:
    """Pivot the latest filed amount of each standard concept into one row per company and quarter.

    `facts` must be unique on `fact_id`.
    """
    latest_facts = (
        facts.filter(col("concept").isin(*CONCEPTS) & is_finite("amount"))
        .groupBy("ticker", "period_end", "concept")
        .agg(
            max_by("amount", struct("filed_on", "fact_id")).alias("amount"),
            F.max("filed_on").alias("filed_on"),
            (count("*") - 1).alias("superseded"),
        )
    )
    return latest_facts.groupBy("ticker", "period_end").agg(
        *(
            expr(f"max(amount) FILTER (WHERE concept = '{name}') AS {name}")
            for name in CONCEPTS
        ),
        F.max("filed_on").alias("last_filed_on"),
        F.sum("superseded").alias("superseded"),
    )


def compute_valuation_ratios(prices: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute market cap, P/E and P/B at each month's last bar using point-in-time fundamentals."""
    month_end_prices = (
        filter_valid_bars(prices, "close")
        .groupBy("ticker", month_start("date"))
        .agg(F.max("date").alias("date"), max_by("close", "date").alias("close"))
    )
    point_in_time_facts = (
        month_end_prices.join(_with_validity_intervals(facts), "ticker")
        .filter("date >= filed_on AND (date < outdated_on OR outdated_on IS NULL)")
        .withColumn("quarter", when(col("concept") == "net_income", col("period_end")))
    )
    is_full_year = (count("quarter") == QUARTERS_PER_YEAR) & (
        datediff(F.max("quarter"), F.min("quarter")) <= MAX_EARNINGS_SPAN_DAYS
    )
    earnings = expr("sum(amount) FILTER (WHERE concept = 'net_income')")
    return (
        point_in_time_facts.groupBy("ticker", "month", "date")
        .agg(
            expr("max(close * amount) FILTER (WHERE concept = 'shares') AS market_cap"),
            expr("max(amount) FILTER (WHERE concept = 'equity') AS equity"),
            when(is_full_year, earnings).alias("earnings"),
        )
        .filter("market_cap > 0")
        .selectExpr(
            "ticker",
            "date",
            "market_cap",
            "if(earnings > 0, market_cap / earnings, NULL) AS price_to_earnings",
            "if(equity > 0, market_cap / equity, NULL) AS price_to_book",
        )
    )


def _with_validity_intervals(facts: DataFrame) -> DataFrame:
    """Add the validity interval [`filed_on`, `outdated_on`) to each fact used in valuations.

    A fact expires when it is restated or when enough newer quarters have been filed: one for shares
    and equity, four for net income. At most six facts per company are therefore valid on any date.
    """
    filings = (
        facts.filter(
            col("concept").isin("shares", "equity", "net_income") & is_finite("amount")
        )
        .groupBy("ticker", "concept", "period_end", "filed_on")
        .agg(max_by("amount", "fact_id").alias("amount"))
        .withColumn("age", -unix_date("period_end"))
    )
    concept_window = Window.partitionBy("ticker", "concept")
    filing_window = concept_window.orderBy("age", "filed_on")
    is_original = ~col("period_end").eqNullSafe(lag("period_end").over(filing_window))
    is_restated = col("period_end") == lead("period_end").over(filing_window)
    newer_quarters_window = concept_window.orderBy("age").rangeBetween(
        Window.unboundedPreceding, -1
    )
    newer_filing_dates = sort_array(
        collect_list("first_filed_on").over(newer_quarters_window)
    )
    lookback_quarters = when(
        col("concept") == "net_income", QUARTERS_PER_YEAR
    ).otherwise(1)
    return (
        filings.withColumn("first_filed_on", when(is_original, col("filed_on")))
        .withColumn(
            "restated_on", when(is_restated, lead("filed_on").over(filing_window))
        )
        .withColumn(
            "outdated_on",
            least("restated_on", get(newer_filing_dates, lookback_quarters - 1)),
        )
        .filter("filed_on < outdated_on OR outdated_on IS NULL")
    )
