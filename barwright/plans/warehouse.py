"""End-to-end pipeline: ingest three sources, then build and validate the monthly security mart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, max_by, struct

from barwright.analytics.economy import POLICY_RATE
from barwright.analytics.prices import (
    ticker_window,
    get_month_end_prices,
    filter_valid_bars,
)
from barwright.config import RunWindow
from barwright.functions.days import month_start, value_at_month_offset
from barwright.functions.numbers import relative_change
from barwright.operators.extract import Universe
from barwright.operators.integrity import check_unique, require_tests_pass
from barwright.plans.ingest import attempt_ingest
from barwright.plans.releases import FUNDAMENTALS, INDICATORS, merge_releases
from barwright.tables.parquet import TableLayout, ParquetTable
from barwright.tables.price_store import PriceStore

SECURITY_MART = TableLayout(
    schema={
        "ticker": "string",
        "month": "date",
        "bars": "bigint",
        "monthly_return": "double",
        "policy_rate": "double",
        "period_end": "date",
        "revenue": "double",
        "net_income": "double",
    },
    key=("ticker", "month"),
    dense=True,
)


@dataclass(frozen=True)
class Warehouse:
    """A price store and a directory for the other warehouse tables.

    The tables are registered as the session views `raw_market_prices`, `economic_indicators`,
    `company_fundamentals` and `security_mart`, each prefixed with `prefix`.
    """

    store: PriceStore
    folder: str
    prefix: str = ""

    def refresh(
        self,
        universe: Universe,
        feed: DataFrame,
        observations: DataFrame,
        facts: DataFrame,
        window: RunWindow,
    ) -> DataFrame:
        """Load all three sources, then build, validate, publish and return the mart.

        A rejected ticker group is logged and the run continues. A failed integrity check raises
        `IntegrityError` and leaves the previous mart in place. Reruns are idempotent.
        """
        spark = self.store.spark

        def register_view(table: ParquetTable, name: str) -> DataFrame:
            table.expose(self.prefix + name)
            return spark.table(self.prefix + name)

        attempt_ingest(universe, feed, self.store, window)
        prices = register_view(self.store, "raw_market_prices")
        indicators, fundamentals = (
            register_view(merge_releases(dataset, df, f"{self.folder}/{name}"), name)
            for dataset, df, name in (
                (INDICATORS, observations, "economic_indicators"),
                (FUNDAMENTALS, facts, "company_fundamentals"),
            )
        )
        mart = ParquetTable(spark, f"{self.folder}/security_mart", SECURITY_MART)
        mart_df = security_months(prices, indicators, fundamentals)
        mart.overwrite(mart_df, check=lambda written: _validate_mart(written, prices))
        return register_view(mart, "security_mart")


def security_months(
    prices: DataFrame, indicators: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Build monthly rows per ticker, with the latest policy rate and quarter as of month end."""
    latest_rate = max_by("reading", "obs_date").alias("reading")
    policy_rates = indicators.filter(col("series_code") == POLICY_RATE)
    # All rows share one array of rates, whose size is bounded by the number of months.
    monthly_rates = policy_rates.groupBy(month_start("obs_date")).agg(latest_rate)
    all_rates = monthly_rates.agg(collect_list(struct("month", "reading"))).scalar()
    quarter = struct("period_end", "revenue", "net_income").alias("quarter")
    quarters = fundamentals.select("ticker", month_start("period_end"), quarter)
    return (
        get_month_end_prices(prices)
        .unionByName(quarters, allowMissingColumns=True)
        .withColumn("quarter", F.max("quarter").over(ticker_window("month")))
        .filter("bars IS NOT NULL")
        .withColumn(
            "monthly_return",
            relative_change(
                "adj_close", value_at_month_offset("adj_close", -1, "ticker")
            ),
        )
        .withColumn("rates", all_rates)
        .selectExpr(
            "ticker",
            "month",
            "bars",
            "monthly_return",
            "array_max(filter(rates, rate -> rate.month <= month)).reading AS policy_rate",
            "quarter.*",
        )
    )


def _validate_mart(mart: DataFrame, prices: DataFrame) -> None:
    """Check key uniqueness and reconcile the monthly bar counts with the valid source bars."""
    keys = mart.select(struct(*SECURITY_MART.key).alias("key"))
    reconciliation = mart.select("bars").union(
        filter_valid_bars(prices).select(lit(-1))
    )
    require_tests_pass(
        check_unique("mart_key_unique", keys, "key"),
        reconciliation.selectExpr(
            "'mart_bar_total' AS test_name", "abs(nvl(sum(bars), 0)) AS failures"
        ),
    )
