"""Star schema: a daily price fact table with security and date dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, xxhash64

from barwright.analytics.prices import UNKNOWN
from barwright.functions.bars import MEASURES
from barwright.functions.days import month_start
from barwright.operators.integrity import (
    check_unique,
    require_tests_pass,
    check_referential_integrity,
)
from barwright.schemas import STORED_BAR
from barwright.tables.parquet import TableLayout, ParquetTable, TimePartition

SECURITY_DIMENSION = TableLayout(
    schema={
        "security_key": "bigint",
        "ticker": "string",
        "listed": "boolean",
        "active": "boolean",
        "security_name": "string",
        "asset_class": "string",
        "sector": "string",
    },
    key=("security_key",),
)
DATE_DIMENSION = TableLayout(
    schema={
        "date_key": "int",
        "date": "date",
        "year": "int",
        "quarter": "int",
        "month": "date",
        "is_market_day": "boolean",
        "is_month_end": "boolean",
    },
    key=("date_key",),
)
PRICE_FACT = TableLayout(
    schema={
        "security_key": "bigint",
        "date_key": "int",
        **{m: STORED_BAR[m] for m in MEASURES},
    },
    key=("security_key", "date_key"),
    period=TimePartition("year", "date_key DIV 10000"),
    dense=True,
)


@dataclass(frozen=True)
class StarSchema:
    """The persisted dimension and fact tables."""

    securities: DataFrame
    dates: DataFrame
    facts: DataFrame

    def joined(self) -> DataFrame:
        """Join the fact table to both dimensions."""
        return self.facts.join(self.dates, "date_key").join(
            self.securities, "security_key"
        )


def build_star(prices: DataFrame, securities: DataFrame, location: str) -> StarSchema:
    """Write the star schema under `location`, publishing facts only if all key checks pass.

    Both surrogate keys are derived from the bar itself, so they are stable across builds and the
    fact table needs no join. The uniqueness check catches ticker hash collisions.
    """

    def get_table(name: str, layout: TableLayout) -> ParquetTable:
        return ParquetTable(prices.sparkSession, f"{location}/{name}", layout)

    dim_security = get_table("dim_security", SECURITY_DIMENSION).overwrite(
        _build_security_dimension(prices, securities)
    )
    dim_date = get_table("dim_date", DATE_DIMENSION).overwrite(
        _build_date_dimension(prices)
    )

    def check_keys(facts: DataFrame) -> None:
        require_tests_pass(
            check_unique("security_key_unique", dim_security, "security_key"),
            check_unique("date_key_unique", dim_date, "date_key"),
            check_referential_integrity(
                {"fact_security": facts}, dim_security, "security_key"
            ),
            check_referential_integrity({"fact_date": facts}, dim_date, "date_key"),
        )

    fact_table = get_table("fact_daily_price", PRICE_FACT)
    fact_table.overwrite(
        prices.select(_security_key(), _date_key(), *MEASURES), check=check_keys
    )
    return StarSchema(dim_security, dim_date, fact_table.read())


def _build_security_dimension(prices: DataFrame, securities: DataFrame) -> DataFrame:
    return (
        securities.withColumn("listed", lit(True))
        .join(prices.select("ticker").distinct(), "ticker", "full")
        .fillna({"listed": False, "active": False, "asset_class": UNKNOWN})
        .select("*", _security_key())
    )


def _build_date_dimension(prices: DataFrame) -> DataFrame:
    market_days = prices.select("date").distinct().withColumn("market_day", col("date"))
    month_ends = market_days.groupBy(month_start("date")).agg(
        F.max("date").alias("month_end")
    )
    return (
        market_days.agg(sequence(F.min("date"), F.max("date")).alias("dates"))
        .select(explode("dates").alias("date"))
        .select("date", month_start("date"), _date_key())
        .join(market_days, "date", "left")
        .join(month_ends, "month", "left")
        .selectExpr(
            "*",
            "year(date) AS year",
            "quarter(date) AS quarter",
            "date <=> market_day AS is_market_day",
            "date <=> month_end AS is_month_end",
        )
    )


def _security_key() -> Column:
    return xxhash64("ticker").alias("security_key")


def _date_key() -> Column:
    return expr("year(date) * 10000 + month(date) * 100 + day(date) AS date_key")
