"""Declared schemas of the landing tables, mapping column names to Spark SQL types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from barwright.functions.bars import PRICES

Schema = Mapping[str, str]

LANDED_BAR = {
    "date": "date",
    "ticker": "string",
    **dict.fromkeys(PRICES, "double"),
    "volume": "double",
}
STORED_BAR = {**LANDED_BAR, "volume": "bigint"}

# Timestamps are UTC values stored as timestamp_ntz, so no result depends on the session time zone.
SCHEMAS: Mapping[str, Schema] = {
    "price_feed": {
        "feed_id": "bigint",
        "download_id": "bigint",
        "fetched_at": "timestamp_ntz",
        **LANDED_BAR,
    },
    "downloads": {
        "download_id": "bigint",
        "requested_at": "timestamp_ntz",
        "start_date": "date",
        "end_date": "date",
        "tickers": "array<string>",
        "error_text": "string",
    },
    "feed_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "securities": {
        "ticker": "string",
        "list_position": "bigint",
        "active": "boolean",
        "security_name": "string",
        "asset_class": "string",
        "sector": "string",
        "peer_group_id": "bigint",
        "benchmark_ticker": "string",
        "profile_text": "string",
    },
    "corporate_actions": {
        "action_id": "bigint",
        "ticker": "string",
        "ex_date": "date",
        "action_type": "string",
        "amount": "double",
        "announced_at": "timestamp_ntz",
    },
    "portfolios": {
        "portfolio_id": "bigint",
        "portfolio_name": "string",
        "benchmark_ticker": "string",
        "targets": "array<struct<asset_class: string, weight: double>>",
    },
    "portfolio_trades": {
        "trade_id": "bigint",
        "portfolio_id": "bigint",
        "ticker": "string",
        "trade_date": "date",
        "quantity": "bigint",
        "price": "double",
        "booked_at": "timestamp_ntz",
    },
    "econ_observations": {
        "obs_id": "bigint",
        "series_code": "string",
        "obs_date": "date",
        "released_on": "date",
        "reading": "string",
    },
    "company_facts": {
        "fact_id": "bigint",
        "ticker": "string",
        "concept": "string",
        "period_end": "date",
        "amount": "double",
        "filed_on": "date",
        "footnote": "string",
    },
}


class MissingColumns(ValueError):
    """Raised when a source is missing required `columns`."""

    def __init__(self, source: str, columns: list[str]):
        self.columns = columns
        super().__init__(f"{source} lacks the columns {', '.join(columns)}")


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumns` listing all missing `columns`."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name.lower() not in present]:
        raise MissingColumns(source, missing)
    return df


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, since names derived from tickers can contain dots and dashes."""
    return "`" + name.replace("`", "``") + "`"
