"""Helpers for building small synthetic rows and tables in tests."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barwright.config import RunWindow
from barwright.runtime.literals import literal_frame
from barwright.schemas import SCHEMAS, STORED_BAR, Schema
from barwright.tables.parquet import ParquetTable

RUN_WINDOW = RunWindow(date(2020, 1, 1), date(2023, 1, 3))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    SCHEMAS["portfolios"]["targets"]: pa.list_(
        pa.struct({"asset_class": pa.string(), "weight": pa.float64()})
    ),
}


def make_date(day_offset: int) -> date:
    return date(2021, 1, 1) + timedelta(days=day_offset)


def make_bar(
    ticker: str | None,
    date_or_offset: int | date | None,
    price: float = 10.0,
    **overrides
) -> dict:
    """Build a valid bar around `price` for a date or day offset; `overrides` may make it invalid."""
    prices = {"open": price, "high": price * 1.25, "low": price * 0.75, "close": price}
    bar_date = (
        make_date(date_or_offset) if isinstance(date_or_offset, int) else date_or_offset
    )
    return {
        "date": bar_date,
        "ticker": ticker,
        **prices,
        "adj_close": price,
        "volume": 100,
        **overrides,
    }


def landed(bars: Iterable[dict]) -> list[dict]:
    """Convert bars to feed rows, defaulting to sequential feed IDs and shared download metadata."""
    defaults = {"download_id": 1, "fetched_at": datetime(2022, 12, 1, 22)}
    return [{"feed_id": 2**33 + i, **defaults, **row} for i, row in enumerate(bars)]


def make_feed_df(spark: SparkSession, *bars: dict) -> DataFrame:
    return make_table_df(spark, "price_feed", landed(bars))


def make_prices_df(spark: SparkSession, *bars: dict) -> DataFrame:
    return literal_frame(spark, bars, STORED_BAR)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return literal_frame(spark, rows, SCHEMAS[table_name])


def make_price_history(
    ticker: str, closes: Iterable[float], first_day: int = 0
) -> list[dict]:
    return [
        make_bar(ticker, day_offset, float(close))
        for day_offset, close in enumerate(closes, first_day)
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def write_parquet(path: Path, rows: Iterable[dict], schema: Schema) -> None:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def corrupt_files(table: ParquetTable) -> None:
    """Overwrite a table's data files with invalid Parquet so that any job reading them fails."""
    for file in Path(table.location, "_data").rglob("*.parquet"):
        file.write_text("this is not Parquet")
