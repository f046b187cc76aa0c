"""Test that every rejected or missing value is reported, regardless of how many there are."""

import re
from datetime import datetime

import pytest

from barwright.functions.bars import MEASURES
from barwright.operators.quality import BatchRejected, require_valid
from barwright.queries.catalog import QUERIES
from barwright.runtime.reporting import REPORT_FOLDER_SETTING
from barwright.schemas import SCHEMAS
from tests.rows import make_bar, make_feed_df, landed, values, write_parquet

NUMBERS = list(range(1000))
TICKERS = [f"T{n:04}" for n in NUMBERS]
NOON = datetime(2021, 1, 4, 12)

WIDE_FEED_VALUES = {f"{measure}__a": 1.5 for measure in MEASURES}
WIDE_FEED_SCHEMA = {
    "pull_id": "bigint",
    "date": "timestamp_ntz",
    **dict.fromkeys(WIDE_FEED_VALUES, "double"),
}
MISSING_TICKER_TABLES = {
    "price_feed": [],
    "securities": [
        {"ticker": ticker, "list_position": 1, "active": True} for ticker in TICKERS
    ],
}

# Maps each query name to its input tables and the values it is expected to report.
CASES = {
    "normalize_price_feed": (
        {
            "price_feed": landed(
                make_bar("A", 0, volume=0.5, download_id=n) for n in NUMBERS
            )
        },
        NUMBERS,
    ),
    "normalize_wide_feed": (
        {
            "wide_feed": [
                {"pull_id": n, "date": NOON, **WIDE_FEED_VALUES} for n in NUMBERS
            ]
        },
        NUMBERS,
    ),
    "reshape_feed_files": (
        {
            "feed_files": [
                {"file_id": n, "file_name": name} for n, name in enumerate(TICKERS)
            ]
        },
        TICKERS,
    ),
    "ingest_with_quarantine": (MISSING_TICKER_TABLES, TICKERS),
    "validate_price_batch": (MISSING_TICKER_TABLES, TICKERS),
    "ingest_run_report": (MISSING_TICKER_TABLES, TICKERS),
}


def read_reported_values(spark, message: str) -> list:
    (report_path,) = re.findall(r"\(1000 in all, listed in (\S+)\)", message)
    return [value for (value,) in values(spark.read.parquet(report_path))]


@pytest.mark.parametrize("name", CASES)
def test_log_message_points_to_complete_report(spark, tmp_path, caplog, name):
    tables, expected = CASES[name]
    for table, rows in tables.items():
        write_parquet(
            tmp_path / f"{table}.parquet", rows, SCHEMAS.get(table, WIDE_FEED_SCHEMA)
        )
    QUERIES[name](spark, str(tmp_path))
    assert read_reported_values(spark, caplog.text) == expected


def test_error_points_to_missing_tickers_report_in_configured_folder(
    spark, tmp_path, set_conf
):
    set_conf(REPORT_FOLDER_SETTING, tmp_path)
    with pytest.raises(BatchRejected, match=re.escape(str(tmp_path))) as exc_info:
        require_valid(make_feed_df(spark), TICKERS)
    assert read_reported_values(spark, str(exc_info.value)) == TICKERS
    assert values(exc_info.value.missing_tickers) == [(ticker,) for ticker in TICKERS]
