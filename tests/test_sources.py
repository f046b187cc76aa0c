"""A source with an invalid schema must raise an error instead of appearing empty."""

from datetime import datetime

import pytest

from barwright.operators.coverage import plan_start_dates
from barwright.plans.source_checks import (
    REJECTED_HEADERS,
    validate_file_headers,
    require_source_columns,
)
from barwright.plans.transform import transform_downloads, transform_wide_frame
from barwright.schemas import MissingColumns
from barwright.sources.landed import read_landed, stream_landed
from barwright.tables.parquet import ParquetTable
from tests.rows import RUN_WINDOW, make_bar, make_feed_df, make_table_df, values

# Synthetic CSV downloads.
CSV_BODIES = [
    "Price,Volume,Adj Close,Close,Low,High,Open,Open,Z,Dividends,Z,\r\n\n"
    "Ticker,A,A,A,A,A,A,B,A,C,A,D\nDate",
    "Price,Open,Low,close,Volume,High\nTicker,A,A,A,A,\nDate,,,,,\n2021-01-04,1,1,1,1,1",
    None,
]


@pytest.fixture
def files(spark):
    landed_at = datetime(2021, 1, 5)
    rows = (
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "landed_at": landed_at,
            "body": body,
        }
        for file_id, body in enumerate(CSV_BODIES)
    )
    return make_table_df(spark, "feed_files", rows)


def test_error_lists_all_missing_columns(spark, store, tmp_path):
    invalid_feed = (
        make_feed_df(spark, make_bar("A", 0))
        .withColumnRenamed("adj_close", "adjusted")
        .drop("low")
    )
    invalid_feed.write.parquet(location := str(tmp_path / "feed"))
    for operation in (
        lambda: read_landed(spark, "price_feed", location),
        lambda: stream_landed(spark, "price_feed", location),
        lambda: require_source_columns(invalid_feed),
        lambda: transform_downloads(invalid_feed),
        lambda: plan_start_dates(["A"], invalid_feed, store.read(), RUN_WINDOW),
    ):
        with pytest.raises(MissingColumns, match="lacks the columns low, adj_close$"):
            operation()


def test_wide_frame_requires_all_measures(spark):
    column_exprs = (
        f"1 AS {measure}__a" for measure in ("open", "high", "low", "close", "volume")
    )
    with pytest.raises(MissingColumns, match="lacks the columns Adj Close$"):
        transform_wide_frame(
            spark.range(1).selectExpr("current_date() AS date", *column_exprs)
        )


def test_accepts_extra_and_reordered_columns(spark, tmp_path):
    feed = make_feed_df(spark, make_bar("A", 0))
    reordered_feed = feed.selectExpr("1 AS extra", *reversed(feed.columns))
    reordered_feed.write.parquet(location := str(tmp_path / "feed"))
    require_source_columns(reordered_feed)
    assert values(read_landed(spark, "price_feed", location)) == values(feed)


def test_rejected_files_are_recorded_once(spark, files, tmp_path):
    rejects = ParquetTable(spark, str(tmp_path / "refused"), REJECTED_HEADERS)
    for _ in range(2):
        assert values(
            validate_file_headers(files, rejects.location).drop(
                "file_name", "landed_at"
            )
        ) == [
            (0, "accepted", "", "Dividends,Z", 2),
            (1, "refused", "High,Close,Adj Close", "close", 1),
            (2, "no_header", None, None, None),
        ]
        rejected_rows = values(rejects.read(), "file_id", "missing_measures")
        assert rejected_rows == [(1, "High,Close,Adj Close"), (2, None)]


def test_file_validation_error_lists_missing_measures(files):
    require_source_columns(files.filter("file_id = 0"))
    with pytest.raises(
        MissingColumns, match="1.csv lacks the columns High, Close, Adj Close$"
    ):
        require_source_columns(files.filter("file_id = 1"))
