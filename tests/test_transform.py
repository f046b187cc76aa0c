import logging
import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException

from barwright.config import RunWindow
from barwright.functions.bars import MEASURES
from barwright.operators.extract import extract_window
from barwright.operators.normalize import (
    filter_complete_bars,
    normalize_batches,
    with_integer_volume,
)
from barwright.operators.reshape import wide_to_long
from barwright.plans.transform import transform_wide_frame, transform_wide_pulls
from barwright.queries.ingestion import normalize_wide_feed, reshape_feed_files
from barwright.runtime.literals import literal_frame
from barwright.schemas import STORED_BAR
from barwright.sources.landed import read_landed
from tests.rows import make_bar, make_date, make_feed_df, values


def test_window_includes_start_and_excludes_end(spark):
    ticker_bars = [make_bar("A", day, adj_close=9.0) for day in range(4)]
    feed = make_feed_df(spark, *ticker_bars, make_bar("a", 1), make_bar(None, 1))
    extracted_df = extract_window(
        feed, ["A", "A", "B"], RunWindow(make_date(1), make_date(3))
    )
    assert values(extracted_df, "date", "close", "adj_close") == [
        (make_date(1), 10, 9),
        (make_date(2), 10, 9),
    ]


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_landed(spark, "price_feed", str(tmp_path / "absent"))


def test_rounding_ties_are_resolved_on_scaled_double(spark):
    feed = make_feed_df(
        spark, make_bar("A", 0, close=100.1234565), make_bar("A", 1, close=257.9819295)
    )
    assert values(filter_complete_bars(feed), "close") == [(100.123456,), (257.981929,)]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-(10**9), 10**9), min_size=50, max_size=200))
def test_rounding_to_six_decimals_matches_numpy(spark, millionths):
    midpoints = [(n + 0.5) / 1e6 for n in millionths]
    bars = filter_complete_bars(
        make_feed_df(
            spark, *(make_bar("A", 0, close=midpoint) for midpoint in midpoints)
        )
    )
    assert values(bars, "close") == [
        (price,) for price in sorted(np.round(midpoints, 6))
    ]


def test_fractional_volume_rejects_batch_unless_row_is_incomplete(spark):
    feed = make_feed_df(
        spark,
        make_bar("A", 0, download_id=1, volume=1.5),
        make_bar("A", 1, download_id=1),
        make_bar("B", 0, download_id=2, volume=1.5, open=math.nan),
        make_bar("B", 1, download_id=2, volume=-(2.0**63)),
    )
    normalized = normalize_batches(feed, "download_id")
    assert values(normalized.refused) == [(1,)]
    assert values(normalized.bars, "ticker", "volume") == [("B", -(2**63))]


@pytest.mark.parametrize("volume", [1.5, 2.0**63, math.inf])
def test_lossy_volume_cast_raises(spark, volume):
    with pytest.raises(PySparkException, match="not a 64-bit integer"):
        with_integer_volume(
            make_feed_df(spark, make_bar("A", 0, volume=volume))
        ).collect()


def test_wide_to_long_accepts_source_labels(spark):
    cells = {
        "Adj Close__BRK.B": 2.0,
        "Close__BRK.B": 3.0,
        "Dividends__BRK.B": 9.0,
        "Low__X": None,
    }
    schema = {"Date": "string", **dict.fromkeys(cells, "double")}
    wide_df = literal_frame(spark, [{"Date": "2020-01-02 23:00:00", **cells}], schema)
    assert values(wide_to_long(wide_df)) == [
        (date(2020, 1, 2), "BRK.B", None, None, None, 3.0, 2.0, None),
        (date(2020, 1, 2), "X", None, None, None, None, None, None),
    ]


def test_wide_to_long_preserves_special_characters_in_tickers(spark):
    tickers = ["A'B", "A\\N", "A__B", "A`B"]
    schema = {"date": "date", **{f"close__{ticker}": "double" for ticker in tickers}}
    long_df = wide_to_long(literal_frame(spark, [{"date": make_date(0)}], schema))
    assert values(long_df, "ticker") == [(ticker,) for ticker in tickers]


def test_wide_download_is_transformed_to_stored_bar_schema(spark):
    labels = ("Volume", "Close", "Adj Close", "High", "Low", "Open")
    cells = {f"{label}__A": i + 4e-7 * (i > 0) for i, label in enumerate(labels)}
    rows = [
        {"Date": make_date(0), **cells},
        {"Date": make_date(1), **cells, "Low__A": math.nan},
    ]
    wide_df = literal_frame(
        spark, rows, {"Date": "date", **dict.fromkeys(cells, "double")}
    )
    bars = transform_wide_frame(wide_df)
    assert dict(bars.dtypes) == STORED_BAR
    assert values(bars) == [(make_date(0), "A", 5, 3, 4, 1, 2, 0)]


def test_wide_feed_normalization_ignores_session_time_zone(spark, odd_market, set_conf):
    utc_rows = values(normalize_wide_feed(spark, odd_market))
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    assert values(normalize_wide_feed(spark, odd_market)) == utc_rows


def test_rows_with_multiple_missing_values_are_counted_once(spark, caplog):
    caplog.set_level(logging.INFO, "barwright")
    cells = {f"{measure}__{ticker}": 1.0 for measure in MEASURES for ticker in "AB"}
    complete_row = {"pull_id": 1, "date": make_date(0), **cells}
    rows = [
        complete_row,
        complete_row | {"low__A": None, "high__A": math.nan},
        complete_row | {"date": None},
    ]
    schema = {"pull_id": "bigint", "date": "date", **dict.fromkeys(cells, "double")}
    transform_wide_pulls(literal_frame(spark, rows, schema))
    assert caplog.messages == ["Dropped 3 incomplete rows", "Kept 3 rows of 2 tickers"]


def test_logs_row_count_and_rejected_inputs(spark, odd_market, caplog):
    caplog.set_level(logging.INFO, "barwright")
    row_count = normalize_wide_feed(spark, odd_market).count()
    reshape_feed_files(spark, odd_market)
    assert f"Kept {row_count} rows of 3 tickers" in caplog.text
    assert "Pulls refused" in caplog.text
    assert "valid header: {'0.csv', '1.csv', '2.csv', '5.csv', '6.csv'}" in caplog.text
