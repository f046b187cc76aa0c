import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.operators.quality import BatchRejected
from barwright.plans.ingest import attempt_ingest, ingest
from barwright.plans.load import LoadReport, load_bars
from barwright.plans.quarantine import QUARANTINE, ingest_or_quarantine
from barwright.plans.replay import replay
from barwright.plans.wide_files import REJECTED_FILES, ingest_files
from barwright.queries.ingestion import ingest_restart
from barwright.queries.statements import statement
from barwright.sources.wide import read_csv_folder
from barwright.tables.coverage import CoverageTable
from barwright.tables.parquet import ParquetTable
from barwright.tables.price_store import PriceStore
from tests.comparison import connect
from tests.rows import (
    RUN_WINDOW,
    make_bar,
    make_date,
    make_feed_df,
    make_prices_df,
    corrupt_files,
    make_table_df,
    values,
)


def test_ingest_inserts_new_bars_and_is_idempotent(spark, store):
    store.append(make_prices_df(spark, make_bar("A", 0), make_bar("A", 2)))
    feed = make_feed_df(
        spark,
        *(make_bar("A", n, 20.0) for n in range(4)),
        make_bar("A", 3, 30.00000049),
        make_bar("A", 3, 40.0, volume=None),
    )
    (group,) = ingest(["A"], feed, store, RUN_WINDOW).groups
    assert (group.rows_dropped, group.rows_offered, group.rows_inserted) == (1, 2, 1)
    expected = [(make_date(0), 10.0), (make_date(2), 10.0), (make_date(3), 30.0)]
    assert values(store.read(), "date", "close") == expected
    assert ingest(["A"], feed, store, RUN_WINDOW).rows_inserted == 0
    assert values(store.read(), "date", "close") == expected


def test_ingest_with_coverage_reads_old_files_only_for_backfill(spark, store, tmp_path):
    coverage = CoverageTable(spark, str(tmp_path / "coverage"))
    store.append(make_prices_df(spark, make_bar("A", 1), make_bar("A", 2)))
    coverage.follow(store)
    corrupt_files(store)
    for last_day, expected_inserted in ((3, 3), (4, 2)):
        feed = make_feed_df(
            spark, *(make_bar(t, n) for t in "AB" for n in range(2, last_day + 1))
        )
        assert (
            ingest(["A", "B"], feed, store, RUN_WINDOW, coverage).rows_inserted
            == expected_inserted
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest(
            ["A"],
            make_feed_df(spark, make_bar("A", 0), make_bar("A", 1)),
            store,
            RUN_WINDOW,
            coverage,
        )


def test_rejected_group_aborts_run_without_rolling_back_earlier_groups(spark, store):
    store.append(
        make_prices_df(spark, make_bar("C", 2), make_bar("B", 1), make_bar("A", 0))
    )
    feed = make_feed_df(
        spark, make_bar("C", 5), make_bar("B", 5, low=4e-7), make_bar("A", 5)
    )
    with pytest.raises(BatchRejected, match="invalid low prices"):
        ingest(["C", "B", "A"], feed, store, RUN_WINDOW)
    assert values(store.read(), "ticker") == [("A",), ("B",), ("C",), ("C",)]
    report = attempt_ingest(["C", "B", "A"], feed, store, RUN_WINDOW)
    outcomes = [(group.status, group.failed_rule) for group in report.groups]
    assert outcomes == [("loaded", None), ("rejected", 15), ("skipped", None)]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"volume": 0.5, "high": 1.0}, "64-bit integer"),
        ({"open": None}, "Missing tickers: {'B'}"),
    ],
)
def test_rejected_first_load_creates_no_table(spark, store, fault, message):
    with pytest.raises(BatchRejected, match=message):
        ingest(
            ["A", "B"],
            make_feed_df(spark, make_bar("A", 0), make_bar("B", 0, **fault)),
            store,
            RUN_WINDOW,
        )
    assert not store.exists()


KEYS = st.tuples(st.sampled_from("ABC"), st.integers(0, 4))
BAR_OVERRIDES = st.sampled_from([{}] * 10 + [{"low": -1.0}, {"open": None}])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.permutations("ABC"),
    st.sets(KEYS),
    st.lists(st.tuples(KEYS, BAR_OVERRIDES), min_size=12),
)
def test_single_pass_matches_sequential_group_loads(
    spark, tmp_path_factory, universe, stored_keys, feed_specs
):
    stored = {key: make_bar(*key) for key in stored_keys}
    feed_rows = [
        (key, make_bar(*key, 20.0 + n, **overrides))
        for n, (key, overrides) in enumerate(feed_specs)
    ]
    store = PriceStore(spark, str(tmp_path_factory.mktemp("store")))
    store.append(make_prices_df(spark, *stored.values()))
    attempt_ingest(
        universe, make_feed_df(spark, *(row for _, row in feed_rows)), store, RUN_WINDOW
    )

    source = {key: row for key, row in feed_rows if row["open"] is not None}
    start_days = {}
    for ticker in universe:
        stored_days, source_days = (
            [n for t, n in keys if t == ticker] for keys in (stored, source)
        )
        start_days[ticker] = (
            max(stored_days)
            if stored_days and min(stored_days) == min(stored_days + source_days)
            else -1
        )
    for start in dict.fromkeys(start_days.values()):
        batch = {
            (t, n): row for (t, n), row in source.items() if start_days[t] == start <= n
        }
        has_all_tickers = {t for t, _ in batch} == {
            t for t in universe if start_days[t] == start
        }
        if not has_all_tickers or any(row["low"] < 0 for row in batch.values()):
            break
        stored = batch | stored
    assert values(store.read()) == values(make_prices_df(spark, *stored.values()))


def test_restarted_run_matches_uninterrupted_run(spark, market):
    rows = ingest_restart(spark, market).collect()
    first, second, third = (
        {r.ticker: r for r in rows if r.attempt == n} for n in (1, 2, 3)
    )
    sql = connect(market).sql
    count_query = "SELECT ticker, count(*) FROM ({}) GROUP BY ALL"
    counts_before = dict(sql(count_query.format("FROM raw_market_prices")).fetchall())
    counts_after = dict(
        sql(count_query.format(statement("ingest_market_prices"))).fetchall()
    )
    plan = sql(
        f"SELECT ticker, start_date FROM ({statement('plan_start_dates')})"
        " JOIN securities USING (ticker) WHERE active ORDER BY list_position, start_date"
    ).fetchall()

    assert len(rows) == 3 * len(plan)
    for ticker, start_date in plan:
        new_count = counts_after[ticker] - counts_before.get(ticker, 0)
        assert first[ticker].start_date == start_date
        assert first[ticker].rows_inserted == (
            new_count if start_date == plan[0][1] else 0
        )
        assert (
            first[ticker].stored_rows
            == counts_before.get(ticker, 0) + first[ticker].rows_inserted
        )
        assert second[ticker].rows_inserted == new_count - first[ticker].rows_inserted
        assert third[ticker].rows_inserted == 0
        assert (
            second[ticker].stored_rows
            == third[ticker].stored_rows
            == counts_after[ticker]
        )


def test_loader_keeps_stored_values_and_does_not_deduplicate(spark, store):
    assert load_bars(make_prices_df(spark, make_bar("A", 0)), store) == LoadReport(
        True, 1, 1, 1
    )
    batch = make_feed_df(
        spark, make_bar("A", 0, 99.0), make_bar("A", 1, 20.0), make_bar("A", 1, 20.0)
    )
    reordered = batch.select(*reversed(batch.columns))
    assert load_bars(reordered, store) == LoadReport(False, 3, 2, 3)
    assert values(store.read(), "low", "high") == [(7.5, 12.5), (15, 25), (15, 25)]


def test_quarantine_run_reports_tickers_without_data_and_is_idempotent(
    spark, store, tmp_path
):
    feed = make_feed_df(spark, make_bar("A", 0), make_bar("A", 1, volume=0.5))
    location = str(tmp_path / "bad")
    for valid_row_outcome in ("inserted", "already_stored"):
        result = ingest_or_quarantine(["A", "IDLE"], feed, store, location, RUN_WINDOW)
        assert values(result.outcomes, "outcome") == [
            (valid_row_outcome,),
            ("quarantined",),
        ]
        assert values(result.idle_tickers) == [("IDLE",)]
        assert values(store.read(), "date") == [(make_date(0),)]
        quarantined = ParquetTable(spark, location, QUARANTINE).read()
        assert values(quarantined, "volume", "failed_rule") == [(0.5, 0)]


def test_replay_stores_first_accepted_values(spark, store):
    requests = [
        {"download_id": download_id, "tickers": ["A"]} for download_id in (1, 2, 3)
    ]
    downloads = make_table_df(spark, "downloads", requests)
    feed = make_feed_df(
        spark,
        make_bar("A", 0, 30.0, download_id=3),
        make_bar("A", 0, 20.0, download_id=2),
        make_bar("A", 0, 10.0, download_id=1),
        make_bar("A", 1, -1.0, download_id=1),
        make_bar("A", 0, 5.0, download_id=0),
    )
    replay(downloads, feed, store)
    assert values(store.read(), "close") == [(20.0,)]
    with pytest.raises(FileExistsError):
        replay(downloads, feed, store)


def test_ingest_files_loads_in_arrival_order_and_is_idempotent(spark, store, tmp_path):
    # Synthetic downloads, including a fake error page.
    header = (
        "Price,Open,High,Low,Close,Adj Close,Volume\nTicker,A,A,A,A,A,A\nDate,,,,,,\n"
    )
    file_contents = {
        "z first.csv": header + "2021-01-04,2,3,1,2,2,10\n",
        "later/a.csv": header + "2021-01-04,2,3,1,2,2,20\n2021-01-05,2,3,1,2,2,20\n",
        "bad.csv": header + "2021-01-06,2,1,3,2,2,30\n",
        "error.csv": "<html>Try again later</html>",
        "blank.csv": header + "2021-01-07,,,,,,\n",
        "garbled.csv": header + "2021-01-08,n/a,3,1,2,2,30\n",
        "short.csv": header,
        "later/no bytes.csv": "",
        "LOUD.CSV": header + "2021-01-11,2,3,1,2,2,40\n",
        "notes.txt": "",
    }
    for mtime, (name, content) in enumerate(file_contents.items(), start=1_600_000_000):
        path = tmp_path / "drop" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(content)
        os.utime(path, (mtime, mtime))

    rejects = ParquetTable(spark, str(tmp_path / "rejects"), REJECTED_FILES)
    for expected_file_ids in ([(1,), (2,), (9,)], []):
        result = ingest_files(
            read_csv_folder(spark, str(tmp_path / "drop")), store, rejects.location
        )
        assert values(result.inserted, "file_id") == expected_file_ids
        assert values(store.read(), "volume") == [(10,), (20,), (40,)]
        assert values(rejects.read(), "file_id", "reason") == [
            (3, "Market data contains high/low price violations."),
            (4, "The file has no valid header."),
            (5, "Missing tickers: A"),
            (6, "The file has an unreadable date or number."),
            (7, "The file has no rows."),
            (8, "The file has no valid header."),
        ]
        reason_codes = {code for (code,) in values(result.rejected, "reason_code")}
        assert reason_codes == {
            "rule_7",
            "no_header",
            "rule_12",
            "malformed",
            "no_rows",
        }
