import pytest

from barwright.operators import coverage
from tests.rows import (
    RUN_WINDOW,
    make_bar,
    make_date,
    make_feed_df,
    make_prices_df,
    values,
)

HISTORY_START = RUN_WINDOW.history_start


def test_plan_assigns_start_date_and_reason_per_ticker(spark):
    universe = ["BACK", "GAP", "MUTE", "NEW", "OLDER"]
    feed = make_feed_df(
        spark,
        make_bar("BACK", 0),
        *(make_bar("GAP", n) for n in range(9)),
        make_bar("MUTE", 0, low=None),
        make_bar("NEW", 3),
        make_bar("OLDER", 8),
    )
    stored_days = {
        "BACK": (4, 5),
        "GAP": (0, 7),
        "MUTE": (2, 3),
        "OLDER": (1, 6),
        "UNLISTED": (1,),
    }
    stored = make_prices_df(
        spark, *(make_bar(t, n) for t, days in stored_days.items() for n in days)
    )
    plan = coverage.plan_start_dates(universe, feed, stored, RUN_WINDOW)
    assert values(plan, "ticker", "start_date", "reason") == [
        ("BACK", HISTORY_START, "backfill"),
        ("GAP", make_date(7), "incremental"),
        ("MUTE", make_date(3), "no_source"),
        ("NEW", HISTORY_START, "new"),
        ("OLDER", make_date(6), "incremental"),
    ]


def test_all_tickers_are_new_when_store_is_missing_or_empty(spark, store):
    universe = ["A", "B"]
    feed = make_feed_df(spark, make_bar("A", 0))
    missing_store_df = store.read()
    store.append(make_prices_df(spark))
    for stored in (missing_store_df, store.read()):
        plan = coverage.plan_start_dates(universe, feed, stored, RUN_WINDOW)
        assert values(plan, "start_date", "reason") == [(HISTORY_START, "new")] * 2
        assert coverage.compute_stored_coverage(stored).isEmpty()


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_planning_accepts_key_only_files_with_timestamp_dates(
    spark, store, set_conf, kind
):
    stored = make_prices_df(
        spark,
        make_bar("BACK", 4),
        make_bar("BACK", 5),
        make_bar("TAIL", 0),
        make_bar("TAIL", 7),
    )
    stored.selectExpr(f"CAST(date AS {kind}) AS date", "ticker").write.parquet(
        store.location
    )
    set_conf("spark.sql.session.timeZone", "America/Los_Angeles")
    feed = make_feed_df(
        spark, make_bar("BACK", 0), make_bar("TAIL", 0), make_bar("NEW", 0)
    )
    plan = coverage.plan_start_dates(
        feed.select("ticker"), feed, store.read(), RUN_WINDOW
    )
    assert values(plan) == [
        ("BACK", 1, HISTORY_START, "backfill"),
        ("NEW", 2, HISTORY_START, "new"),
        ("TAIL", 3, make_date(7), "incremental"),
    ]
    with pytest.raises(Exception, match="lacks the column adj_close"):
        store.read().select("adj_close").collect()


def test_source_coverage_counts_distinct_days_with_complete_bars(spark):
    feed = make_feed_df(
        spark,
        make_bar("A", 0, open=None),
        make_bar("A", 1),
        make_bar("A", 1),
        make_bar("A", 200),
    )
    source_coverage = coverage.compute_source_coverage(["A", "B"], feed, RUN_WINDOW)
    assert values(source_coverage) == [
        ("A", make_date(1), make_date(200), 2),
        ("B", None, None, 0),
    ]


def test_large_group_preserves_list_order_across_requests(spark, store, as_if_huge):
    tickers = [f"T{n}" for n in reversed(range(230))]
    plan = coverage.plan_start_dates(
        tickers, make_feed_df(spark), store.read(), RUN_WINDOW
    )
    assert values(coverage.build_extraction_groups(plan)) == [
        (HISTORY_START, 230, ",".join(tickers))
    ]
