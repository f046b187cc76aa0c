import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from barwright.analytics.returns import daily_returns
from barwright.operators.integrity import IntegrityError
from barwright.plans import maintenance, models, star_schema, warehouse
from barwright.plans.ingest import ingest
from barwright.plans.nightly import ReturnTable, run_nightly
from barwright.plans.releases import FUNDAMENTALS, INDICATORS, merge_releases
from barwright.queries.statements import statement
from barwright.queries.warehouse import build_star_schema
from barwright.tables.parquet import ParquetTable
from tests.comparison import assert_tables_equal, connect
from tests.rows import (
    RUN_WINDOW,
    make_bar,
    make_date,
    make_feed_df,
    make_price_history,
    make_prices_df,
    corrupt_files,
    make_table_df,
    values,
)


def test_merge_revisions_is_idempotent(spark, store):
    store.append(make_prices_df(spark, *make_price_history("A", [10, 10, 10])))
    feed = make_feed_df(
        spark, *make_price_history("A", [10, 20, 20, 20]), make_bar("A", 2, -5.0)
    )
    changes = maintenance.merge_revisions(feed, store, RUN_WINDOW)
    assert values(changes, "date", "change") == [
        (make_date(1), "updated"),
        (make_date(3), "inserted"),
    ]
    version = store.version()
    assert maintenance.merge_revisions(feed, store, RUN_WINDOW).isEmpty()
    assert store.version() == version


def test_repair_fills_only_interior_gaps_with_valid_bars(spark, store):
    store.append(make_prices_df(spark, make_bar("A", 1), make_bar("A", 4)))
    feed = make_feed_df(spark, *make_price_history("A", [20, 20, 20, -1, 20, 20]))
    for expected_inserts in ([(make_date(2),)], []):
        result = maintenance.repair_gaps(feed, store, RUN_WINDOW)
        assert values(result.inserted, "date") == expected_inserts
        assert values(result.refused, "date", "failed_rule") == [(make_date(3), 7)]
    assert values(store.read(), "date", "close") == [
        (make_date(1), 10),
        (make_date(2), 20),
        (make_date(4), 10),
    ]


def test_compaction_sorts_within_files_and_supports_later_loads(spark, store):
    for day in (401, 1, 400, 0):
        store.append(make_prices_df(spark, make_bar("B", day), make_bar("A", day)))
    original_rows = values(store.read())
    maintenance.compact(store)

    folders = store.version().folders
    assert [Path(folder).name for folder in folders] == ["year=2021", "year=2022"]
    for file in (
        f for folder in folders for f in Path(store.location, folder).glob("*.parquet")
    ):
        keys = [
            (row["ticker"], row["date"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)
    assert values(store.read()) == original_rows

    store.append_unseen(make_prices_df(spark, make_bar("A", 0), make_bar("A", 800)))
    assert len(store.version().folders_of([2023])) == 1
    assert maintenance.compact(store).count() == 9


def test_rewrite_mismatch_raises(spark):
    original_bars = make_prices_df(spark, make_bar("A", 0), make_bar("A", 1))
    with pytest.raises(maintenance.RewriteMismatchError):
        maintenance.require_same_bars(
            original_bars,
            make_prices_df(spark, make_bar("A", 0), make_bar("A", 1, volume=101)),
        )


def test_restart_after_ingestion_completes_pending_refresh(spark, store, tmp_path):
    store.append(
        make_prices_df(
            spark,
            *make_price_history("A", [2, 4], first_day=2),
            *make_price_history("B", [1, 2]),
        )
    )
    returns = ReturnTable(spark, str(tmp_path / "returns"))
    returns.build(store)
    feed = make_feed_df(
        spark,
        *make_price_history("A", [1, 2, 4], first_day=1),
        *make_price_history("B", [1, 2, 3]),
    )
    ingest(["A", "B"], feed, store, RUN_WINDOW)

    report, changes = run_nightly(["A", "B"], feed, store, returns, RUN_WINDOW)
    assert report.rows_inserted == 0
    assert values(changes, "ticker", "date", "change") == [
        ("A", make_date(1), "inserted"),
        ("A", make_date(2), "updated"),
        ("B", make_date(2), "inserted"),
    ]
    assert values(returns.read()) == values(
        daily_returns(store.read()).drop("log_return")
    )
    assert returns.refresh(store).isEmpty()


def test_incremental_nightly_run_does_not_read_historical_bars_or_returns(
    spark, store, tmp_path
):
    store.append(
        make_prices_df(
            spark,
            *make_price_history("A", [1, 2]),
            make_bar("A", 2, adj_close=math.inf),
        )
    )
    returns = ReturnTable(spark, str(tmp_path / "returns"))
    returns.build(store)
    returns.coverage.follow(store)
    corrupt_files(store)
    corrupt_files(returns.table)
    _, changes = run_nightly(
        ["A"], make_feed_df(spark, make_bar("A", 3, 5.0)), store, returns, RUN_WINDOW
    )
    assert values(changes) == [("A", make_date(3), make_date(1), 1.5, "inserted")]


def test_backfills_write_only_changed_returns(spark, store, tmp_path):
    store.append(make_prices_df(spark, *make_price_history("A", [8] * 50, first_day=5)))
    returns = ReturnTable(spark, str(tmp_path / "returns"))
    returns.build(store)
    for day, price in ((1, 2.0), (3, 4.0)):
        store.append(make_prices_df(spark, make_bar("A", day, price)))
        returns.refresh(store)
    assert (
        returns.table.read().count() == 50 + 2 + 2
        and returns.table.unused_paths() == []
    )
    assert values(returns.read()) == values(
        daily_returns(store.read()).drop("log_return")
    )


def test_warehouse_registers_tables_and_preserves_mart_on_integrity_error(
    spark, store, tmp_path, monkeypatch
):
    feed = make_feed_df(
        spark,
        make_bar("A", 0, 8.0),
        make_bar("A", 1, 10.0),
        make_bar("A", 40, 15.0),
        make_bar("A", 95),
    )
    rate = {
        "series_code": "POLICY_RATE",
        "obs_date": make_date(31),
        "released_on": make_date(99),
        "reading": "2",
    }
    fact = {
        "ticker": "A",
        "concept": "revenue",
        "period_end": make_date(58),
        "filed_on": make_date(99),
    }
    sources = (
        make_table_df(spark, "econ_observations", [{"obs_id": 1, **rate}]),
        make_table_df(spark, "company_facts", [{"fact_id": 1, "amount": 7.0, **fact}]),
    )
    data_warehouse = warehouse.Warehouse(store, str(tmp_path / "tables"))
    expected = [
        ("A", make_date(0), 2, None, None, None, None, None),
        ("A", make_date(31), 1, 0.5, 2.0, make_date(58), 7.0, None),
        ("A", make_date(90), 1, None, 2.0, make_date(58), 7.0, None),
    ]
    for _ in range(2):
        assert (
            values(data_warehouse.refresh(["A"], feed, *sources, RUN_WINDOW))
            == expected
        )
    table_names = ("raw_market_prices", "economic_indicators", "company_fundamentals")
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in table_names] == [
        4,
        1,
        1,
    ]

    duplicated_mart = spark.table("security_mart").union(spark.table("security_mart"))
    monkeypatch.setattr(warehouse, "security_months", lambda *tables: duplicated_mart)
    with pytest.raises(IntegrityError, match="mart_key_unique.*mart_bar_total"):
        data_warehouse.refresh(["A"], feed, *sources, RUN_WINDOW)
    assert values(spark.table("security_mart")) == expected


def test_refresh_recomputes_returns_after_bar_upsert(spark, store, tmp_path):
    store.append(make_prices_df(spark, *make_price_history("A", [1, 2, 4])))
    returns = ReturnTable(spark, str(tmp_path / "returns"))
    returns.build(store)
    store.upsert(make_prices_df(spark, make_bar("A", 1, adj_close=math.inf)))
    assert values(returns.refresh(store), "date", "change") == [
        (make_date(2), "updated")
    ]
    assert values(returns.read(), "daily_return") == [(None,), (3.0,)]


def test_refresh_replaces_only_months_with_new_bars(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "monthly"), models.MONTHLY_BARS)
    existing_bars = make_prices_df(
        spark, make_bar("A", 0), make_bar("A", 31), make_bar("B", 31)
    )
    new_bars = make_prices_df(spark, make_bar("A", 32, 20.0))
    models.write_monthly_bars(existing_bars, table.location)
    original_version = table.version()
    expected = [("A", 10, 1), ("A", 20, 2), ("B", 10, 1)]
    for _ in range(2):
        monthly_bars = models.refresh_months(
            existing_bars.union(new_bars), new_bars, table.location
        )
        assert values(monthly_bars, "ticker", "close", "bars") == expected
    assert set(original_version.folders) & set(table.version().folders) == set(
        original_version.folders_of([make_date(0)])
    )


def test_merge_releases_is_order_independent_and_idempotent(spark, tmp_path):
    def make_releases_df(*rows):
        key = {"series_code": "RATE", "obs_date": make_date(0)}
        records = [
            {**key, "obs_id": obs_id, "released_on": make_date(day), "reading": reading}
            for obs_id, day, reading in rows
        ]
        return make_table_df(spark, "econ_observations", records)

    location = str(tmp_path)
    merge_releases(
        INDICATORS, make_releases_df((1, 60, " 2.5 "), (1, 60, " 2.5 ")), location
    )
    for _ in range(2):
        current = merge_releases(
            INDICATORS, make_releases_df((2, 30, "1"), (3, 90, ".")), location
        )
        assert values(current.read(), "reading", "first_reading", "releases") == [
            (2.5, 1.0, 2)
        ]
    rejects = ParquetTable(spark, f"{location}/rejects", INDICATORS.landed)
    assert values(rejects.read(), "obs_id") == [(3,)]


def test_late_arriving_filing_does_not_overwrite_newer_filing(spark, tmp_path):
    def make_facts_df(*rows):
        key = {"ticker": "A", "concept": "revenue", "period_end": make_date(0)}
        records = [
            {**key, "fact_id": fact_id, "filed_on": make_date(day), "amount": amount}
            for fact_id, day, amount in rows
        ]
        return make_table_df(spark, "company_facts", records)

    merge_releases(FUNDAMENTALS, make_facts_df((1, 60, 5.0)), str(tmp_path))
    current = merge_releases(
        FUNDAMENTALS, make_facts_df((2, 30, 4.0), (3, 90, math.nan)), str(tmp_path)
    )
    assert values(current.read(), "revenue", "last_filed_on", "superseded") == [
        (5.0, make_date(60), 1)
    ]
    rejects = ParquetTable(spark, f"{tmp_path}/rejects", FUNDAMENTALS.landed)
    assert values(rejects.read(), "fact_id") == [(3,)]


def test_fact_table_contains_all_bars_with_one_surrogate_key_per_ticker(spark, market):
    facts = build_star_schema(spark, market).toArrow()
    expected = connect(market).sql(statement("described_price_facts")).to_arrow_table()
    assert_tables_equal(facts.drop_columns("security_key"), expected)
    pairs = facts.group_by(["ticker", "security_key"]).aggregate([])
    assert (
        len(pairs)
        == len(pairs["ticker"].unique())
        == len(pairs["security_key"].unique())
    )


def test_dimensions_include_non_trading_days_and_unpriced_securities(spark, tmp_path):
    prices = make_prices_df(
        spark, make_bar("A", date(2021, 1, 29)), make_bar("A", date(2021, 3, 1))
    )
    securities = make_table_df(spark, "securities", [{"ticker": "B"}])
    star = star_schema.build_star(prices, securities, str(tmp_path))
    assert values(star.securities, "ticker", "listed") == [("A", False), ("B", True)]
    assert star.dates.count() == 32
    assert values(star.dates.filter("is_month_end"), "date_key") == [
        (20210129,),
        (20210301,),
    ]


def test_surrogate_key_collision_prevents_publishing_fact_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        star_schema, "_security_key", lambda: lit(1).alias("security_key")
    )
    prices = make_prices_df(spark, make_bar("A", 0), make_bar("B", 0))
    with pytest.raises(IntegrityError, match="security_key_unique"):
        star_schema.build_star(
            prices, make_table_df(spark, "securities", []), str(tmp_path)
        )
    assert not ParquetTable(
        spark, f"{tmp_path}/fact_daily_price", star_schema.PRICE_FACT
    ).exists()
