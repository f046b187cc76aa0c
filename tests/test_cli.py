from datetime import datetime

import pytest

from barwright.cli import main
from barwright.schemas import SCHEMAS, STORED_BAR
from barwright.streaming.monitors import HourlyQuality
from tests.rows import make_bar, make_date, landed, values, write_parquet


def test_ingest_exits_with_1_on_rejected_group(store, tmp_path, caplog):
    feed_path = tmp_path / "feed.parquet"
    write_parquet(feed_path, landed([make_bar("A", 0)]), SCHEMAS["price_feed"])
    command = [
        "ingest",
        "--feed",
        str(feed_path),
        "--store",
        store.location,
        "--tickers",
        "A",
    ]
    assert main([*command, "B"]) == 1
    assert "Missing tickers: {'B'}" in caplog.text
    assert main(command) == 0
    assert values(store.read(), "ticker") == [("A",)]


def test_query_reads_store_written_by_other_commands(spark, odd_market, tmp_path):
    store_args = ["--store", str(tmp_path / "raw_market_prices.parquet")]
    feed_args = ["--feed", f"{odd_market}/price_feed.parquet"]
    securities_args = ["--securities", f"{odd_market}/securities.parquet"]
    quarantine_args = ["--quarantine", str(tmp_path / "quarantine")]
    for command in (
        [
            "replay",
            *feed_args,
            *store_args,
            "--downloads",
            f"{odd_market}/downloads.parquet",
        ],
        [
            "nightly",
            *feed_args,
            *store_args,
            *securities_args,
            "--returns",
            str(tmp_path / "returns"),
        ],
        [
            "ingest-or-quarantine",
            *feed_args,
            *store_args,
            *securities_args,
            *quarantine_args,
        ],
        ["ingest-stream", *feed_args, *store_args, *quarantine_args],
        ["merge-revisions", *feed_args, *store_args],
        ["repair-gaps", *feed_args, *store_args],
        ["compact", *store_args],
        [
            "refresh-warehouse",
            *store_args,
            "--data",
            odd_market,
            "--models",
            str(tmp_path / "models"),
        ],
        [
            "build-models",
            *store_args,
            *securities_args,
            "--models",
            str(tmp_path / "models"),
        ],
        [
            "query",
            "daily_returns",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ],
    ):
        assert main(command) == 0
    keys = values(spark.read.parquet(str(tmp_path / "result")), "ticker", "date")
    assert len(keys) == len(set(keys)) > 100


def test_adopted_table_supports_incremental_ingest_and_queries(
    spark, store, tmp_path, capsys
):
    existing_path, feed_path, tickers_path = (
        tmp_path / f"{name}.parquet" for name in ("old", "feed", "tickers")
    )
    write_parquet(
        existing_path,
        [make_bar("A", datetime(2021, 1, 1))],
        {**STORED_BAR, "date": "timestamp_ntz"},
    )
    write_parquet(
        feed_path, landed([make_bar("A", 0), make_bar("A", 1)]), SCHEMAS["price_feed"]
    )
    write_parquet(tickers_path, [{"ticker": "A"}], {"ticker": "string"})
    ingest_args = [
        "ingest",
        "--securities",
        str(tickers_path),
        "--coverage",
        str(tmp_path / "coverage"),
    ]
    for command, exit_code in (
        (["adopt", "--existing", str(existing_path)], 0),
        ([*ingest_args, "--feed", str(tickers_path)], 1),
        ([*ingest_args, "--feed", str(feed_path)], 0),
        (["compact"], 0),
        (
            [
                "sql",
                "SELECT date FROM raw_market_prices",
                "--output",
                str(tmp_path / "dates"),
            ],
            0,
        ),
        (["list-unused"], 0),
    ):
        assert main([*command, "--store", store.location]) == exit_code
    assert values(spark.read.parquet(str(tmp_path / "dates"))) == [
        (make_date(0),),
        (make_date(1),),
    ]
    assert capsys.readouterr().out.endswith("/year=2021\n")


def test_rerunning_follow_does_not_double_count(spark, odd_market, tmp_path):
    for _ in range(2):
        assert (
            main(["follow", "quality", "--data", odd_market, "--table", str(tmp_path)])
            == 0
        )
    rows_landed = (
        HourlyQuality(spark, str(tmp_path))
        .read()
        .groupBy()
        .sum("rows_landed")
        .first()[0]
    )
    assert rows_landed == spark.read.parquet(f"{odd_market}/price_feed.parquet").count()


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
