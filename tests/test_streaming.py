"""Streams must produce the same final table regardless of batching, restarts and replays."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barwright.plans.quarantine import QUARANTINE
from barwright.queries.statements import statement
from barwright.schemas import SCHEMAS
from barwright.sources.landed import stream_landed
from barwright.streaming.bars import CurrentBars, start_ingestion
from barwright.streaming.monitors import DownloadStatus, HourlyQuality
from barwright.streaming.positions import LivePositions
from barwright.streaming.quotes import QuoteBoard
from barwright.tables import live
from barwright.tables.parquet import ParquetTable
from barwright.tables.price_store import PriceStore
from barwright.tables.versions import VersionLog
from tests.comparison import assert_tables_equal, connect
from tests.rows import make_bar, landed, values, write_parquet

NUM_BATCHES = 3


class LandingWriter:
    """Write a market dataset's tables to a landing directory one batch at a time."""

    def __init__(self, spark, market: str, folder: Path, order: str | None = None):
        self.spark = spark
        self.market = market
        self.folder = folder
        self.order = order

    def land(self, table: str, batch_index: int):
        """Write one batch as a file and return a stream that reads one file per micro-batch."""
        rows = pq.read_table(f"{self.market}/{table}.parquet")
        rows = rows.sort_by(self.order) if self.order else rows
        batch_size = -(-len(rows) // NUM_BATCHES)
        path = self.folder / table / f"{batch_index}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(rows.slice(batch_index * batch_size, batch_size), path)
        os.utime(path, (1_600_000_000 + batch_index,) * 2)
        return stream_landed(self.spark, table, str(path.parent), files_per_batch=1)


def run_with_injected_failure(land_and_start_query, monkeypatch):
    """Run once per batch, failing the second run after its first commit to force a replay."""
    original_publish = VersionLog.publish_after

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("made-up crash")

    land_and_start_query(0).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(VersionLog, "publish_after", publish_then_fail)
        land_and_start_query(1).awaitTermination()
    land_and_start_query(2).awaitTermination()


def test_ingestion_writes_rows_exactly_once(
    spark, odd_market, store, tmp_path, monkeypatch
):
    writer = LandingWriter(spark, odd_market, tmp_path, order="feed_id")
    store.copy_from(PriceStore(spark, f"{odd_market}/raw_market_prices.parquet"))
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"), QUARANTINE)

    def land_and_start_query(batch_index):
        return start_ingestion(
            writer.land("price_feed", batch_index), store, quarantine.location
        )

    run_with_injected_failure(land_and_start_query, monkeypatch)
    sql = connect(odd_market).sql
    expected = sql(statement("stream_ingest_prices")).to_arrow_table()
    assert_tables_equal(store.read().toArrow(), expected)
    invalid_rows = sql(statement("shared/checked_rows")).filter(
        "NOT valid AND date >= '2020-01-01'"
    )
    assert values(quarantine.read(), "feed_id") == sorted(
        invalid_rows.select("feed_id").fetchall()
    )


@pytest.mark.parametrize(
    ("live_table", "sources", "name"),
    [
        (CurrentBars, ["price_feed"], "stream_upsert_bars"),
        (QuoteBoard, ["price_feed"], "stream_latest_quotes"),
        (HourlyQuality, ["price_feed"], "stream_quality_by_hour"),
        (DownloadStatus, ["downloads", "price_feed"], "stream_download_completeness"),
        (LivePositions, ["portfolio_trades"], "stream_portfolio_positions"),
    ],
)
def test_live_table_handles_out_of_order_rows_and_crash_recovery(
    spark, odd_market, tmp_path, monkeypatch, live_table, sources, name
):
    monkeypatch.setattr(live, "UPSERTS_PER_FOLD", 2)
    writer = LandingWriter(spark, odd_market, tmp_path)
    table = live_table(spark, str(tmp_path / "live"))

    def land_and_start_query(batch_index):
        return table.follow(*(writer.land(source, batch_index) for source in sources))

    run_with_injected_failure(land_and_start_query, monkeypatch)
    expected = connect(odd_market).sql(statement(name)).to_arrow_table()
    assert_tables_equal(table.read().select(expected.column_names).toArrow(), expected)


def test_quote_board_publishes_corrections_but_not_backfills(
    spark, tmp_path, monkeypatch
):
    rows = landed(
        [
            *(make_bar(ticker, day) for ticker in "AB" for day in (5, 6)),
            make_bar("A", 5, 8.0),
            make_bar("B", 1),
        ]
    )
    board = QuoteBoard(spark, str(tmp_path / "board"))
    published_tickers = []
    original_upsert = board.upsert
    monkeypatch.setattr(
        board,
        "upsert",
        lambda *args: published_tickers.append(
            values(original_upsert(*args), "ticker")
        ),
    )
    for batch_index, batch in enumerate((rows[:4], rows[4:])):
        write_parquet(
            tmp_path / "feed" / f"{batch_index}.parquet", batch, SCHEMAS["price_feed"]
        )
        board.follow(
            stream_landed(spark, "price_feed", str(tmp_path / "feed"))
        ).awaitTermination()
    assert published_tickers == [[("A",), ("B",)], [("A",)]]
    assert values(board.read(), "ticker", "day_change") == [("A", 0.25), ("B", 0.0)]


def test_compacting_small_upserts_does_not_rewrite_earlier_large_upsert(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "UPSERTS_PER_FOLD", 2)
    live_table = live.MergeOnReadTable(
        spark, str(tmp_path), {"id": "bigint", "n": "bigint"}, key=("id",)
    )
    for batch_id, batch_size in enumerate((5000, 2, 1)):
        live_table.upsert(
            spark.range(batch_size).selectExpr("id", f"{batch_id} AS n"), batch_id
        )
    large_upsert_folder, _ = live_table.table.version().folders
    assert [large_upsert_folder] == live_table.table.versions.get(1).folders
    assert values(live_table.read().groupBy("n").count()) == [(0, 4998), (1, 1), (2, 1)]
