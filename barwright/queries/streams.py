"""Queries that run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from barwright.queries.folder import DataFolder
from barwright.runtime.sizing import choose_task_count
from barwright.streaming.bars import CurrentBars, start_ingestion
from barwright.streaming.monitors import DownloadStatus, HourlyQuality
from barwright.streaming.positions import LivePositions
from barwright.streaming.quotes import QuoteBoard
from barwright.streaming.runner import Runner


def stream_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion, keeping the first valid record per key, and return the store."""
    data = DataFolder(spark, data_dir)
    feed = data.stream("price_feed")
    store = data.copy_of_store()
    quarantine = data.output("quarantine")
    start_ingestion(
        feed, store, quarantine, data.window.history_start
    ).awaitTermination()
    return store.read()


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid record per key from the feed and return the current bars."""
    data = DataFolder(spark, data_dir)
    current_bars = CurrentBars(spark, data.output("current_bars"))
    current_bars.follow(data.stream("price_feed")).awaitTermination()
    return current_bars.read()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and its change from the previous trading day."""
    data = DataFolder(spark, data_dir)
    quote_board = QuoteBoard(spark, data.output("quote_board"))
    quote_board.follow(data.stream("price_feed")).awaitTermination()
    return quote_board.read().drop("last_feed_id", "prev_feed_id")


def stream_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid and backfilled rows in the incoming feed per hour."""
    data = DataFolder(spark, data_dir)
    monitor = HourlyQuality(spark, data.output("hourly_quality"))
    monitor.follow(
        data.stream("price_feed"), _build_sized_runner(data.feed)
    ).awaitTermination()
    return monitor.read()


def stream_download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloads are complete and which are still missing tickers."""
    data = DataFolder(spark, data_dir)
    monitor = DownloadStatus(spark, data.output("download_status"))
    downloads = data.stream("downloads")
    feed = data.stream("price_feed")
    monitor.follow(downloads, feed, _build_sized_runner(data.feed)).awaitTermination()
    return monitor.read()


def stream_portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio positions from a stream that may contain duplicate or late trades."""
    data = DataFolder(spark, data_dir)
    positions = LivePositions(spark, data.output("positions"))
    positions.follow(
        data.stream("portfolio_trades"), _build_sized_runner(data.trades)
    ).awaitTermination()
    return positions.read()


def _build_sized_runner(landed: DataFrame) -> Runner:
    return Runner(partitions=choose_task_count(landed))
