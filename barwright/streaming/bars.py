"""Streaming ingestion of the price feed into bar tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barwright.config import HISTORY_START
from barwright.functions.bars import BAR_COLUMNS, BAR_KEY
from barwright.operators.normalize import filter_complete_bars
from barwright.operators.pick import get_latest_per_key
from barwright.operators.rules import first_failed_rule, is_loadable
from barwright.plans.quarantine import QUARANTINE
from barwright.schemas import STORED_BAR
from barwright.streaming.runner import AVAILABLE_NOW_RUNNER, Runner
from barwright.tables.live import MergeOnReadTable
from barwright.tables.parquet import ParquetTable
from barwright.tables.price_store import PriceStore


def start_ingestion(
    feed_df: DataFrame,
    store: PriceStore,
    quarantine_location: str,
    history_start: date = HISTORY_START,
    runner: Runner = AVAILABLE_NOW_RUNNER,
) -> StreamingQuery:
    """Append the first valid record for each new key to the store, and quarantine invalid rows.

    The feed must arrive in `feed_id` order. Both writes skip keys already in their table, so the
    query is stateless and batch replays are idempotent.
    """
    quarantine = ParquetTable(store.spark, quarantine_location, QUARANTINE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append_unseen(batch_df.filter("failed_rule IS NOT NULL"))
        valid_df = batch_df.filter("failed_rule IS NULL").drop("failed_rule")
        store.append_unseen(valid_df, first_by="feed_id")

    bars_df = filter_complete_bars(feed_df.filter(col("date") >= history_start))
    checked_df = bars_df.select(
        "feed_id", *BAR_COLUMNS, first_failed_rule().alias("failed_rule")
    )
    return runner.start(checked_df, write_batch, f"{store.location}/_checkpoint")


class CurrentBars(MergeOnReadTable):
    """The valid bar with the highest `feed_id` per key, regardless of arrival order."""

    def __init__(self, spark: SparkSession, location: str):
        schema = {**STORED_BAR, "feed_id": "bigint"}
        super().__init__(
            spark, location, schema, key=("ticker", "date"), revision="feed_id"
        )

    def follow(
        self, feed_df: DataFrame, runner: Runner = AVAILABLE_NOW_RUNNER
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(get_latest_per_key(batch_df, BAR_KEY, "feed_id"), batch_id)

        valid_df = (
            filter_complete_bars(feed_df)
            .filter(is_loadable())
            .select("feed_id", *BAR_COLUMNS)
        )
        return runner.start(valid_df, upsert_batch, self.checkpoint)
