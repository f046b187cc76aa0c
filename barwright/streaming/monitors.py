"""Streaming monitors for hourly feed quality and download completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    hour,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from barwright.functions.bars import is_complete
from barwright.operators.rules import is_loadable
from barwright.streaming.runner import AVAILABLE_NOW_RUNNER, Runner
from barwright.tables.live import MergeOnReadTable

BACKFILL_AGE_DAYS = 30


class HourlyQuality(MergeOnReadTable):
    """Counts of landed, incomplete, invalid and backfilled rows per UTC hour of `fetched_at`.

    The query keeps one state row per hour, so late data is always counted in the correct hour.
    """

    def __init__(self, spark: SparkSession, location: str):
        metrics = ("rows_landed", "rows_incomplete", "rows_invalid", "rows_backfilled")
        schema = {
            "fetch_date": "date",
            "fetch_hour": "int",
            **dict.fromkeys(metrics, "bigint"),
        }
        super().__init__(spark, location, schema, key=("fetch_date", "fetch_hour"))

    def follow(
        self, feed_df: DataFrame, runner: Runner = AVAILABLE_NOW_RUNNER
    ) -> StreamingQuery:
        fetch_date = col("fetched_at").cast("date")
        hourly_counts_df = feed_df.groupBy(
            fetch_date.alias("fetch_date"), hour("fetched_at").alias("fetch_hour")
        ).agg(
            count("*").alias("rows_landed"),
            count_if(~is_complete()).alias("rows_incomplete"),
            count_if(is_complete() & ~is_loadable()).alias("rows_invalid"),
            count_if(datediff(fetch_date, "date") > BACKFILL_AGE_DAYS).alias(
                "rows_backfilled"
            ),
        )
        return runner.start(hourly_counts_df, self.upsert, self.checkpoint)


class DownloadStatus(MergeOnReadTable):
    """The status of each download: `complete`, `partial`, `empty` or `unlogged`.

    Requests and bars are aggregated into one state row per download and ticker, so either can
    arrive first without the buffering of a stream-stream join. Each micro-batch then recomputes
    the status of the affected downloads.
    """

    def __init__(self, spark: SparkSession, location: str):
        metrics = dict.fromkeys(
            ("tickers_requested", "tickers_delivered", "rows_landed"), "bigint"
        )
        schema = {"download_id": "bigint", **metrics, "status": "string"}
        super().__init__(spark, location, schema, key=("download_id",))
        self._tickers = MergeOnReadTable(
            spark,
            f"{location}/_tickers",
            schema={
                "download_id": "bigint",
                "ticker": "string",
                "logged": "boolean",
                "delivered": "boolean",
                "rows_landed": "bigint",
            },
            key=("download_id", "ticker"),
        )

    def follow(
        self,
        downloads_df: DataFrame,
        feed_df: DataFrame,
        runner: Runner = AVAILABLE_NOW_RUNNER,
    ) -> StreamingQuery:
        # A request with no tickers still produces a null-ticker row to record that it was logged.
        requests_df = downloads_df.selectExpr(
            "download_id",
            "explode_outer(tickers) AS ticker",
            "true AS logged",
            "false AS delivered",
        )
        bars_df = feed_df.select(
            "download_id",
            "ticker",
            lit(False).alias("logged"),
            is_complete().alias("delivered"),
        )
        ticker_status_df = (
            requests_df.unionByName(bars_df)
            .groupBy("download_id", "ticker")
            .agg(
                bool_or("logged").alias("logged"),
                bool_or("delivered").alias("delivered"),
                expr("count_if(NOT logged) AS rows_landed"),
            )
        )
        return runner.start(ticker_status_df, self._sum_up, self.checkpoint)

    def _sum_up(self, changed_tickers_df: DataFrame, batch_id: int) -> None:
        affected_ids_df = self._tickers.upsert(changed_tickers_df, batch_id).select(
            "download_id"
        )
        status = (
            when(~col("logged"), "unlogged")
            .when(col("tickers_delivered") == col("tickers_requested"), "complete")
            .when(col("tickers_delivered") == 0, "empty")
            .otherwise("partial")
        )
        downloads_df = (
            self._tickers.read(among=affected_ids_df)
            .groupBy("download_id")
            .agg(
                bool_or("logged").alias("logged"),
                expr("count(ticker) FILTER (WHERE logged) AS tickers_requested"),
                expr(
                    "count(ticker) FILTER (WHERE logged AND delivered) AS tickers_delivered"
                ),
                F.sum("rows_landed").alias("rows_landed"),
            )
        )
        self.upsert(downloads_df.withColumn("status", status), batch_id)
