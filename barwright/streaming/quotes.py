"""A streaming table of the latest closing prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, desc, expr, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from barwright.functions.bars import BAR_KEY
from barwright.functions.numbers import is_finite_positive, relative_change
from barwright.operators.pick import get_latest_per_key
from barwright.streaming.runner import AVAILABLE_NOW_RUNNER, Runner
from barwright.tables.live import MergeOnReadTable

_QUOTE_SCHEMA = {"date": "date", "close": "double", "feed_id": "bigint"}
_QUOTE_RANKS = {"last": 1, "prev": 2}


class QuoteBoard(MergeOnReadTable):
    """The two most recent daily closes per ticker, and the `day_change` between them.

    All state is kept in the table itself. It stores the `feed_id` of both closes, so a correction
    to either date is applied however late it arrives. A date evicted by newer ones never reappears.
    """

    def __init__(self, spark: SparkSession, location: str):
        quote_fields = {
            f"{prefix}_{name}": dtype
            for prefix in _QUOTE_RANKS
            for name, dtype in _QUOTE_SCHEMA.items()
        }
        schema = {"ticker": "string", **quote_fields, "day_change": "double"}
        super().__init__(spark, location, schema, key=("ticker",))

    def follow(
        self, feed_df: DataFrame, runner: Runner = AVAILABLE_NOW_RUNNER
    ) -> StreamingQuery:
        quotes_df = (
            feed_df.select("ticker", *_QUOTE_SCHEMA)
            .dropna()
            .filter(is_finite_positive("close"))
        )
        return runner.start(quotes_df, self._publish_changes, self.checkpoint)

    def _publish_changes(self, quotes_df: DataFrame, batch_id: int) -> None:
        stack_args = ", ".join(
            f"{prefix}_{name}" for prefix in _QUOTE_RANKS for name in _QUOTE_SCHEMA
        )
        existing_df = (
            self.read(among=quotes_df.select("ticker"))
            .selectExpr("ticker", f"stack(2, {stack_args}) AS (date, close, feed_id)")
            .filter("date IS NOT NULL")
        )
        incoming_df = quotes_df.withColumn("is_news", lit(True))
        candidates_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        recency_window = Window.partitionBy("ticker").orderBy(desc("date"))
        updates_df = (
            get_latest_per_key(candidates_df, BAR_KEY, "feed_id")
            .withColumn("place", row_number().over(recency_window))
            .filter(col("place") <= len(_QUOTE_RANKS))
            .groupBy("ticker")
            .agg(
                bool_or("is_news").alias("is_news"),
                *(
                    expr(
                        f"max({name}) FILTER (WHERE place = {rank}) AS {prefix}_{name}"
                    )
                    for prefix, rank in _QUOTE_RANKS.items()
                    for name in _QUOTE_SCHEMA
                ),
            )
            .filter("is_news")
            .withColumn("day_change", relative_change("last_close", "prev_close"))
        )
        self.upsert(updates_df, batch_id)
