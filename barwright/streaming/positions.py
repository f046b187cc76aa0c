"""Portfolio positions from a stream of trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from barwright.runtime.scratch import materialize
from barwright.streaming.runner import AVAILABLE_NOW_RUNNER, Runner
from barwright.tables.live import MergeOnReadTable

_POSITION_KEY = ("portfolio_id", "ticker")


class LivePositions(MergeOnReadTable):
    """Net quantity per portfolio and ticker, including closed and oversold positions.

    Duplicates can arrive arbitrarily late, so the query state tracks the batch in which each trade
    first appeared. Deduplication uses an aggregation because streaming `dropDuplicates` would
    shuffle every copy of a trade to one task. Each batch applies only its new trades to the table.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = {
            "portfolio_id": "bigint",
            "ticker": "string",
            "net_quantity": "bigint",
            "trades": "bigint",
            "last_trade_date": "date",
        }
        super().__init__(spark, location, schema, key=_POSITION_KEY)

    def follow(
        self, trades_df: DataFrame, runner: Runner = AVAILABLE_NOW_RUNNER
    ) -> StreamingQuery:
        deduplicated_df = (
            # In a streaming query this is the micro-batch timestamp, which is stable on replay.
            trades_df.withColumn("batch_time", current_timestamp())
            .groupBy("trade_id", *_POSITION_KEY, "quantity", "trade_date")
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )
        return runner.start(
            deduplicated_df.filter("is_new"), self._add, self.checkpoint
        )

    def _add(self, new_trades_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(
            new_trades_df.selectExpr(
                *_POSITION_KEY,
                "quantity AS net_quantity",
                "1 AS trades",
                "trade_date last_trade_date"
            )
        )
        if self.holds_batch(batch_id):
            return
        positions_df = (
            self.read(among=changes_df.select(*_POSITION_KEY))
            .unionByName(changes_df)
            .groupBy(*_POSITION_KEY)
            .agg(
                F.sum("net_quantity").alias("net_quantity"),
                F.sum("trades").alias("trades"),
                F.max("last_trade_date").alias("last_trade_date"),
            )
        )
        self.upsert(positions_df, batch_id)
