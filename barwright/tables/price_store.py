"""The table of validated daily bars."""

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.bars import BAR_KEY
from barwright.operators.coverage import filter_new_rows
from barwright.operators.normalize import with_integer_volume
from barwright.operators.skew import lookup_join
from barwright.runtime.sizing import is_small_input
from barwright.schemas import STORED_BAR
from barwright.tables.parquet import TableLayout, ParquetTable, TimePartition

YEAR_PARTITION = TimePartition("year", "year(date)")


class PriceStore(ParquetTable):
    """One bar per ticker and date, partitioned by year and sorted by ticker, then date.

    The unique key limits each ticker to one row per day, so analytics can safely window over a
    ticker's history or collect it into an array. The landed feed has no such bound. Writing a
    non-integer volume fails.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, TableLayout(STORED_BAR, BAR_KEY, YEAR_PARTITION)
        )

    def read_tickers(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the bars matching `keys_df`.

        Large stores are pruned by key range and ticker.
        """
        pruned_df = self.read_near(keys_df)
        if is_small_input(pruned_df):
            return pruned_df
        return lookup_join(
            pruned_df, keys_df.select("ticker").distinct(), ["ticker"], "left_semi"
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return with_integer_volume(df)

    def _without_keys_of(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return filter_new_rows(df, existing_df)


def read_prices(spark: SparkSession, location: str) -> DataFrame:
    """Read a price store, raising `FileNotFoundError` if it does not exist."""
    store = PriceStore(spark, location)
    if not store.exists():
        raise FileNotFoundError(f"There is no price table at {location}")
    return store.read()
