"""Input tables and scratch output locations for queries."""

import logging
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barwright.config import RunWindow
from barwright.runtime.scratch import create_scratch_location
from barwright.sources.landed import read_landed, stream_landed
from barwright.tables.price_store import PriceStore, read_prices

log = logging.getLogger(__name__)

# Fixed default dates keep query results reproducible. The session config can override them.
DATE_SETTINGS = {
    "spark.barwright.historyStart": "2020-01-01",
    "spark.barwright.runDate": "2023-01-03",
}


class DataFolder:
    """A directory with one `<table>.parquet` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def location(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_landed(self.spark, table, self.location(table))

    def stream(self, table: str) -> DataFrame:
        return stream_landed(self.spark, table, self.location(table))

    @cached_property
    def window(self) -> RunWindow:
        iso_dates = (
            self.spark.conf.get(name, default)
            for name, default in DATE_SETTINGS.items()
        )
        return RunWindow(*map(date.fromisoformat, iso_dates))

    @cached_property
    def feed(self) -> DataFrame:
        return self.read("price_feed")

    @cached_property
    def securities(self) -> DataFrame:
        return self.read("securities")

    @cached_property
    def active_securities(self) -> DataFrame:
        return self.securities.filter("active")

    @cached_property
    def trades(self) -> DataFrame:
        return self.read("portfolio_trades")

    @cached_property
    def prices(self) -> DataFrame:
        """The stored bars, for queries that require the store to exist."""
        return read_prices(self.spark, self.store.location)

    @cached_property
    def store(self) -> PriceStore:
        """The input price store, which may not exist. Treat it as read-only."""
        return PriceStore(self.spark, self.location("raw_market_prices"))

    def output(self, name: str) -> str:
        """Return a scratch location for an output table, valid for the application's lifetime."""
        return f"{self._output_dir}/{name}"

    @property
    def view_prefix(self) -> str:
        """The prefix for this query's SQL views, which avoids shadowing other tables."""
        return f"query_{self._output_dir[-8:]}_"

    def new_store(self, name: str = "raw_market_prices") -> PriceStore:
        return PriceStore(self.spark, self.output(name))

    def copy_of_store(self) -> PriceStore:
        store_copy = self.new_store()
        store_copy.copy_from(self.store)
        return store_copy

    @cached_property
    def _output_dir(self) -> str:
        scratch_dir = create_scratch_location(self.spark)
        log.info("Writing to %s", scratch_dir)
        return scratch_dir
