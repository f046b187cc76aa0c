"""Per-ticker coverage of a price store, so daily jobs can avoid scanning its full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from barwright.functions.numbers import is_finite_positive
from barwright.tables.parquet import TableLayout, ParquetTable
from barwright.tables.price_store import PriceStore
from barwright.tables.versions import Version

COVERAGE = TableLayout(
    schema={
        "ticker": "string",
        **dict.fromkeys(("min_date", "max_date", "last_usable_date"), "date"),
        "last_usable_price": "double",
    },
    key=("ticker",),
    dense=True,
)


class CoverageTable(ParquetTable):
    """The date range and last usable adjusted close of each ticker in a single price store."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, COVERAGE)

    def follow(self, store: PriceStore, version: Version | None = None) -> DataFrame:
        """Refresh the table to a version of the store (the latest by default) and return its rows.

        The refresh is incremental after appends. Any other write triggers a full recompute.
        """
        version = version or store.version()
        last_synced = self.version().source_version
        if last_synced == version.number:
            return self.read()
        appended = (
            None
            if last_synced is None
            else version.appended_since(store.versions.get(last_synced))
        )
        usable_date = when(is_finite_positive("adj_close"), col("date"))
        bars_df = store.read(appended or version).select(
            "ticker", "date", "date", usable_date, "adj_close"
        )
        by_ticker = (
            (self.read() if appended else self.no_rows())
            .union(bars_df)
            .groupBy("ticker")
        )
        coverage_df = by_ticker.agg(
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
            F.max("last_usable_date").alias("last_usable_date"),
            max_by("last_usable_price", "last_usable_date").alias("last_usable_price"),
        )
        return self.overwrite(coverage_df, source_version=version.number)
