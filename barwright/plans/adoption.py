"""Adopt a price table written by another application without reloading its history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barwright.config import RunWindow
from barwright.functions.bars import BAR_COLUMNS, BAR_KEY
from barwright.operators.extract import Universe
from barwright.operators.skew import lookup_join
from barwright.plans.ingest import attempt_ingest
from barwright.tables.price_store import PriceStore, read_prices


def adopt(existing_location: str, store: PriceStore) -> None:
    """Initialize `store` from an existing Parquet table of bars, whose dates may be timestamps.

    The data files are shared without validation or modification, so existing readers still see
    the full table.
    """
    read_prices(store.spark, existing_location)
    store.copy_from(PriceStore(store.spark, existing_location))


def adopt_and_ingest(
    existing_location: str,
    universe: Universe,
    feed_df: DataFrame,
    store: PriceStore,
    window: RunWindow,
    table_name: str = "raw_market_prices",
) -> DataFrame:
    """Adopt a table, run the daily ingestion, and query the store through SQL as `table_name`.

    Each bar includes its `origin` (adopted or ingested) and its ticker's planned `start_date`.
    """
    adopt(existing_location, store)
    store.expose(table_name)
    report = attempt_ingest(universe, feed_df, store, window)
    ingested_df = report.inserted.select(*BAR_KEY, lit("ingested").alias("origin"))
    bars_df = lookup_join(
        store.spark.sql(f"SELECT * FROM {table_name}"), ingested_df, BAR_KEY, "left"
    )
    enriched_df = lookup_join(
        bars_df, report.plan.select("ticker", "start_date"), ["ticker"], "left"
    )
    return enriched_df.select(*BAR_COLUMNS, "origin", "start_date").fillna(
        {"origin": "adopted"}
    )
