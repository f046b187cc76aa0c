"""Ingestion for large universes that quarantines invalid bars instead of failing the batch."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barwright.config import RunWindow
from barwright.functions.bars import BAR_KEY
from barwright.operators.extract import Universe
from barwright.operators.quality import find_missing_tickers
from barwright.operators.rules import first_failed_rule
from barwright.plans.ingest import stage_load
from barwright.runtime.reporting import warn_on_values
from barwright.schemas import LANDED_BAR
from barwright.tables.parquet import TableLayout, ParquetTable
from barwright.tables.price_store import PriceStore

log = logging.getLogger(__name__)

QUARANTINE = TableLayout(
    {"feed_id": "bigint", **LANDED_BAR, "failed_rule": "int"}, key=("feed_id",)
)


@dataclass(frozen=True)
class QuarantineResult:
    """The load `outcomes` of all staged bars, and the `idle_tickers` with no staged bars."""

    outcomes: DataFrame
    idle_tickers: DataFrame


def ingest_or_quarantine(
    universe: Universe,
    feed: DataFrame,
    store: PriceStore,
    quarantine_location: str,
    window: RunWindow,
) -> QuarantineResult:
    """Stage bars as in the daily run, but validate per row. Both table writes are idempotent."""
    staged = stage_load(universe, feed, store, window)
    bars = staged.bars.withColumn("failed_rule", first_failed_rule())
    is_invalid = col("failed_rule").isNotNull()

    quarantine = ParquetTable(store.spark, quarantine_location, QUARANTINE)
    quarantined = quarantine.append_unseen(bars.filter(is_invalid))
    inserted = store.append_unseen(bars.filter(~is_invalid))
    log.info(
        "Inserted %d bars and quarantined %d", inserted.count(), quarantined.count()
    )
    missing_tickers = find_missing_tickers(bars, staged.plan)
    warn_on_values(log, "Tickers that offered nothing", missing_tickers)

    outcome = (
        when(is_invalid, "quarantined")
        .when(col("is_new"), "inserted")
        .otherwise("already_stored")
    )
    flagged_bars = bars.join(
        inserted.selectExpr(*BAR_KEY, "true AS is_new"), list(BAR_KEY), "left"
    )
    outcomes = flagged_bars.select(
        "date", "ticker", "feed_id", outcome.alias("outcome"), "failed_rule"
    )
    return QuarantineResult(outcomes, missing_tickers)
