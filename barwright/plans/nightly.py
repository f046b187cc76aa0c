"""Nightly workflow: ingest new bars, then incrementally refresh the daily returns table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from barwright.analytics.prices import filter_valid_bars
from barwright.analytics.returns import daily_returns
from barwright.config import RunWindow
from barwright.operators.extract import Universe, extract_from_start_dates
from barwright.operators.pick import get_latest_per_key
from barwright.operators.revisions import find_changed_rows
from barwright.operators.skew import lookup_join
from barwright.plans.ingest import RunReport, attempt_ingest
from barwright.runtime.reporting import count_by
from barwright.runtime.scratch import materialize
from barwright.tables.coverage import CoverageTable
from barwright.tables.parquet import TableLayout, ParquetTable, TimePartition
from barwright.tables.price_store import PriceStore
from barwright.tables.versions import Version

log = logging.getLogger(__name__)

REVISED = "revised"
RETURN_COLUMNS = {
    "ticker": "string",
    "date": "date",
    "prev_date": "date",
    "daily_return": "double",
}

# Updated rows record the store version in `revision` and go to a separate partition.
RETURNS = TableLayout(
    schema={**RETURN_COLUMNS, "revision": "bigint"},
    key=("ticker", "date"),
    period=TimePartition("year", f"nvl2(revision, '{REVISED}', string(year(date)))"),
    dense=True,
)


class ReturnTable:
    """Daily returns maintained incrementally from a price store.

    Each write records its source store version, so a refresh is independent of the ingestion run
    and picks up missed changes after a restart. An incremental refresh rewrites no files: the few
    revised rows are also appended, then merged on read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = ParquetTable(spark, location, RETURNS)
        self.coverage = CoverageTable(spark, f"{location}/_coverage")

    def read(self) -> DataFrame:
        version = self.table.version()
        revision_folders = version.folders_of([REVISED])
        df = self.table.read(
            Version(folders=sorted(set(version.folders) - set(revision_folders)))
        )
        if revision_folders:
            revisions = self.table.read(Version(folders=revision_folders))
            df = lookup_join(
                df, revisions.select(*RETURNS.key), RETURNS.key, "left_anti"
            )
            df = df.unionByName(get_latest_per_key(revisions, RETURNS.key, "revision"))
        return df.select(*RETURN_COLUMNS)

    def build(self, store: PriceStore) -> None:
        """Rebuild the full table from the current store version."""
        version = store.version()
        returns = daily_returns(store.read(version)).withColumn("revision", lit(None))
        self.table.overwrite(returns, source_version=version.number)

    def refresh(self, store: PriceStore) -> DataFrame:
        """Sync with the store and return the inserted and updated rows with their `change`.

        If the store only had appends, compute each affected ticker from its earliest new bar.
        If stored bars were rewritten, any return may have changed, so rebuild the full table.
        """
        source_version = self.table.version().source_version
        version = store.version()
        synced_version = (
            None if source_version is None else store.versions.get(source_version)
        )
        delta = synced_version and version.appended_since(synced_version)
        if delta is None:
            old_returns = self.read()
            self.build(store)
            return find_changed_rows(self.read(), old_returns, RETURNS.key)
        new_bars = filter_valid_bars(store.read(delta))
        bars = filter_valid_bars(store.read(version))
        last_bars = self.coverage.follow(store, synced_version)
        changes = materialize(
            _compute_incremental_changes(new_bars, last_bars, bars, self.read())
        )
        revision = when(col("change") == "updated", version.number)
        self.table.append(changes.withColumn("revision", revision), version.number)
        log.info("Refreshed %s: %s", self.table.location, count_by(changes, "change"))
        return changes


def run_nightly(
    universe: Universe,
    feed: DataFrame,
    store: PriceStore,
    returns: ReturnTable,
    window: RunWindow,
) -> tuple[RunReport, DataFrame]:
    """Ingest bars and refresh returns; return the run report and the changed returns.

    The refresh runs even if a failed group aborts ingestion, since earlier groups were loaded.
    """
    if not returns.table.exists():
        returns.build(store)
    report = attempt_ingest(universe, feed, store, window, coverage=returns.coverage)
    return report, returns.refresh(store)


def _compute_incremental_changes(
    new_bars: DataFrame, coverage: DataFrame, bars: DataFrame, old_returns: DataFrame
) -> DataFrame:
    """Extend returns from each ticker's last valid bar, or recompute if it has backfilled bars."""
    first_new_dates = new_bars.groupBy("ticker").agg(F.min("date").alias("start_date"))
    start_dates = materialize(first_new_dates.join(coverage, "ticker", "left"))
    is_backfill = expr("coalesce(start_date <= last_usable_date, false)")
    append_starts = start_dates.filter(~is_backfill)
    previous_bars = append_starts.select(
        "ticker", "last_usable_date", "last_usable_price"
    ).dropna()
    appended_bars = lookup_join(
        new_bars, append_starts.select("ticker"), ["ticker"], "left_semi"
    )
    appended_returns = (
        daily_returns(appended_bars.union(previous_bars))
        .join(append_starts, "ticker")
        .filter("date >= start_date")
        .selectExpr(*RETURN_COLUMNS, "'inserted' AS change")
    )
    backfill_starts = start_dates.filter(is_backfill).select("ticker", "start_date")
    if backfill_starts.isEmpty():
        return appended_returns
    return appended_returns.union(
        _recompute_returns(backfill_starts, bars, old_returns)
    )


def _recompute_returns(
    start_dates: DataFrame, bars: DataFrame, old_returns: DataFrame
) -> DataFrame:
    """Recompute each ticker from its start date with a one-bar lookback; return changed rows."""
    earlier_bars = lookup_join(bars, start_dates, ["ticker"]).filter(
        "date < start_date"
    )
    previous_bars = get_latest_per_key(earlier_bars, ["ticker"], "date")
    recomputed = daily_returns(
        previous_bars.unionByName(extract_from_start_dates(bars, start_dates))
    )
    new_returns = recomputed.join(start_dates, "ticker").filter("date >= start_date")
    stored_returns = extract_from_start_dates(old_returns, start_dates).drop(
        "start_date"
    )
    return find_changed_rows(new_returns, stored_returns, RETURNS.key)
