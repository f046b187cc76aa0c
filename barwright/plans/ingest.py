"""Daily ingestion: plan each ticker's window, then extract, normalize, validate and append.

Tickers are grouped by start date, and groups are evaluated in ticker list order. The first group to
fail validation stops the run, but earlier groups are still loaded. Groups are disjoint, so all are
validated in one pass and the accepted ones are appended in one write. The store is the only state,
so a restart is just another run.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, expr, when

from barwright.config import RunWindow
from barwright.functions.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    MEASURES,
    is_complete,
    rounded_prices,
)
from barwright.operators.coverage import (
    plan_from_coverage,
    plan_start_dates,
    to_source_coverage_rows,
    filter_new_rows,
)
from barwright.operators.extract import Universe, extract_from_start_dates
from barwright.operators.quality import BatchRejected, validate_batch_tickers
from barwright.operators.rules import LOAD_RULES
from barwright.operators.skew import lookup_join
from barwright.runtime.literals import literal_array, literal_frame
from barwright.runtime.reporting import count_by
from barwright.runtime.scratch import materialize
from barwright.tables.coverage import CoverageTable
from barwright.tables.price_store import PriceStore

log = logging.getLogger(__name__)

_GROUP_SCHEMA = {
    "start_date": "date",
    "run_order": "int",
    "tickers": "bigint",
    "status": "string",
    "rows_dropped": "bigint",
    "rows_offered": "bigint",
    "rows_inserted": "bigint",
    "failed_rule": "int",
}


@dataclass(frozen=True)
class StagedLoad:
    """A run's `plan` of start dates and the source `keys` on or after those dates.

    Each key has its latest complete record, if any, and a `rows_dropped` count of incomplete ones.
    Both DataFrames are materialized once, so validation and the write see the same rows.
    """

    plan: DataFrame
    keys: DataFrame

    @property
    def bars(self) -> DataFrame:
        return self.keys.filter("feed_id IS NOT NULL").drop("rows_dropped")


@dataclass(frozen=True)
class GroupOutcome:
    """The result for one ticker group, whose `status` is loaded, rejected or skipped."""

    start_date: date
    run_order: int
    tickers: int
    status: str
    rows_dropped: int
    rows_offered: int
    rows_inserted: int = 0
    failed_rule: int | None = None
    backfills: int = 0

    def __str__(self) -> str:
        return (
            f"Group {self.run_order} of {self.tickers} tickers from {self.start_date} was"
            f" {self.status}: {self.rows_dropped} rows dropped, {self.rows_offered} offered"
            f" and {self.rows_inserted} inserted"
        )


@dataclass(frozen=True)
class RunReport:
    """A run's planned start dates, group outcomes, inserted bars and rejection error, if any."""

    plan: DataFrame
    groups: list[GroupOutcome]
    inserted: DataFrame
    rejection: BatchRejected | None

    @property
    def rows_inserted(self) -> int:
        return sum(group.rows_inserted for group in self.groups)

    def group_table(self) -> DataFrame:
        return literal_frame(
            self.plan.sparkSession, map(asdict, self.groups), _GROUP_SCHEMA
        )


def ingest(
    universe: Universe,
    feed_df: DataFrame,
    store: PriceStore,
    window: RunWindow,
    coverage: CoverageTable | None = None,
) -> RunReport:
    """Run the daily ingestion, raising `BatchRejected` if a group fails validation."""
    report = attempt_ingest(universe, feed_df, store, window, coverage=coverage)
    if report.rejection:
        raise report.rejection
    return report


def attempt_ingest(
    universe: Universe,
    feed_df: DataFrame,
    store: PriceStore,
    window: RunWindow,
    max_groups: int | None = None,
    coverage: CoverageTable | None = None,
) -> RunReport:
    """Run the daily ingestion for up to `max_groups` groups, returning any rejection in the report.

    If the store does not exist, the first valid group creates it. With a `coverage` table, planning
    reads only the bars stored since the last run.
    """
    staged = stage_load(universe, feed_df, store, window, coverage)
    groups = _validate_groups(staged, max_groups)

    inserted_df = store.no_rows()
    if accepted_dates := [
        group.start_date for group in groups if group.status == "loaded"
    ]:
        is_accepted = array_contains(
            literal_array(accepted_dates, "date"), col("start_date")
        )
        has_backfill = any(
            group.backfills for group in groups if group.status == "loaded"
        )
        inserted_df = store.append(
            _filter_new_bars(staged.bars.filter(is_accepted), store, has_backfill)
        )
        counts = _count_rows_per_group(inserted_df, staged.plan)
        groups = [replace(g, rows_inserted=counts.get(g.start_date, 0)) for g in groups]

    rejection = None
    for group in groups:
        log.info("%s", group)
        if group.status == "rejected":
            is_in_group = col("start_date") == group.start_date
            batch_df = staged.bars.filter(is_in_group)
            expected_tickers = staged.plan.filter(is_in_group)
            rejection = BatchRejected(group.failed_rule, batch_df, expected_tickers)
            log.error(
                "The group starting on %s ended the run: %s",
                group.start_date,
                rejection,
            )
    return RunReport(staged.plan, groups, inserted_df, rejection)


def stage_load(
    universe: Universe,
    feed_df: DataFrame,
    store: PriceStore,
    window: RunWindow,
    coverage: CoverageTable | None = None,
) -> StagedLoad:
    """Plan start dates, then extract, deduplicate and normalize the bars to load."""
    plan_df = materialize(
        plan_from_coverage(
            universe,
            to_source_coverage_rows(feed_df, window),
            coverage.follow(store),
            window,
        )
        if coverage
        else plan_start_dates(universe, feed_df, store.read(), window)
    )
    source_df = feed_df.filter(window.covers()).select("feed_id", *BAR_COLUMNS)
    keys_df = (
        extract_from_start_dates(source_df, plan_df, "reason")
        .withColumn("complete_id", when(is_complete(), col("feed_id")))
        .groupBy("start_date", "reason", *BAR_KEY)
        .agg(
            expr("max(complete_id) AS feed_id"),
            expr("count_if(complete_id IS NULL) AS rows_dropped"),
            *(expr(f"max_by({name}, complete_id) AS {name}") for name in MEASURES),
        )
        .withColumns(rounded_prices())
    )
    return StagedLoad(plan_df, materialize(keys_df))


def summarize_ticker_progress(report: RunReport, stored_df: DataFrame) -> DataFrame:
    """Return each planned ticker's start date, inserted row count and total stored row count."""
    inserted_counts_df = report.inserted.groupBy("ticker").agg(
        count("*").alias("rows_inserted")
    )
    stored_counts_df = stored_df.groupBy("ticker").agg(count("*").alias("stored_rows"))
    return (
        report.plan.select("ticker", "start_date")
        .join(inserted_counts_df, "ticker", "left")
        .join(stored_counts_df, "ticker", "left")
        .fillna({"rows_inserted": 0, "stored_rows": 0})
    )


def _validate_groups(staged: StagedLoad, max_groups: int | None) -> list[GroupOutcome]:
    """Validate each group and return the outcomes in run order.

    There is at most one group per calendar day, so collecting them to the driver is safe.
    """
    validation_df = validate_batch_tickers(
        staged.bars, staged.plan, "start_date", LOAD_RULES
    )
    summaries = (
        validation_df.unionByName(staged.plan, allowMissingColumns=True)
        .unionByName(staged.keys.filter("rows_dropped > 0"), allowMissingColumns=True)
        .groupBy("start_date")
        .agg(
            expr("min(list_position) AS list_position"),
            expr("count(list_position) AS tickers"),
            expr("coalesce(sum(rows_dropped), 0) AS rows_dropped"),
            expr("sum(batch_rows) AS rows_offered"),
            expr("min(failed_rule) AS failed_rule"),
            expr("count_if(reason = 'backfill' AND date IS NULL) AS backfills"),
        )
        .collect()
    )
    groups, is_running = [], True
    sorted_summaries = sorted(
        summaries, key=lambda row: (row.list_position, row.start_date)
    )
    for run_order, row in enumerate(sorted_summaries, start=1):
        if not is_running or (max_groups is not None and run_order > max_groups):
            status = "skipped"
        elif row.failed_rule is None:
            status = "loaded"
        else:
            status, is_running = "rejected", False
        groups.append(
            GroupOutcome(
                start_date=row.start_date,
                run_order=run_order,
                tickers=row.tickers,
                status=status,
                rows_dropped=row.rows_dropped,
                rows_offered=row.rows_offered,
                failed_rule=row.failed_rule if status == "rejected" else None,
                backfills=row.backfills,
            )
        )
    return groups


def _filter_new_bars(
    bars_df: DataFrame, store: PriceStore, has_backfill: bool
) -> DataFrame:
    """Return the staged bars that are not yet stored. Only backfills need to read stored keys.

    A new ticker has no stored bars, and a resumed ticker has none after its start date.
    """
    new_bars_df = bars_df.filter(
        "reason = 'new' OR reason != 'backfill' AND date > start_date"
    )
    if not has_backfill:
        return new_bars_df
    backfill_df = bars_df.filter("reason = 'backfill'")
    return new_bars_df.union(
        filter_new_rows(backfill_df, store.read_tickers(backfill_df))
    )


def _count_rows_per_group(bars_df: DataFrame, plan_df: DataFrame) -> dict[date, int]:
    start_dates_df = plan_df.select("ticker", "start_date")
    return count_by(lookup_join(bars_df, start_dates_df, ["ticker"]), "start_date")
