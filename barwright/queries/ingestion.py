"""Queries for end-to-end ingestion runs and individual ingestion stages."""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from barwright.functions.bars import BAR_COLUMNS, is_complete
from barwright.operators import coverage
from barwright.operators.downloads import find_unfulfilled_ranges
from barwright.operators.extract import extract_window
from barwright.operators.rules import INTEGER_VOLUME
from barwright.plans import transform
from barwright.plans.ingest import attempt_ingest, summarize_ticker_progress
from barwright.plans.load import load_bars
from barwright.plans.quarantine import ingest_or_quarantine
from barwright.plans.replay import replay
from barwright.plans.wide_files import ingest_files
from barwright.queries.folder import DataFolder
from barwright.runtime.literals import literal_frame
from barwright.sources.wide import read_wide_pulls


def ingest_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily ingestion for active securities and return the store, even after a partial run."""
    data = DataFolder(spark, data_dir)
    store = data.copy_of_store()
    attempt_ingest(data.active_securities, data.feed, store, data.window)
    return store.read()


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full-history load and return the store, empty if the batch is rejected."""
    data = DataFolder(spark, data_dir)
    store = data.new_store()
    attempt_ingest(data.active_securities, data.feed, store, data.window)
    return store.read()


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all securities and report which groups loaded, which one failed and why."""
    data = DataFolder(spark, data_dir)
    report = attempt_ingest(
        data.securities, data.feed, data.copy_of_store(), data.window
    )
    return report.group_table().drop("rows_dropped")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-ticker progress for a run stopped after one group, its restart and a rerun."""
    data = DataFolder(spark, data_dir)
    store, attempt_dfs = data.copy_of_store(), []
    for attempt, max_groups in enumerate((1, None, None), start=1):
        report = attempt_ingest(
            data.active_securities, data.feed, store, data.window, max_groups
        )
        progress_df = summarize_ticker_progress(report, store.read())
        attempt_dfs.append(progress_df.select(lit(attempt).alias("attempt"), "*"))
    return reduce(DataFrame.unionByName, attempt_dfs)


def ingest_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest wide-format CSV downloads and return each inserted bar with its source file."""
    data = DataFolder(spark, data_dir)
    files_df = data.read("feed_files")
    store = data.copy_of_store()
    return ingest_files(files_df, store, data.output("rejected_files")).inserted


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all securities, quarantine invalid bars and return each input bar's outcome."""
    data = DataFolder(spark, data_dir)
    store = data.copy_of_store()
    quarantine = data.output("quarantine")
    return ingest_or_quarantine(
        data.securities, data.feed, store, quarantine, data.window
    ).outcomes


def replay_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged downloads into an empty store and report each download's contribution."""
    data = DataFolder(spark, data_dir)
    return replay(data.read("downloads"), data.feed, data.new_store())


def load_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load storable feed rows into a new store, then twice into the existing one; return counts."""
    data = DataFolder(spark, data_dir)
    batch = data.feed.filter(is_complete() & ~expr(INTEGER_VOLUME.broken_when))
    store_copy = data.copy_of_store()
    loads = [
        {
            "load_no": load_no,
            **asdict(load_bars(batch.select("feed_id", *BAR_COLUMNS), store)),
        }
        for load_no, store in enumerate(
            (data.new_store("first_load"), store_copy, store_copy), start=1
        )
    ]
    count_schema = dict.fromkeys(
        ("rows_offered", "rows_inserted", "rows_after"), "bigint"
    )
    return literal_frame(
        spark, loads, {"load_no": "int", "created": "boolean", **count_schema}
    )


def plan_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each security's next run as a full load, a backfill or an incremental load."""
    data = DataFolder(spark, data_dir)
    plan_df = coverage.plan_start_dates(
        data.securities, data.feed, data.store.read(), data.window
    )
    return plan_df.drop("list_position")


def extraction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active securities by their extraction start date for the next run."""
    data = DataFolder(spark, data_dir)
    active_df = data.active_securities
    stored_df = data.store.read()
    plan_df = coverage.plan_start_dates(active_df, data.feed, stored_df, data.window)
    return coverage.build_extraction_groups(plan_df)


def plan_extraction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the next run's groups into requests within the source's limit of 100 tickers."""
    data = DataFolder(spark, data_dir)
    active_df = data.active_securities
    stored_df = data.store.read()
    plan_df = coverage.plan_start_dates(active_df, data.feed, stored_df, data.window)
    return coverage.build_extraction_requests(plan_df)


def plan_download_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to retry per ticker after failed or rejected downloads."""
    data = DataFolder(spark, data_dir)
    return find_unfulfilled_ranges(data.read("downloads"), data.feed)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of complete source bars for each security."""
    data = DataFolder(spark, data_dir)
    return coverage.compute_source_coverage(data.securities, data.feed, data.window)


def stored_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ticker's date range, row count and lag; empty if no store exists."""
    return coverage.compute_stored_coverage(DataFolder(spark, data_dir).store.read())


def extract_price_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed bars for active securities from the history start up to the run date."""
    data = DataFolder(spark, data_dir)
    return extract_window(data.feed, data.active_securities, data.window)


def normalize_wide_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize wide-format pulls into complete, rounded and typed long-format bars."""
    data = DataFolder(spark, data_dir)
    return transform.transform_wide_pulls(
        read_wide_pulls(spark, data.location("wide_feed"))
    )


def normalize_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the long-format feed into complete, rounded and typed bars."""
    data = DataFolder(spark, data_dir)
    return transform.transform_downloads(data.feed).select("feed_id", *BAR_COLUMNS)


def reshape_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format CSV downloads into unvalidated rows with standard column names."""
    return transform.reshape_files(DataFolder(spark, data_dir).read("feed_files"))


def unstored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by returning landed rows whose (date, ticker) key is not in the store."""
    data = DataFolder(spark, data_dir)
    feed_df = data.feed.select("feed_id", "download_id", "date", "ticker")
    return coverage.filter_new_rows(feed_df, data.store.read())
