"""Queries that maintain the price store and build the related warehouse tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.analytics.corporate_actions import compute_adjusted_closes
from barwright.functions.bars import BAR_KEY
from barwright.operators.revisions import get_bars_as_of, with_change_type
from barwright.plans import maintenance, models
from barwright.plans.nightly import ReturnTable, run_nightly
from barwright.plans.releases import FUNDAMENTALS, INDICATORS, merge_releases
from barwright.plans.star_schema import build_star
from barwright.plans.warehouse import Warehouse
from barwright.queries.folder import DataFolder

# Cutoff dates between the initial and incremental loads in two-step queries.
LATER_RELEASES_FROM = date(2022, 1, 1)
LATER_BARS_FROM = date(2022, 11, 15)

KNOWN_AT_SETTING = "spark.barwright.knownAt"
DEFAULT_KNOWN_AT = "2022-12-15 19:00:00"


def upsert_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert source corrections into the store and return each bar with its change type."""
    data = DataFolder(spark, data_dir)
    store = data.copy_of_store()
    changes_df = maintenance.merge_revisions(data.feed, store, data.window)
    return with_change_type(store.read(), changes_df, BAR_KEY)


def repair_stored_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in stored histories from the feed and return the inserted bars."""
    data = DataFolder(spark, data_dir)
    return maintenance.repair_gaps(
        data.feed, data.copy_of_store(), data.window
    ).inserted


def compact_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store into yearly partitions and return each bar with its partition."""
    return maintenance.compact(DataFolder(spark, data_dir).copy_of_store())


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bar's version history, with the range of fetches each version was valid for."""
    data = DataFolder(spark, data_dir)
    history_df = models.write_bar_history(data.feed, data.output("bar_history"))
    return history_df.drop("open", "high", "low")


def bars_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source bars as of the configured time, to avoid look-ahead bias in backtests."""
    as_of = datetime.fromisoformat(spark.conf.get(KNOWN_AT_SETTING, DEFAULT_KNOWN_AT))
    return get_bars_as_of(DataFolder(spark, data_dir).feed, as_of)


def rebuild_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute adjusted closes from dividends and splits, since stored values become stale."""
    data = DataFolder(spark, data_dir)
    return compute_adjusted_closes(data.prices, data.read("corporate_actions"))


def ingest_economic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator table with an initial load, then merge in the later releases."""
    data = DataFolder(spark, data_dir)
    releases_df = data.read("econ_observations")
    location = data.output("indicators")
    is_incremental = col("released_on") >= LATER_RELEASES_FROM
    merge_releases(INDICATORS, releases_df.filter(~is_incremental), location)
    return merge_releases(
        INDICATORS, releases_df.filter(is_incremental), location
    ).read()


def ingest_company_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fundamentals as one row per company and quarter, with restatements applied."""
    data = DataFolder(spark, data_dir)
    facts_df = data.read("company_facts")
    return merge_releases(FUNDAMENTALS, facts_df, data.output("fundamentals")).read()


def ingest_and_refresh_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly workflow and return the daily returns table with each row's change type."""
    data = DataFolder(spark, data_dir)
    store = data.copy_of_store()
    return_table = ReturnTable(spark, data.output("daily_returns"))
    _, changes_df = run_nightly(
        data.active_securities, data.feed, store, return_table, data.window
    )
    return with_change_type(return_table.read().drop("prev_date"), changes_df, BAR_KEY)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and join daily price facts to the security and date dimensions."""
    data = DataFolder(spark, data_dir)
    star_schema = build_star(data.prices, data.securities, data.output("star"))
    keys = ("ticker", "date", "security_key", "date_key")
    attributes = ("year", "quarter", "is_month_end", "listed", "asset_class")
    return star_schema.joined().select(
        *keys, *attributes, "close", "adj_close", "volume"
    )


def build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one price per ticker and trading day, forward-filling gaps."""
    data = DataFolder(spark, data_dir)
    return models.write_price_panel(data.prices, data.output("price_panel"))


def refresh_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly bars table, then refresh it incrementally with the later daily bars."""
    data = DataFolder(spark, data_dir)
    location = data.output("monthly_bars")
    is_incremental = col("date") >= LATER_BARS_FROM
    models.write_monthly_bars(data.prices.filter(~is_incremental), location)
    return models.refresh_months(
        data.prices, data.prices.filter(is_incremental), location
    )


def dashboard_return_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup of daily returns by year, asset class and sector, with subtotals."""
    data = DataFolder(spark, data_dir)
    return models.write_return_rollup(
        data.prices, data.securities, data.output("return_rollup")
    )


def build_economic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of monthly levels and changes per series, comparing and ranking regions."""
    data = DataFolder(spark, data_dir)
    return models.write_economic_dashboard(
        data.read("econ_observations"), data.output("dashboard")
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices, indicators and fundamentals, and return the monthly securities mart."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(
        data.copy_of_store(), data.output("warehouse"), data.view_prefix
    )
    release_dfs = map(data.read, ("econ_observations", "company_facts"))
    return warehouse.refresh(
        data.active_securities, data.feed, *release_dfs, data.window
    )
