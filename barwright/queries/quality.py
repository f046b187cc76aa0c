"""Data quality checks for the landed feed and its downstream tables."""

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import corporate_actions, history
from barwright.operators import downloads, integrity, quality
from barwright.operators.normalize import get_latest_source_bars
from barwright.operators.revisions import reconcile
from barwright.plans.source_checks import validate_file_headers
from barwright.queries.folder import DataFolder

ASSET_CLASSES = ("stock", "equity_fund", "bond_fund", "commodity_fund", "money_market")


def validate_price_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed against all 16 rules; report violations per rule and the rejecting rule."""
    data = DataFolder(spark, data_dir)
    return quality.audit_batch(data.feed, data.securities)


def check_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each wide-format CSV download for all six measures, listing missing and extra ones."""
    data = DataFolder(spark, data_dir)
    checks_df = validate_file_headers(
        data.read("feed_files"), data.output("refused_files")
    )
    return checks_df.drop("file_name", "landed_at")


def validate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged download and report a pass or the first rule it violates."""
    data = DataFolder(spark, data_dir)
    return downloads.validate_download_batches(data.read("downloads"), data.feed)


def rule_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that violate each row-level rule, so rejections can be traced."""
    violations_df = quality.find_rule_violations(DataFolder(spark, data_dir).feed)
    return violations_df.select("feed_id", "rule_no", "download_id", "date", "ticker")


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each download and flag those with conflicting values."""
    return quality.find_duplicate_keys(DataFolder(spark, data_dir).feed)


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested tickers for which a download returned no usable bars."""
    data = DataFolder(spark, data_dir)
    return downloads.find_undelivered_tickers(data.read("downloads"), data.feed)


def download_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each download's landed rows, incomplete rows, and remaining rows and tickers."""
    return downloads.download_profile(DataFolder(spark, data_dir).feed)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct ticker and bar counts, per trading month and overall."""
    return downloads.estimate_feed_size(DataFolder(spark, data_dir).feed)


def reconcile_store_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored bars with the latest source bars and report drift per ticker."""
    data = DataFolder(spark, data_dir)
    stored_df = data.store.read().filter(data.window.covers())
    return reconcile(get_latest_source_bars(data.feed, data.window), stored_df)


def stored_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in stored histories, which planning by first and last date cannot detect."""
    return history.find_gaps(DataFolder(spark, data_dir).prices)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive stored bars with an unchanged close."""
    return history.find_stale_runs(DataFolder(spark, data_dir).prices)


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large moves between stored closes that are not explained by a reported split."""
    data = DataFolder(spark, data_dir)
    return corporate_actions.find_unexplained_jumps(
        data.prices, data.read("corporate_actions")
    )


def model_integrity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test model input tables for referential integrity, uniqueness and accepted values."""
    data = DataFolder(spark, data_dir)
    ticker_tables = {
        "price_ticker": data.prices,
        "trade_ticker": data.trades,
        "action_ticker": data.read("corporate_actions"),
        "fact_ticker": data.read("company_facts"),
    }
    portfolios = data.read("portfolios")
    return integrity.combine_test_results(
        integrity.check_referential_integrity(ticker_tables, data.securities, "ticker"),
        integrity.check_referential_integrity(
            {"trade_portfolio": data.trades}, portfolios, "portfolio_id"
        ),
        integrity.check_referential_integrity(
            {"active_priced": data.active_securities}, data.prices, "ticker"
        ),
        integrity.check_unique("trade_unique", data.trades, "trade_id"),
        integrity.check_accepted_values(
            "asset_class_accepted", data.securities, "asset_class", ASSET_CLASSES
        ),
    )
