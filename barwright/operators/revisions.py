"""Track source revisions to bars and reconcile the store against the source."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from barwright.functions.bars import BAR_COLUMNS, BAR_KEY, MEASURES
from barwright.operators.normalize import filter_complete_bars
from barwright.operators.ordering import OrderedGroups
from barwright.operators.pick import get_latest_per_key

_DELIVERIES = OrderedGroups(keys=BAR_KEY, order=("feed_id",))


def get_bars_as_of(feed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest complete record for each bar fetched at or before `as_of`.

    Naive datetimes are treated as UTC. No quality rules are applied, so backtests get the same
    point-in-time data that a trader had.
    """
    if as_of.tzinfo:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None)
    available_df = filter_complete_bars(
        feed_df.filter(f"fetched_at <= TIMESTAMP_NTZ '{as_of}'")
    )
    columns = (*BAR_COLUMNS, "feed_id")
    return get_latest_per_key(available_df.select(*columns), BAR_KEY, "feed_id").select(
        *columns
    )


def build_bar_versions(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each bar's consecutive identical complete records.

    A version is valid from `from_feed_id` until `to_feed_id`, which is null for the current one.
    Reverting to earlier values creates a new version.
    """
    return _DELIVERIES.apply(
        filter_complete_bars(feed_df).select("feed_id", *BAR_COLUMNS), _collapse_runs
    )


def _collapse_runs(deliveries: DataFrame) -> DataFrame:
    measures = struct(*MEASURES)
    version_starts_df = (
        _DELIVERIES.number(deliveries, measures)
        .filter(~measures.eqNullSafe(col("previous")))
        .withColumnsRenamed({"position": "delivery_no", "group_size": "all_deliveries"})
        .drop("previous", "following")
    )
    return _DELIVERIES.number(
        version_starts_df, struct("feed_id", "delivery_no")
    ).selectExpr(
        "date",
        "ticker",
        "int(position) AS version",
        "feed_id AS from_feed_id",
        "following.feed_id AS to_feed_id",
        "coalesce(following.delivery_no, all_deliveries + 1) - delivery_no AS deliveries",
        *MEASURES,
    )


def reconcile(source_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare source and stored bars, and count each outcome per ticker.

    Keys must be unique on each side. A bar is `restated` if only its adjusted close differs, and
    `revised` if any other measure differs.
    """

    def select_for_comparison(bars_df: DataFrame, alias: str) -> DataFrame:
        ohlcv_sql = ", ".join(
            f"double({m}) AS {m}" for m in MEASURES if m != "adj_close"
        )
        return bars_df.selectExpr(
            *BAR_KEY, f"struct({ohlcv_sql}) AS {alias}", f"adj_close AS {alias}_adj"
        )

    outcome = (
        when(col("source").isNull(), "store_only")
        .when(col("store").isNull(), "feed_only")
        .when(col("source") != col("store"), "revised")
        .when(col("source_adj") != col("store_adj"), "restated")
        .otherwise("matching")
    )
    outcomes = ("matching", "restated", "revised", "store_only", "feed_only")
    return (
        select_for_comparison(source_df, "source")
        .join(select_for_comparison(stored_df, "store"), list(BAR_KEY), "full")
        .select("ticker", outcome.alias("outcome"))
        .groupBy("ticker")
        .agg(*(count_if(col("outcome") == name).alias(name) for name in outcomes))
    )


def find_changed_rows(
    new_df: DataFrame, old_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the new or modified rows of `new_df`, with `change` set to inserted or updated."""
    values = struct(*(name for name in old_df.columns if name not in key_cols))
    change_type = when(col("_old").isNull(), "inserted").when(
        col("_old") != values, "updated"
    )
    return (
        new_df.join(
            old_df.select(*key_cols, values.alias("_old")), list(key_cols), "left"
        )
        .select(*old_df.columns, change_type.alias("change"))
        .filter("change IS NOT NULL")
    )


def with_change_type(
    merged_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a `change` column marking each merged row as inserted, updated or unchanged."""
    joined_df = merged_df.join(
        changes_df.select(*key_cols, "change"), list(key_cols), "left"
    )
    return joined_df.select(
        *merged_df.columns, coalesce("change", lit("unchanged")).alias("change")
    )
