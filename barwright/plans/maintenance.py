"""Maintenance outside the append-only daily run: revisions, gap repair and compaction."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from barwright.config import RunWindow
from barwright.functions.bars import BAR_COLUMNS, BAR_KEY
from barwright.operators.coverage import filter_new_rows
from barwright.operators.normalize import get_latest_source_bars, with_integer_volume
from barwright.operators.revisions import find_changed_rows
from barwright.operators.rules import first_failed_rule, is_loadable
from barwright.runtime.reporting import count_by
from barwright.runtime.scratch import materialize
from barwright.tables.price_store import PriceStore

log = logging.getLogger(__name__)


class RewriteMismatchError(RuntimeError):
    """Raised when a rewritten table's row count or checksum differs from the original's."""


@dataclass(frozen=True)
class GapRepairResult:
    """Backfilled bars (`inserted`) and invalid bars with their `failed_rule` (`refused`)."""

    inserted: DataFrame
    refused: DataFrame


def merge_revisions(feed: DataFrame, store: PriceStore, window: RunWindow) -> DataFrame:
    """Upsert the latest source bars into the store and return the inserted and updated rows.

    A key whose latest record is invalid is skipped, with no fallback to an earlier record.
    """
    source = with_integer_volume(
        get_latest_source_bars(feed, window).filter(is_loadable())
    )
    changes = materialize(
        find_changed_rows(source, store.read().filter(window.covers()), BAR_KEY)
    )
    counts = count_by(changes, "change")
    if counts:
        store.upsert(changes)
    log.info(
        "Inserted %d bars and updated %d",
        counts.get("inserted", 0),
        counts.get("updated", 0),
    )
    return changes


def repair_gaps(
    feed: DataFrame, store: PriceStore, window: RunWindow
) -> GapRepairResult:
    """Backfill valid source bars missing between each ticker's first and last stored dates."""
    stored_keys = store.read().select(*BAR_KEY)
    date_ranges = stored_keys.groupBy("ticker").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    new_bars = filter_new_rows(feed.select("feed_id", *BAR_COLUMNS), stored_keys)
    candidates = materialize(
        get_latest_source_bars(new_bars, window)
        .join(date_ranges, "ticker")
        .filter("date > first AND date < last")
        .select("feed_id", *BAR_COLUMNS, first_failed_rule().alias("failed_rule"))
    )
    inserted = store.append(candidates.filter("failed_rule IS NULL"))
    rejected = candidates.filter("failed_rule IS NOT NULL")
    log.info("Filled holes with %d bars", inserted.count())
    if counts_by_rule := count_by(rejected, "failed_rule"):
        log.warning("Source bars refused as bad, by rule: %s", counts_by_rule)
    return GapRepairResult(inserted, rejected)


def compact(store: PriceStore) -> DataFrame:
    """Compact the store into one directory per year and return the result, including `year`.

    Files are range-partitioned by ticker, so reading a few tickers skips most files.
    The rewrite is committed only after the new files are validated against the old ones.
    """
    return store.rewrite(check=require_same_bars)


def require_same_bars(old: DataFrame, new: DataFrame) -> None:
    """Raise if the row counts or summed row hashes differ. Needs two scans and no join."""
    row_hash = xxhash64(*BAR_COLUMNS).cast("decimal(38, 0)")
    before, after = (
        tuple(bars.agg(count("*"), F.sum(row_hash)).first()) for bars in (old, new)
    )
    if before != after:
        raise RewriteMismatchError(
            f"Rows and checksum were {before}, but the rewrite has {after}"
        )
