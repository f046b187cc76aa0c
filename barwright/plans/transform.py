"""Standalone transform stage that logs dropped rows and rejected batches."""

import logging

from pyspark.sql import DataFrame

from barwright.functions.bars import is_complete
from barwright.operators.normalize import (
    filter_complete_bars,
    normalize_batches,
    with_integer_volume,
)
from barwright.operators.reshape import (
    csv_to_long,
    has_valid_header,
    require_measures,
    wide_to_long,
)
from barwright.runtime.reporting import count_by, warn_on_values

log = logging.getLogger(__name__)


def transform_wide_frame(wide_df: DataFrame) -> DataFrame:
    """Unpivot one wide download into typed, rounded bars. A fractional volume fails the job."""
    return with_integer_volume(
        filter_complete_bars(wide_to_long(require_measures(wide_df)))
    )


def transform_wide_pulls(pulls: DataFrame) -> DataFrame:
    """Unpivot wide pulls into typed, rounded bars; each `pull_id` is one batch."""
    long_df = wide_to_long(require_measures(pulls), keep=["pull_id"])
    normalized = normalize_batches(long_df, "pull_id")
    warn_on_values(
        log, "Pulls refused for a volume that is no 64-bit integer", normalized.refused
    )
    # Safe to collect: one count per ticker (fewer than the input columns) and one for dropped rows.
    dropped = long_df.filter(~is_complete()).selectExpr("string(NULL) AS ticker")
    counts = count_by(normalized.bars.select("ticker").union(dropped), "ticker")
    log.info("Dropped %d incomplete rows", counts.pop(None, 0))
    log.info("Kept %d rows of %d tickers", sum(counts.values()), len(counts))
    return normalized.bars


def transform_downloads(feed: DataFrame) -> DataFrame:
    """Normalize the long-format feed into typed, rounded bars; each `download_id` is one batch."""
    normalized = normalize_batches(feed, "download_id")
    warn_on_values(
        log,
        "Downloads refused for a volume that is no 64-bit integer",
        normalized.refused,
    )
    return normalized.bars


def reshape_files(files: DataFrame) -> DataFrame:
    """Unpivot wide CSV files to long format without validating the rows."""
    invalid_header_files = files.filter(~has_valid_header()).select("file_name")
    warn_on_values(log, "Files without a valid header", invalid_header_files)
    return csv_to_long(files)
