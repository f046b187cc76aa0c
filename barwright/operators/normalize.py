"""Normalize landed rows into complete, rounded and typed bars. Missing values are not imputed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, raise_error, when

from barwright.config import RunWindow
from barwright.functions.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    SOURCE_COLUMN_MAPPING,
    is_complete,
    rounded_prices,
)
from barwright.operators.pick import get_latest_per_key
from barwright.operators.rules import INTEGER_VOLUME
from barwright.operators.skew import lookup_join
from barwright.runtime.scratch import materialize
from barwright.schemas import LANDED_BAR, require_columns


@dataclass(frozen=True)
class NormalizationResult:
    """Bars from accepted batches, and the ids of batches rejected for invalid volume."""

    bars: DataFrame
    refused: DataFrame


def standardize(df: DataFrame) -> DataFrame:
    """Apply the standard column names and types to long-format rows; other columns pass through.

    Timestamps and timestamp strings are truncated to dates. Tickers keep their case and whitespace.
    """
    casts = {name: col(name).cast(dtype) for name, dtype in LANDED_BAR.items()}
    return df.withColumnsRenamed(SOURCE_COLUMN_MAPPING).withColumns(casts)


def filter_complete_bars(df: DataFrame) -> DataFrame:
    """Keep rows with all eight bar columns populated, and round their prices."""
    complete = require_columns(df, BAR_COLUMNS, "The feed").filter(is_complete())
    return complete.withColumns(rounded_prices())


def with_integer_volume(bars: DataFrame) -> DataFrame:
    """Cast volume to bigint. A non-integer value fails the job instead of being truncated."""
    if dict(bars.dtypes)["volume"] == "bigint":
        return bars
    volume_check = when(
        expr(INTEGER_VOLUME.broken_when), raise_error(INTEGER_VOLUME.message)
    )
    return bars.withColumn(
        "volume", volume_check.otherwise(col("volume").cast("bigint"))
    )


def get_latest_source_bars(feed: DataFrame, window: RunWindow) -> DataFrame:
    """Return the most recently delivered complete bar for each key in the window."""
    complete_bars = filter_complete_bars(feed.filter(window.covers())).select(
        "feed_id", *BAR_COLUMNS
    )
    return get_latest_per_key(complete_bars, BAR_KEY, "feed_id")


def normalize_batches(df: DataFrame, batch_col: str) -> NormalizationResult:
    """Drop incomplete rows, round prices and cast volume to bigint.

    Volume is never truncated: a whole batch is rejected if any volume is not a 64-bit integer.
    """
    bars = filter_complete_bars(df)
    has_invalid_volume = expr(INTEGER_VOLUME.broken_when)
    rejected_ids = materialize(
        bars.filter(has_invalid_volume).select(batch_col).distinct()
    )
    accepted = lookup_join(
        bars.filter(~has_invalid_volume), rejected_ids, [batch_col], "left_anti"
    )
    return NormalizationResult(
        with_integer_volume(accepted).select(*df.columns), rejected_ids
    )
