"""Ingest downloads that landed as wide CSV files, validating each file independently."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, concat_ws, expr, lit, when

from barwright.functions.bars import BAR_COLUMNS, BAR_KEY
from barwright.operators.coverage import filter_new_rows
from barwright.operators.normalize import filter_complete_bars, with_integer_volume
from barwright.operators.pick import get_earliest_per_key
from barwright.operators.quality import validate_batch_tickers
from barwright.operators.reshape import csv_to_long, has_valid_header
from barwright.operators.rules import ALL_TICKERS_PRESENT, LOAD_RULES, rule_message
from barwright.operators.skew import lookup_join
from barwright.runtime.reporting import count_by
from barwright.runtime.scratch import materialize
from barwright.tables.parquet import TableLayout, ParquetTable
from barwright.tables.price_store import PriceStore

log = logging.getLogger(__name__)

REJECTED_FILES = TableLayout(
    schema={
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "reason": "string",
    },
    key=("file_name", "landed_at"),
)


@dataclass(frozen=True)
class FileLoadResult:
    """The `inserted` bars, each with its source `file_id`, and the `rejected` files."""

    inserted: DataFrame
    rejected: DataFrame


def ingest_files(
    files: DataFrame, store: PriceStore, rejects_location: str
) -> FileLoadResult:
    """Append new bars from valid files, keeping the earliest file's bar for duplicate keys."""
    long_df = materialize(csv_to_long(files))
    rejected = materialize(find_rejected_files(files, long_df))
    ParquetTable(store.spark, rejects_location, REJECTED_FILES).append_unseen(rejected)

    bars = filter_complete_bars(long_df).select("file_id", *BAR_COLUMNS)
    accepted_bars = lookup_join(
        bars, rejected.select("file_id"), ["file_id"], "left_anti"
    )
    new_bars = get_earliest_per_key(
        filter_new_rows(accepted_bars, store.read_near(bars)), BAR_KEY, "file_id"
    )
    inserted = materialize(
        with_integer_volume(new_bars).select(*BAR_COLUMNS, "file_id")
    )
    store.append(inserted)
    reason_counts = count_by(rejected, "reason_code")
    log.info(
        "Inserted %d bars; files in %s by reason: %s",
        inserted.count(),
        rejects_location,
        reason_counts,
    )
    return FileLoadResult(inserted, rejected)


def find_rejected_files(files: DataFrame, long_df: DataFrame) -> DataFrame:
    """Return the files that fail validation, given their unpivoted rows in `long_df`.

    `reason` may list file-specific tickers, whereas `reason_code` comes from a small fixed set.
    """
    header_tickers = long_df.select("file_id", "ticker")
    validation_results = (
        validate_batch_tickers(
            filter_complete_bars(long_df), header_tickers, "file_id", LOAD_RULES
        )
        .groupBy("file_id")
        .agg(
            expr("min(failed_rule) AS failed_rule"),
            # The list size is bounded by the number of tickers in the file's header.
            expr(
                "sort_array(collect_list(if(batch_rows = 0, ticker, NULL))) AS missing"
            ),
        )
    )
    message = rule_message("failed_rule")
    message_with_tickers = concat_ws(": ", message, array_join("missing", ", "))
    malformed_files = (
        long_df.filter("malformed").select("file_id", "malformed").distinct()
    )
    code = (
        when(~col("has_header"), "no_header")
        .when(col("missing").isNull(), "no_rows")
        .when(col("malformed"), "malformed")
        .otherwise(concat(lit("rule_"), "failed_rule"))
    )
    reason = (
        when(code == "no_header", "The file has no valid header.")
        .when(code == "no_rows", "The file has no rows.")
        .when(code == "malformed", "The file has an unreadable date or number.")
        .when(col("failed_rule") == ALL_TICKERS_PRESENT.number, message_with_tickers)
        .otherwise(message)
    )
    return (
        files.select(
            "file_id", "file_name", "landed_at", has_valid_header().alias("has_header")
        )
        .join(validation_results, "file_id", "left")
        .join(malformed_files, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "landed_at",
            code.alias("reason_code"),
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )
