"""Validate rows and batches against the data quality rules, without correcting invalid data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, struct, when

from barwright.functions.bars import BAR_KEY, MEASURES, nan_as_null
from barwright.functions.days import day_block, count_distinct_days_in_block
from barwright.operators.extract import Universe, as_universe
from barwright.operators.rules import (
    ALL_TICKERS_PRESENT,
    QUALITY_RULES,
    RULE_BY_NUMBER,
    UNIQUE_KEYS,
    Rule,
    first_failed_rule,
    get_row_level_rules,
)
from barwright.operators.skew import lookup_join
from barwright.runtime.literals import literal_frame
from barwright.runtime.reporting import write_values_report
from barwright.runtime.scratch import materialize

log = logging.getLogger(__name__)


class BatchRejected(ValueError):
    """A batch failed validation. The message points to a report of any `missing_tickers`."""

    def __init__(self, rule_no: int, batch_df: DataFrame, expected_tickers: DataFrame):
        self.rule = RULE_BY_NUMBER[rule_no]
        self.missing_tickers: DataFrame | None = None
        message = self.rule.message
        if self.rule is ALL_TICKERS_PRESENT:
            self.missing_tickers = find_missing_tickers(batch_df, expected_tickers)
            message = f"{message}: {write_values_report(self.missing_tickers)}"
        super().__init__(message)


def require_valid(batch_df: DataFrame, expected_tickers: Universe) -> None:
    """Validate a batch and raise `BatchRejected` for the lowest-numbered failed rule."""
    expected_tickers = as_universe(batch_df.sparkSession, expected_tickers)
    rejection = build_rule_report(batch_df, expected_tickers).filter("rejects").first()
    if rejection:
        raise BatchRejected(rejection.rule_no, batch_df, expected_tickers)


def audit_batch(batch_df: DataFrame, expected_tickers: DataFrame) -> DataFrame:
    """Return the batch's rule report, logging any rejection instead of raising it."""
    report_df = build_rule_report(batch_df, expected_tickers)
    results = [row.asDict() for row in report_df.collect()]
    for result in results:
        if result["rejects"]:
            log.error(
                "The batch is rejected: %s",
                BatchRejected(result["rule_no"], batch_df, expected_tickers),
            )
    return literal_frame(batch_df.sparkSession, results, dict(report_df.dtypes))


def find_missing_tickers(batch_df: DataFrame, expected_tickers: DataFrame) -> DataFrame:
    """Return the expected tickers that have no rows in the batch."""
    return expected_tickers.select("ticker").subtract(
        batch_df.select("ticker").distinct()
    )


def build_rule_report(batch_df: DataFrame, expected_tickers: DataFrame) -> DataFrame:
    """Return each rule's `violations` count, with `rejects` flagging the first failed rule.

    Violations are counted per row, except that each duplicate key or missing ticker counts once.
    """
    row_counts_df = batch_df.withColumns(nan_as_null()).selectExpr(
        *(
            f"count_if({r.broken_when}) AS rule_{r.number}"
            for r in get_row_level_rules(QUALITY_RULES)
        )
    )
    batch_counts_df = (
        batch_df.groupBy(*BAR_KEY)
        .agg(count("*").alias("copies"))
        .unionByName(expected_tickers.select("ticker"), allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            expr("count_if(copies > 1) AS repeated_keys"), count("copies").alias("keys")
        )
        .selectExpr(
            f"coalesce(sum(repeated_keys), 0) AS rule_{UNIQUE_KEYS.number}",
            f"count_if(keys = 0) AS rule_{ALL_TICKERS_PRESENT.number}",
        )
    )
    ordered_counts_sql = ", ".join(f"max(rule_{rule.number})" for rule in QUALITY_RULES)
    return (
        row_counts_df.unionByName(batch_counts_df, allowMissingColumns=True)
        .selectExpr(f"array({ordered_counts_sql}) AS counts")
        .selectExpr(
            "array_position(transform(counts, n -> n > 0), true) AS lowest_broken",
            "posexplode(counts) AS (index, violations)",
        )
        .selectExpr(
            "index + 1 AS rule_no", "violations", "index + 1 = lowest_broken AS rejects"
        )
    )


def validate_batches(
    df: DataFrame,
    expected_tickers: DataFrame,
    batch_col: str,
    rules: Sequence[Rule] = QUALITY_RULES,
) -> DataFrame:
    """Validate all batches in one pass, returning `batch_rows` and `failed_rule` per `batch_col`.

    `expected_tickers` maps each batch to its tickers. Rows are aggregated by ticker and day block,
    then by ticker, then by batch, so that a very large batch does not cause skew.
    """
    return (
        validate_batch_tickers(df, expected_tickers, batch_col, rules)
        .groupBy(batch_col)
        .agg(
            F.sum("batch_rows").alias("batch_rows"),
            F.min("failed_rule").alias("failed_rule"),
        )
    )


def validate_batch_tickers(
    df: DataFrame,
    expected_tickers: DataFrame,
    batch_col: str,
    rules: Sequence[Rule] = QUALITY_RULES,
) -> DataFrame:
    """Return `batch_rows` and the lowest `failed_rule` per batch and present or expected ticker."""
    blocks_df = (
        df.withColumns(nan_as_null())
        .groupBy(batch_col, "ticker", day_block("date").alias("block"))
        .agg(
            count("*").alias("batch_rows"),
            least(
                F.min(first_failed_rule(rules)),
                when(
                    count("date") > count_distinct_days_in_block("date"),
                    UNIQUE_KEYS.number,
                ),
            ).alias("failed_rule"),
        )
    )
    return (
        blocks_df.unionByName(
            expected_tickers.select(batch_col, "ticker"), allowMissingColumns=True
        )
        .groupBy(batch_col, "ticker")
        .agg(
            expr("coalesce(sum(batch_rows), 0) AS batch_rows"),
            when(count("batch_rows") == 0, ALL_TICKERS_PRESENT.number)
            .otherwise(F.min("failed_rule"))
            .alias("failed_rule"),
        )
    )


def find_rule_violations(
    df: DataFrame, rules: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """Return each invalid row once per row-level rule it violates, tagged with `rule_no`."""
    rule_numbers_sql = ", ".join(
        f"if({r.broken_when}, {r.number}, NULL)" for r in get_row_level_rules(rules)
    )
    return (
        df.withColumns(nan_as_null())
        .filter(first_failed_rule(rules).isNotNull())
        .withColumn("rule_no", expr(f"explode(array({rule_numbers_sql}))"))
        .filter("rule_no IS NOT NULL")
    )


def find_duplicate_keys(feed_df: DataFrame) -> DataFrame:
    """Return keys duplicated within a download, with `variants` counting their distinct values.

    Duplicates are rare, so they are found by shuffling only the keys. Measures are shuffled only
    to compare the duplicates.
    """
    key_cols = ("download_id", "date", "ticker")
    # Use a struct as the join key: unlike plain columns, its fields are compared null-safely.
    join_key = struct(*key_cols).alias("key")
    duplicate_keys_df = materialize(
        feed_df.groupBy(*key_cols).count().filter(col("count") > 1).select(join_key)
    )
    keyed_df = feed_df.withColumns(nan_as_null()).select(join_key, "feed_id", *MEASURES)
    return (
        lookup_join(keyed_df, duplicate_keys_df, ["key"], "left_semi")
        .groupBy("key", *MEASURES)
        .agg(F.min("feed_id").alias("feed_id"), count("*").alias("copies"))
        .groupBy("key")
        .agg(
            F.min("feed_id").alias("first_feed_id"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
        .select("first_feed_id", "key.*", "copies", "variants")
    )
