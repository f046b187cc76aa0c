"""Reconcile each download's delivered data against its request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
    xxhash64,
)

from barwright.functions.bars import BAR_KEY, is_complete
from barwright.functions.days import month_start
from barwright.operators.normalize import filter_complete_bars
from barwright.operators.quality import validate_batches
from barwright.operators.rules import LOAD_RULES, QUALITY_RULES, Rule

# 2^14 HyperLogLog registers give a standard error of 0.8% in a 16 KB sketch.
SKETCH_PRECISION = 14


def get_requested_tickers(downloads: DataFrame) -> DataFrame:
    """Return one row per download and distinct non-null requested ticker."""
    return downloads.selectExpr(
        "download_id", "explode(array_distinct(array_compact(tickers))) AS ticker"
    )


def count_delivered_rows(feed: DataFrame) -> DataFrame:
    """Count total rows (`rows_landed`) and complete rows (`rows_kept`) per download and ticker."""
    return feed.groupBy("download_id", "ticker").agg(
        count("*").alias("rows_landed"), count_if(is_complete()).alias("rows_kept")
    )


def validate_download_batches(
    downloads: DataFrame, feed: DataFrame, rules: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """Validate each logged download as a batch that must contain every requested ticker."""
    validation_results = validate_batches(
        feed, get_requested_tickers(downloads), "download_id", rules
    )
    return (
        downloads.select("download_id")
        .join(validation_results, "download_id", "left")
        .fillna({"batch_rows": 0})
        .withColumn("passed", col("failed_rule").isNull())
    )


def download_profile(feed: DataFrame) -> DataFrame:
    """Count landed, incomplete and retained rows, and retained tickers, per download."""
    return (
        count_delivered_rows(feed)
        .groupBy("download_id")
        .agg(
            F.sum("rows_landed").alias("rows_landed"),
            F.sum(col("rows_landed") - col("rows_kept")).alias("rows_incomplete"),
            F.sum("rows_kept").alias("rows_kept"),
            count_if(col("rows_kept") > 0).alias("tickers_kept"),
        )
    )


def find_undelivered_tickers(downloads: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the requested tickers for which a download delivered no complete bars."""
    return (
        get_requested_tickers(downloads)
        .join(count_delivered_rows(feed), ["download_id", "ticker"], "left")
        .fillna({"rows_landed": 0, "rows_kept": 0})
        .filter("rows_kept = 0")
        .drop("rows_kept")
    )


def find_unfulfilled_ranges(downloads: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each ticker's requested date ranges that no loadable download covers.

    One sweep-line pass over each ticker's range endpoints merges overlapping requests and subtracts
    fulfilled ones. Endpoints are pre-aggregated per day, so a ticker that appears in every request
    does not cause skew.
    """
    validation_results = validate_download_batches(
        downloads, filter_complete_bars(feed), LOAD_RULES
    )
    endpoints = (
        downloads.filter("start_date < end_date")
        .join(validation_results, "download_id")
        .selectExpr("*", "explode(array_compact(tickers)) AS ticker")
        .selectExpr(
            "ticker", "passed", "stack(2, start_date, 1, end_date, -1) AS (date, step)"
        )
        .groupBy("ticker", "date")
        .agg(expr("sum(step) AS asked"), expr("sum(if(passed, step, 0)) AS answered"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    is_unfulfilled = (F.sum("asked").over(ticker_window) > 0) & (
        F.sum("answered").over(ticker_window) == 0
    )
    return (
        endpoints.withColumn("is_open", is_unfulfilled)
        .withColumn("was_open", lag("is_open", 1, False).over(ticker_window))
        .filter("is_open != was_open")
        .withColumn("end_date", lead("date").over(ticker_window))
        .filter("is_open")
        .selectExpr("ticker", "date AS start_date", "end_date")
    )


def estimate_feed_size(feed: DataFrame) -> DataFrame:
    """Estimate distinct ticker and bar counts per trading month and overall (period `all`).

    Only sketches are shuffled, and the total merges the monthly sketches instead of rescanning.
    """
    sketches = (
        feed.dropna(subset=list(BAR_KEY))
        .groupBy(month_start("date"))
        .agg(
            count("*").alias("rows_landed"),
            hll_sketch_agg(xxhash64("ticker"), SKETCH_PRECISION).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), SKETCH_PRECISION).alias("bars"),
        )
    )
    total = sketches.agg(
        coalesce(F.sum("rows_landed"), lit(0)).alias("rows_landed"),
        hll_union_agg("tickers").alias("tickers"),
        hll_union_agg("bars").alias("bars"),
    )
    return sketches.unionByName(total, allowMissingColumns=True).select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
        "rows_landed",
        _estimate_distinct_count("tickers").alias("approx_tickers"),
        _estimate_distinct_count("bars").alias("approx_bars"),
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate cardinality, using a self-union so input order and duplicates have no effect."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
