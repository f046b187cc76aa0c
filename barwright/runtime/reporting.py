"""Helpers for reporting arbitrarily large sets of rejected or missing values."""

from logging import Logger
from uuid import uuid4

from pyspark.sql import DataFrame

from barwright.runtime.scratch import get_checkpoint_dir

REPORT_FOLDER_SETTING = "spark.barwright.reportDir"
EXAMPLES_PER_MESSAGE = 20


def write_values_report(df: DataFrame) -> str | None:
    """Write a single-column DataFrame as a Parquet report and return a summary, or None if empty.

    The summary includes example values, the row count and the location. Reports are never deleted.
    """
    examples = [
        repr(row[0]) for row in df.orderBy(*df.columns).take(EXAMPLES_PER_MESSAGE)
    ]
    if not examples:
        return None
    spark, row_count = df.sparkSession, len(examples)
    report_dir = spark.conf.get(REPORT_FOLDER_SETTING, None) or get_checkpoint_dir(
        spark
    )
    location = f"{report_dir}/barwright-report-{uuid4().hex}"
    df.write.parquet(location)
    if row_count == EXAMPLES_PER_MESSAGE:
        row_count = spark.read.schema(df.schema).parquet(location).count()
    preview = ", ".join(examples + ["..."] * (row_count > len(examples)))
    return f"{{{preview}}} ({row_count} in all, listed in {location})"


def warn_on_values(logger: Logger, subject: str, df: DataFrame) -> None:
    """Write a report and log a warning if the single-column DataFrame is not empty."""
    if summary := write_values_report(df):
        logger.warning("%s: %s", subject, summary)


def count_by(df: DataFrame, column: str) -> dict:
    """Collect row counts per value of a low-cardinality column, such as a label or date."""
    return dict(df.groupBy(column).count().collect())
