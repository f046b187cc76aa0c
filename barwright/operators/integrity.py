"""Data integrity tests for keys and values. Each returns rows of `test_name` and `failures`."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit


class IntegrityError(RuntimeError):
    """Raised when an integrity test required by a job fails."""


def check_referential_integrity(
    children: Mapping[str, DataFrame], parent: DataFrame, column: str
) -> DataFrame:
    """Count the rows in each named child table whose `column` has no match in `parent`.

    All children are tested in one aggregation, which shuffles per-value counts instead of rows.
    """
    tables = {**children, "parent": parent}
    tagged = (
        df.select(column, lit(name).alias("source")) for name, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(column)
        .agg(*(count_if(col("source") == name).alias(name) for name in tables))
        .filter((col("parent") == 0) | col(column).isNull())
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in children))
        .unpivot([], list(children), "test_name", "failures")
    )


def check_unique(name: str, df: DataFrame, column: str) -> DataFrame:
    """Count the values of `column` that occur more than once."""
    return _count_failures(name, df.groupBy(column).count().filter(col("count") > 1))


def check_accepted_values(
    name: str, df: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Count the rows whose `column` is null or not among the `accepted` values."""
    return _count_failures(
        name, df.filter(col(column).isNull() | ~col(column).isin(*accepted))
    )


def combine_test_results(*results: DataFrame) -> DataFrame:
    """Union the test results and add a `passed` column."""
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def require_tests_pass(*results: DataFrame) -> None:
    """Raise `IntegrityError` unless every test passes."""
    failed = dict(
        combine_test_results(*results).filter("NOT passed").drop("passed").collect()
    )
    if failed:
        raise IntegrityError(f"Failures per test: {failed}")


def _count_failures(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(lit(name).alias("test_name"), count("*").alias("failures"))
