"""Tuning heuristics based on input size. They affect execution plans, never results."""

import math

from pyspark.sql import DataFrame, SparkSession

from barwright.runtime.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.barwright.rowsPerTask"
ROWS_PER_SORT_SETTING = "spark.barwright.rowsPerSort"
SMALL_INPUT_SETTING = "spark.barwright.smallInputBytes"
DEFAULT_ROWS_PER_TASK = 250_000
DEFAULT_ROWS_PER_SORT = 250_000
BYTES_PER_ROW = 64


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum useful task count for this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of `df`. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input fits in one task, so a profiling pass is not worth its cost."""
    spark = df.sparkSession
    limit = (
        spark.conf.get(SMALL_INPUT_SETTING, None)
        or get_rows_per_task(spark) * BYTES_PER_ROW
    )
    return estimate_input_bytes(df) <= int(limit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast join threshold."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless its input is small enough that recomputing is cheaper."""
    return df if is_small_input(df) else materialize(df)


def choose_task_count(df: DataFrame) -> int:
    """Choose one task per core for small inputs, or the session's maximum task count otherwise."""
    spark = df.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_small_input(df)
        else get_max_tasks(spark)
    )


def choose_sort_task_count(df: DataFrame) -> int:
    """Return `choose_task_count`, increased as needed to bound the rows sorted per task.

    Adaptive query execution coalesces shuffle partitions but does not add any for windows or
    non-skewed joins, so per-task memory would otherwise grow with the input.
    """
    if is_small_input(df):
        return choose_task_count(df)
    rows_per_sort = int(
        df.sparkSession.conf.get(ROWS_PER_SORT_SETTING, str(DEFAULT_ROWS_PER_SORT))
    )
    return max(choose_task_count(df), math.ceil(df.count() / rows_per_sort))


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns` to parallelize a CPU-intensive step.

    Adaptive query execution sizes partitions by bytes and would run a small input on one core.
    """
    return df.repartition(choose_task_count(df), *columns)
