"""Select the earliest or latest row per key, or the minimum and maximum value per column.

These use aggregations rather than windows, so each task pre-aggregates duplicate keys before the
shuffle. Aggregating column by column lets numeric columns use Spark's fast hash aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

_RANGE_AGGREGATES = ("min", "max")


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the maximum `order_col` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_col, "max")


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the minimum `order_col` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_col, "min")


def compute_value_ranges(df: DataFrame) -> dict[str, list]:
    """Return the minimum and maximum value of every column.

    String aggregates cannot use hash aggregation, so rows are grouped by the string columns first.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    agg_exprs = [
        f"{agg}({n}) AS {agg}_{n}"
        for n in df.columns
        if n not in string_cols
        for agg in _RANGE_AGGREGATES
    ]
    aggregated = df.groupBy(*string_cols).agg(count("*"), *map(expr, agg_exprs))
    aggregated = aggregated.withColumns(
        {f"{agg}_{n}": col(n) for n in string_cols for agg in _RANGE_AGGREGATES}
    )
    range_exprs = (
        f"array(min(min_{name}), max(max_{name})) AS {name}" for name in df.columns
    )
    return aggregated.selectExpr(*range_exprs).first().asDict()


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, agg: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    agg_exprs = [f"{agg}_by({name}, {order_col}) AS {name}" for name in value_cols]
    return df.groupBy(*keys).agg(
        *map(expr, [*agg_exprs, f"{agg}({order_col}) AS {order_col}"])
    )
