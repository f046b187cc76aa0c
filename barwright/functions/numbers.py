"""Expressions on doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_samp,
    product,
    stddev_samp,
    try_divide,
    when,
)

TRADING_DAYS_PER_YEAR = 252
NOISE_FLOOR = 1e-9


def is_finite(column: str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark sorts above infinity."""
    return (col(column) > -math.inf) & (col(column) < math.inf)


def is_finite_positive(column: str) -> Column:
    """Check that the value is finite and positive, and therefore a valid price and divisor."""
    return (col(column) > 0.0) & (col(column) < math.inf)


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return `new / old - 1`, or null if `old` is null or 0."""
    return try_divide(new, old) - 1


def annualize(daily_stddev: Column) -> Column:
    """Annualize a daily standard deviation, or a ratio with one as its denominator."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def clip(value: Column, limit: float) -> Column:
    """Clip the value to `[-limit, limit]`. NaN maps to `limit`."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def zero_if_negligible(value: Column) -> Column:
    """Replace near-zero values with 0 to remove floating-point cancellation error."""
    return when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def varies(column: str) -> Column:
    """Aggregate: check that a group's values are not all equal. Exact, unlike a variance test."""
    return F.min(column) < F.max(column)


def compound_returns(column: str) -> Column:
    """Aggregate: compound consecutive returns into a total return."""
    return product(col(column) + 1) - 1


def correlation(left: str, right: str) -> Column:
    """Aggregate: compute Pearson correlation; null instead of an error if a column is constant."""
    stddev_product = stddev_samp(left) * stddev_samp(right)
    return when(
        varies(left) & varies(right),
        try_divide(covar_samp(left, right), stddev_product),
    )
