"""Date expressions, including bitmask encoding of sets of days.

A block of 64 consecutive days fits in one long. Grouping by block instead of by day gives exact
distinct day counts, while each task shuffles one row per block instead of about forty.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, month, trunc, year

DAYS_PER_BLOCK = 64


def day_block(column: str) -> Column:
    """Return the index of the 64-day block containing the date, counted from the Unix epoch."""
    return expr(f"shiftright(unix_date({column}), 6)")


def day_bit(column: str) -> Column:
    """Return the single-bit mask for the date within its block."""
    return expr(f"shiftleft(1L, pmod(unix_date({column}), {DAYS_PER_BLOCK}))")


def earlier_day_bits(column: str) -> Column:
    """Return the bitmask of all days before the date within its block."""
    return expr(f"~shiftleft(-1L, pmod(unix_date({column}), {DAYS_PER_BLOCK}))")


def count_distinct_days_in_block(column: str) -> Column:
    """Aggregate: count the distinct dates in a group. All dates must be in the same block."""
    return bit_count(bit_or(day_bit(column)))


def month_start(column: str) -> Column:
    """Truncate the date to the first day of its month, aliased as `month`."""
    return trunc(column, "month").alias("month")


def value_at_month_offset(column: str, offset: int, partition_column: str) -> Column:
    """Return the series value `offset` calendar months from the row's `month`, or null if absent."""
    window = Window.partitionBy(partition_column).orderBy(
        year("month") * 12 + month("month")
    )
    return F.max(column).over(window.rangeBetween(offset, offset))
