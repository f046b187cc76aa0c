"""Compute rolling variance and covariance efficiently by pooling smaller window frames.

Spark recomputes a sliding frame for every row. This module instead pools adjacent subframes into a
larger frame (Chan et al., 1979): 63 rows are 3 frames of 21, each of which is 3 frames of 7. Unlike
differencing cumulative sums, this loses no precision after an outlier, and a constant series has a
variance of exactly 0.

Moments are stored in four columns: the means `<prefix>_x` and `<prefix>_y`, the population variance
`<prefix>_xx` and the covariance `<prefix>_xy`. They are null if the frame is incomplete or contains
a null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    expr,
    lag,
    lit,
    regr_count,
    var_pop,
    when,
)

_MOMENTS = ("x", "y", "xx", "xy")
_POOL_SIZES = (2, 3, 5, 7)


def with_rolling_moments(
    df: DataFrame,
    prefix: str,
    x_col: str,
    y_col: str,
    window: WindowSpec,
    frame_size: int,
) -> DataFrame:
    """Add the rolling moments of `x_col` and `y_col` over the last `frame_size` rows."""
    if num_frames := next((n for n in _POOL_SIZES if frame_size % n == 0), None):
        subframe_df = with_rolling_moments(
            df, prefix, x_col, y_col, window, frame_size // num_frames
        )
        return with_pooled_moments(
            subframe_df, prefix, prefix, window, frame_size // num_frames, num_frames
        )
    if frame_size == 1:
        moments = [col(x_col), col(y_col), lit(0.0), lit(0.0)]
    else:
        frame = window.rowsBetween(1 - frame_size, 0)
        is_full = regr_count(x_col, y_col).over(frame) == frame_size
        aggregates = (avg(x_col), avg(y_col), var_pop(x_col), covar_pop(x_col, y_col))
        moments = [when(is_full, aggregate.over(frame)) for aggregate in aggregates]
    return df.withColumns(
        {f"{prefix}_{m}": v for m, v in zip(_MOMENTS, moments, strict=True)}
    )


def with_pooled_moments(
    df: DataFrame,
    output_prefix: str,
    input_prefix: str,
    window: WindowSpec,
    frame_size: int,
    num_frames: int,
) -> DataFrame:
    """Pool the `input_prefix` moments of `num_frames` adjacent frames of `frame_size` rows each."""
    lagged_cols = {
        f"_{moment}_{i}": lag(f"{input_prefix}_{moment}", i * frame_size).over(window)
        for moment in _MOMENTS
        for i in range(1, num_frames)
    }

    def mean_sql(terms: Iterable[str]) -> str:
        return f"(({' + '.join(terms)}) / {num_frames})"

    # Center the lagged means on the latest frame's mean so that equal means cancel exactly.
    offsets = {
        m: [f"(_{m}_{i} - {input_prefix}_{m})" for i in range(1, num_frames)]
        for m in "xy"
    }
    pooled_cols = {}
    for m in "xy":
        within_cov = mean_sql(
            [f"{input_prefix}_x{m}", *(f"_x{m}_{i}" for i in range(1, num_frames))]
        )
        mean_product = mean_sql(
            f"{a} * {b}" for a, b in zip(offsets["x"], offsets[m], strict=True)
        )
        between_cov = (
            f"({mean_product} - {mean_sql(offsets['x'])} * {mean_sql(offsets[m])})"
        )
        pooled_cols[f"{output_prefix}_{m}"] = expr(
            f"{input_prefix}_{m} + {mean_sql(offsets[m])}"
        )
        pooled_cols[f"{output_prefix}_x{m}"] = expr(f"{within_cov} + {between_cov}")
    return df.withColumns(lagged_cols).withColumns(pooled_cols).drop(*lagged_cols)
