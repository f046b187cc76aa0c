"""Fit an ordinary least squares (OLS) regression per group in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def fit_per_group(
    df: DataFrame, group_col: str, target_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each group's OLS fit: `rows`, `intercept`, a slope per feature and `r_squared`.

    Slope columns are named after their features. Groups without a unique solution are dropped.
    A constant target gives slopes of 0 and a null `r_squared`. Only means and covariances are
    aggregated; the normal equations are then solved by Gaussian elimination on the `c_i_j`
    columns, where the target has the last index.
    """
    names = [*feature_cols, target_col]
    target_idx = len(feature_cols)
    moments = [
        "count(*) AS rows",
        *(f"avg({name}) AS mean_{i}" for i, name in enumerate(names)),
        *(f"min({name}) < max({name}) AS varies_{i}" for i, name in enumerate(names)),
        *(
            f"covar_pop({names[i]}, {names[j]}) AS c_{i}_{j}"
            for i, j in _upper_triangle_indices(0, target_idx)
        ),
    ]
    equations_df = df.groupBy(group_col).agg(*map(expr, moments))
    covariance_exprs = {
        f"c_{i}_{j}": f"if(varies_{i} AND varies_{j}, c_{i}_{j}, 0)"
        for i, j in _upper_triangle_indices(0, target_idx)
    }
    equations_df = _with_sql_columns(equations_df, covariance_exprs)
    equations_df = _with_sql_columns(
        equations_df, {f"variance_{i}": f"c_{i}_{i}" for i in range(target_idx + 1)}
    )

    for p in range(target_idx):
        elimination_exprs = {
            f"c_{i}_{j}": f"c_{i}_{j} - try_divide(c_{p}_{i}, c_{p}_{p}) * c_{p}_{j}"
            for i, j in _upper_triangle_indices(p + 1, target_idx)
        }
        equations_df = _with_sql_columns(equations_df, elimination_exprs)
    for p in reversed(range(target_idx)):
        solved_terms = "".join(
            f" - c_{p}_{j} * {names[j]}" for j in range(p + 1, target_idx)
        )
        equations_df = _with_sql_columns(
            equations_df,
            {names[p]: f"try_divide(c_{p}_{target_idx}{solved_terms}, c_{p}_{p})"},
        )

    is_full_rank = " AND ".join(
        f"c_{p}_{p} > {COLLINEARITY_TOLERANCE} * variance_{p}"
        for p in range(target_idx)
    )
    explained_mean = " + ".join(
        f"{name} * mean_{i}" for i, name in enumerate(feature_cols)
    )
    return equations_df.filter(is_full_rank).selectExpr(
        group_col,
        "rows",
        f"mean_{target_idx} - ({explained_mean}) AS intercept",
        *feature_cols,
        f"1 - try_divide(c_{target_idx}_{target_idx}, variance_{target_idx}) AS r_squared",
    )


def _upper_triangle_indices(first: int, last: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(first, last + 1), 2))


def _with_sql_columns(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in column_exprs.items()})
