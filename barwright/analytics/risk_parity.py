"""Risk parity allocations, in which every holding contributes equally to portfolio risk."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barwright.analytics.holdings import get_long_positions, prefilter_prices
from barwright.analytics.prices import build_return_series
from barwright.kernels import parity
from barwright.operators.calendar import MarketCalendar
from barwright.operators.skew import lookup_join, salted_join
from barwright.runtime.reporting import count_by
from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import choose_task_count

# Caps the holdings-by-days matrix at 32 MB for a portfolio solved in a single task.
MAX_CELLS_PER_TASK = 4_000_000

_WEIGHTS_SCHEMA = "portfolio_id bigint, ticker string, weight double"


def compute_risk_parity_weights(
    trades: DataFrame, prices: DataFrame, holdings_per_task: int | None = None
) -> DataFrame:
    """Compute a risk parity `weight` for each long position, summing to 1 per portfolio.

    Positions with too few or constant returns are excluded. Portfolios with up to
    `holdings_per_task` positions (derived from `MAX_CELLS_PER_TASK` by default) are solved in a
    single task. Larger ones stay distributed, and Spark aggregates each iteration's partial sums.
    Both paths take the same Newton steps from the same initial guess.
    """
    axis = np.array(MarketCalendar.of(prices).epoch_days())
    holdings_per_task = holdings_per_task or MAX_CELLS_PER_TASK // max(len(axis), 1)
    positions = materialize(get_long_positions(trades).drop("position"))
    large_portfolios = (
        positions.groupBy("portfolio_id")
        .count()
        .filter(col("count") > holdings_per_task)
    )
    series = build_return_series(prefilter_prices(positions, prices)).filter("varies")
    if large_portfolios.isEmpty():
        return _solve_within_tasks(salted_join(positions, series, ["ticker"]))
    series = materialize(series)
    single_task_holdings, distributed_holdings = (
        salted_join(
            lookup_join(positions, large_portfolios, ["portfolio_id"], how),
            series,
            ["ticker"],
        )
        for how in ("left_anti", "inner")
    )
    return _solve_within_tasks(single_task_holdings).unionByName(
        _solve_across_tasks(distributed_holdings, axis)
    )


def _solve_within_tasks(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("portfolio_id").applyInArrow(
        parity.solve_portfolio, _WEIGHTS_SCHEMA
    )


def _solve_across_tasks(holdings: DataFrame, axis: np.ndarray) -> DataFrame:
    columns = ("portfolio_id", "ticker", "days", "returns")
    partitioned = holdings.repartitionByRange(
        choose_task_count(holdings), "portfolio_id", "ticker"
    )
    initial_guess = partitioned.sortWithinPartitions("portfolio_id").selectExpr(
        *columns, "pow(count, -0.5) AS x"
    )
    unconverged = materialize(initial_guess)
    converged_weights = []
    for _ in range(parity.MAX_STEPS):
        steps = materialize(_with_newton_steps(unconverged, axis))
        step_sizes = materialize(
            steps.groupBy("portfolio_id").agg(expr("max(abs(step / x)) AS size"))
        )
        updated = lookup_join(steps, step_sizes, ["portfolio_id"])
        updated = updated.withColumn("x", expr("x - step / (1 + size)"))
        has_converged = col("size") < parity.TOLERANCE
        convergence_counts = count_by(
            step_sizes.withColumn("done", has_converged), "done"
        )
        if True in convergence_counts or not convergence_counts:
            converged_weights.append(
                updated.filter(has_converged).selectExpr(
                    *columns[:2], "x / volatility AS weight"
                )
            )
        if False not in convergence_counts:
            break
        unconverged = updated.filter(~has_converged).select(*columns, "x")
    else:
        raise ArithmeticError(
            f"Risk parity was not reached in {parity.MAX_STEPS} steps"
        )

    weights = reduce(DataFrame.union, converged_weights)
    totals = weights.groupBy("portfolio_id").agg(F.sum("weight").alias("total"))
    with_totals = lookup_join(weights, totals, ["portfolio_id"])
    return with_totals.selectExpr("portfolio_id", "ticker", "weight / total AS weight")


def _with_newton_steps(holdings: DataFrame, axis: np.ndarray) -> DataFrame:
    couplings = (
        holdings.mapInArrow(
            partial(parity.partial_sums, axis=axis),
            "portfolio_id bigint, sums array<double>",
        )
        .groupBy("portfolio_id")
        .applyInArrow(parity.couple, "portfolio_id bigint, coupling array<double>")
    )
    return lookup_join(holdings, couplings, ["portfolio_id"]).mapInArrow(
        partial(parity.with_steps, axis=axis),
        f"{holdings.schema.toDDL()}, step double, volatility double",
    )
