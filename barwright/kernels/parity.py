"""Risk parity solver: find x > 0 such that x * (R x) = 1 using Newton's method (Spinu, 2013).

Each row of Z is a unit-norm return series, and R = s Z Z' + (1 - s) I is their correlation matrix,
shrunk by factor s. The solution minimizes x' R x / 2 - sum(log x), and the weights are
proportional to x / volatility.

The Hessian is a diagonal matrix plus `factor @ factor.T`, for any such factorization of s Z Z'. By
the Woodbury identity, each step needs only sums over the holdings, which can be distributed across
any number of tasks.
"""

import numpy as np
import pyarrow as pa

from barwright.kernels.series import (
    Batches,
    Rows,
    from_matrix,
    build_return_matrix,
    to_matrix,
    normalize_returns,
)

SHRINKAGE = 0.9
TOLERANCE = 1e-10
MAX_STEPS = 500


def solve_portfolio(holdings: pa.Table) -> pa.Table:
    """Compute risk parity weights for a portfolio that fits in a single task."""
    factor, volatility = _compute_correlation_factor(holdings)
    # Reduce the factor to at most as many columns as rows to keep the linear systems small.
    factor, x = np.linalg.qr(factor.T, mode="r").T, np.full(
        len(factor), len(factor) ** -0.5
    )
    for _ in range(MAX_STEPS):
        step = _compute_newton_step(
            factor, x, _solve_coupling(_compute_coupling_sums(factor, x))
        )
        max_relative_step = np.abs(step / x).max()
        x -= step / (1 + max_relative_step)
        if max_relative_step < TOLERANCE:
            weights = x / volatility / (x / volatility).sum()
            return holdings.select(["portfolio_id", "ticker"]).append_column(
                "weight", [weights]
            )
    raise ArithmeticError(
        f"No risk parity found for portfolio {holdings['portfolio_id'][0]}"
    )


def partial_sums(batches: Batches, axis: np.ndarray) -> Batches:
    """Yield the partial `sums` for the next Newton step, per batch and portfolio."""
    for batch in filter(len, batches):
        factor = _compute_correlation_factor(batch, axis)[0]
        x = batch["x"].to_numpy()
        portfolio_ids = batch["portfolio_id"]
        for portfolio_id in portfolio_ids.unique().to_pylist():
            mask = portfolio_ids.to_numpy() == portfolio_id
            sums = from_matrix(
                _compute_coupling_sums(factor[mask], x[mask]).reshape(1, -1)
            )
            yield pa.record_batch({"portfolio_id": [portfolio_id], "sums": sums})


def couple(key: tuple, batches: Batches) -> Batches:
    """Accumulate a portfolio's partial sums batch by batch and solve for its `coupling` vector."""
    sums = sum(to_matrix(batch["sums"]).sum(axis=0) for batch in batches)
    coupling = _solve_coupling(sums.reshape(int(np.sqrt(len(sums))), -1))
    yield pa.record_batch(
        {"portfolio_id": [key[0].as_py()], "coupling": from_matrix(coupling[None])}
    )


def with_steps(batches: Batches, axis: np.ndarray) -> Batches:
    """Replace the `coupling` column with each holding's Newton `step` and `volatility`."""
    for batch in filter(len, batches):
        factor, volatility = _compute_correlation_factor(batch, axis)
        step = _compute_newton_step(
            factor, batch["x"].to_numpy(), to_matrix(batch["coupling"])
        )
        batch_with_step = batch.drop_columns("coupling").append_column(
            "step", pa.array(step)
        )
        yield batch_with_step.append_column("volatility", pa.array(volatility))


def _compute_correlation_factor(
    holdings: Rows, axis: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    normalized, volatility = normalize_returns(*build_return_matrix(holdings, axis))
    return np.sqrt(SHRINKAGE) * normalized, volatility


def _compute_separable_terms(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian diagonal terms that do not depend on other holdings."""
    return (1 - SHRINKAGE) * x - 1 / x, 1 - SHRINKAGE + x**-2


def _compute_coupling_sums(factor: np.ndarray, x: np.ndarray) -> np.ndarray:
    gradient, hessian_diag = _compute_separable_terms(x)
    return factor.T @ np.column_stack(
        [factor / hessian_diag[:, None], x - gradient / hessian_diag]
    )


def _solve_coupling(sums: np.ndarray) -> np.ndarray:
    """Solve for the portfolio's return series after a full step, which couples the holdings."""
    return np.linalg.solve(np.eye(len(sums)) + sums[:, :-1], sums[:, -1])


def _compute_newton_step(
    factor: np.ndarray, x: np.ndarray, coupling: np.ndarray
) -> np.ndarray:
    gradient, hessian_diag = _compute_separable_terms(x)
    return (gradient + (factor * coupling).sum(axis=1)) / hessian_diag
