"""Compute the Gram matrix Z' Z, where each row of Z is a standardized return series."""

import numpy as np
import pyarrow as pa

from barwright.kernels.series import (
    Batches,
    from_matrix,
    build_return_matrix,
    to_matrix,
    normalize_returns,
)

_SERIES_PER_PRODUCT = 2048
_DAYS_PER_STRIPE = 16


def partial_products(batches: Batches, axis: np.ndarray) -> Batches:
    """Yield a task's partial Gram matrices, split into stripes of days to be summed independently.

    An extra last column holds the number of returns on each day.
    """
    for batch in batches:
        for offset in range(0, len(batch), _SERIES_PER_PRODUCT):
            returns, observed = build_return_matrix(
                batch.slice(offset, _SERIES_PER_PRODUCT), axis
            )
            z = normalize_returns(returns, observed)[0] * np.sqrt(
                observed.sum(axis=1, keepdims=True) - 1
            )
            for stripe, start in enumerate(range(0, len(axis), _DAYS_PER_STRIPE)):
                days = slice(start, start + _DAYS_PER_STRIPE)
                cells = np.column_stack(
                    [z[:, days].T @ z, observed[:, days].sum(axis=0)]
                )
                yield pa.record_batch(
                    {"stripe": [stripe], "cells": from_matrix(cells.reshape(1, -1))}
                )


def sum_stripe(key: tuple, batches: Batches) -> Batches:
    """Sum the partial products for one stripe, one batch at a time."""
    cells = sum(
        to_matrix(batch["cells"]).sum(axis=0, keepdims=True) for batch in batches
    )
    yield pa.record_batch({"stripe": [key[0].as_py()], "cells": from_matrix(cells)})
