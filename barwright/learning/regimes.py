"""Detect calm and stressed market regimes.

Spark aggregates all bars and economic releases into one row per market day. A two-state hidden
Markov model is fitted to that series, whose size is bounded by the calendar. The market move is the
emission, and economic indicators drive the time-varying transition probabilities (Filardo, 1994).
If the indicators were emissions too, their slow trends would split the history into long eras
instead of regimes.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, try_divide

from barwright.analytics.economy import NATIONAL_SERIES, get_readings_as_of
from barwright.analytics.prices import (
    compute_bar_returns,
    ticker_window,
    unbounded_window,
)
from barwright.functions.numbers import clip
from barwright.runtime.literals import empty_frame, literal_frame

log = logging.getLogger(__name__)

# Returns are clipped to this multiple of the ticker's mean absolute return, so that bad prices are
# not mistaken for market stress.
MOVE_LIMIT = 5.0
MAX_ITERATIONS = 100
VARIANCE_FLOOR = 0.01

# Prior daily log-odds of staying in the same state, implying a duration of about a month.
PERSISTENCE = 3.0

_INDICATORS = tuple(code.lower() for code in NATIONAL_SERIES)
_REGIMES_SCHEMA = {
    "date": "date",
    "regime": "string",
    "stress_probability": "double",
    **dict.fromkeys(("market_return", "turbulence", *_INDICATORS), "double"),
}


def detect_market_regimes(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Retrospectively label each market day `calm` or `stressed`, with the supporting metrics."""
    daily_rows = sorted(
        compute_market_conditions(prices, observations).collect(),
        key=lambda row: row.date,
    )
    if not daily_rows:
        return empty_frame(prices.sparkSession, _REGIMES_SCHEMA)
    stress_probs = _estimate_stress_probabilities(daily_rows)
    log.info(
        "%d of %d market days were stressed",
        (stress_probs > 0.5).sum(),
        len(daily_rows),
    )
    labelled_rows = (
        {
            **row.asDict(),
            "regime": "stressed" if p > 0.5 else "calm",
            "stress_probability": p,
        }
        for row, p in zip(daily_rows, stress_probs, strict=True)
    )
    return literal_frame(prices.sparkSession, labelled_rows, _REGIMES_SCHEMA)


def compute_market_conditions(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute return statistics per market day and join the national indicators as of that day.

    Returns are normalized by each ticker's mean absolute return, so the mix of listed security
    types does not matter. `market_move` is their mean, and `turbulence` their mean absolute value.
    """
    market_stats = (
        compute_bar_returns(prices)
        .withColumn(
            "usual", avg(F.abs("daily_return")).over(unbounded_window(ticker_window()))
        )
        .withColumn("move", clip(try_divide("daily_return", "usual"), MOVE_LIMIT))
        .groupBy("date")
        .agg(
            expr("avg(move * usual) AS market_return"),
            expr("avg(move) AS market_move"),
            expr("stddev_pop(move) AS dispersion"),
            expr("avg(abs(move)) AS turbulence"),
        )
    )
    pivot_exprs = (
        expr(f"max(reading) FILTER (WHERE series_code = '{code}') AS {code.lower()}")
        for code in NATIONAL_SERIES
    )
    indicators = (
        get_readings_as_of(observations, prices, NATIONAL_SERIES)
        .groupBy("date")
        .agg(*pivot_exprs)
    )
    market_days = prices.select("date").distinct()
    return market_days.join(market_stats, "date", "left").join(
        indicators, "date", "left"
    )


def _estimate_stress_probabilities(daily_rows: Sequence[Row]) -> np.ndarray:
    """Fit the HMM by expectation-maximization, treating the higher-turbulence state as stressed."""
    observed = np.array([row.market_move is not None for row in daily_rows])
    moves, turbulence = _compute_z_scores(daily_rows, ("market_move", "turbulence")).T
    if not (moves.any() and turbulence.any()):
        return np.zeros(len(daily_rows))

    # The daily log-odds of stress have one term for the previous state and one per indicator.
    indicators = _compute_z_scores(daily_rows, _INDICATORS)[:, None].repeat(2, axis=1)
    features = np.concatenate(
        [np.broadcast_to(np.eye(2), (len(daily_rows), 2, 2)), indicators], axis=2
    )
    weights = prior = np.array([-PERSISTENCE, PERSISTENCE, *np.zeros(len(_INDICATORS))])
    stress_probs = np.where(turbulence > 0, 0.9, 0.1)
    likelihood = np.ones((len(daily_rows), 2))
    for _ in range(MAX_ITERATIONS):
        likelihood[observed] = _compute_likelihoods(
            moves[observed], stress_probs[observed]
        )
        p_to_stress = 1 / (1 + np.exp(-features @ weights))
        joint_probs = _run_forward_backward(
            likelihood, np.stack([1 - p_to_stress, p_to_stress], axis=2)
        )

        # Take one Newton step of a logistic regression regularized towards the prior.
        prev_state_probs = joint_probs.sum(axis=2)
        gradient = np.einsum(
            "ds,dst->t", joint_probs[:, :, 1] - prev_state_probs * p_to_stress, features
        )
        hessian = np.einsum(
            "ds,dst,dsu->tu",
            prev_state_probs * p_to_stress * (1 - p_to_stress),
            features,
            features,
        )
        weights = weights + np.linalg.solve(
            hessian + np.eye(len(prior)), gradient + prior - weights
        )

        stress_probs, prev_estimate = joint_probs.sum(axis=1)[:, 1], stress_probs
        if np.abs(stress_probs - prev_estimate).max() < 1e-4:
            break
    return np.clip(
        stress_probs if turbulence @ stress_probs >= 0 else 1 - stress_probs, 0.0, 1.0
    )


def _compute_z_scores(rows: Sequence[Row], columns: Sequence[str]) -> np.ndarray:
    """Standardize the given columns, using 0 for missing values and constant columns."""
    values = np.ma.masked_invalid(
        np.array([[row[c] for c in columns] for row in rows], dtype=float)
    )
    return ((values - values.mean(axis=0)) / values.std(axis=0)).filled(0.0)


def _compute_likelihoods(moves: np.ndarray, stress_probs: np.ndarray) -> np.ndarray:
    """Fit a Gaussian per state and return each move's relative emission likelihoods."""
    weights = np.column_stack([1 - stress_probs, stress_probs]) + 1e-9
    weights /= weights.sum(axis=0)
    squared_deviations = (moves[:, None] - moves @ weights) ** 2
    variances = (squared_deviations * weights).sum(axis=0) + VARIANCE_FLOOR
    log_likelihoods = -(squared_deviations / variances + np.log(variances)) / 2
    return np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))


def _run_forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each day's joint posterior over the previous and current state."""
    steps = transitions * likelihood[:, None, :]
    alpha = np.full((len(steps), 2), 0.5)
    beta = np.ones((len(steps), 2))
    for day in range(1, len(steps)):
        forward = alpha[day - 1] @ steps[day - 1]
        backward = steps[-day] @ beta[-day]
        alpha[day], beta[-day - 1] = forward / forward.sum(), backward / backward.sum()
    joint = alpha[:, :, None] * steps * beta[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)
