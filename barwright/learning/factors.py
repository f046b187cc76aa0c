"""Extract statistical factors from the market's daily returns."""

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barwright.analytics.prices import build_return_series
from barwright.kernels import gram
from barwright.operators.calendar import MarketCalendar
from barwright.runtime.literals import empty_frame, literal_frame

NUM_FACTORS = 3

# Relative tolerance for treating vector entries as tied.
TOLERANCE = 1e-10

# Squared singular values below this fraction of the largest are treated as numerically zero.
NOISE_THRESHOLD = 1e-13

_SCORES_SCHEMA = {
    "factor": "int",
    "date": "date",
    "score": "double",
    "explained_share": "double",
}


def extract_return_factors(
    prices: DataFrame, n_factors: int = NUM_FACTORS
) -> DataFrame:
    """Return the top right singular vectors of the standardized ticker-by-day return matrix Z.

    Each vector has unit norm, and its largest-magnitude entry is positive. They are eigenvectors of
    the Gram matrix Z' Z, which Spark aggregates in one pass. It has one row and column per market
    day regardless of the number of tickers: 5 MB for three years, and 320 MB for 25.
    """
    spark = prices.sparkSession
    calendar = MarketCalendar.of(prices)
    if not calendar:
        return empty_frame(spark, _SCORES_SCHEMA)
    axis = np.array(calendar.epoch_days())
    series = build_return_series(prices).filter("varies")
    gram_matrix, return_counts = _compute_gram_matrix(series, axis)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    top_indices = np.flatnonzero(eigenvalues > NOISE_THRESHOLD * eigenvalues[-1])[::-1][
        :n_factors
    ]
    explained_ratios = eigenvalues[top_indices] / gram_matrix.trace()
    components = zip(
        map(_normalize_sign, eigenvectors.T[top_indices]), explained_ratios, strict=True
    )
    scores = (
        {
            "factor": n,
            "date": calendar.dates[day],
            "score": vector[day],
            "explained_share": ratio,
        }
        for n, (vector, ratio) in enumerate(components, start=1)
        for day in np.flatnonzero(return_counts)
    )
    return literal_frame(spark, scores, _SCORES_SCHEMA)


def _compute_gram_matrix(
    series: DataFrame, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix Z' Z and the number of returns on each day."""
    schema = "stripe bigint, cells array<double>"
    stripes = (
        series.mapInArrow(partial(gram.partial_products, axis=axis), schema)
        .groupBy("stripe")
        .applyInArrow(gram.sum_stripe, schema)
        .toArrow()
    )
    total = np.zeros((len(axis), len(axis) + 1))
    if len(stripes):
        total = (
            pc.list_flatten(stripes.sort_by("stripe")["cells"])
            .to_numpy()
            .reshape(total.shape)
        )
    return total[:, :-1], total[:, -1]


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Resolve a singular vector's arbitrary sign so its first largest-magnitude entry is positive."""
    magnitudes = np.abs(vector)
    return vector * np.sign(
        vector[np.argmax(magnitudes >= magnitudes.max() * (1 - TOLERANCE))]
    )
