"""Cluster securities into risk and return profiles using k-means."""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    atan,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    stddev_samp,
    when,
)

from barwright.analytics.prices import MIN_RETURNS, compute_bar_returns
from barwright.functions.numbers import (
    TRADING_DAYS_PER_YEAR,
    annualize,
    is_finite,
    varies,
)
from barwright.operators.ordering import rank_all
from barwright.runtime.scratch import materialize

NUM_PROFILES = 5
FEATURES = ("mean_return", "volatility")

# Clustering has converged when at most this fraction of securities would be reassigned.
MAX_REASSIGNED_FRACTION = 0.02
MAX_ITERATIONS = 100
GRID_LINES = 128

Centers = Mapping[int, tuple[float, float]]


def cluster_risk_profiles(
    prices: DataFrame, n_clusters: int = NUM_PROFILES
) -> DataFrame:
    """Return each ticker's annualized mean return, annualized volatility and `cluster`.

    Clusters are numbered by ascending volatility. Lloyd's algorithm is initialized from equal-sized
    volatility bands, which MLlib's k-means does not support. This makes the result deterministic
    and never worse than those bands. Each iteration is one aggregation returning a row per cluster.
    """
    features = materialize(
        compute_bar_returns(prices)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_returns"),
            (avg("daily_return") * TRADING_DAYS_PER_YEAR).alias("mean_return"),
            annualize(stddev_samp("daily_return")).alias("volatility"),
        )
        .filter(col("n_returns") >= MIN_RETURNS)
    )
    points = _standardize_features(features)
    centers = _fit_coarse_centers(points, n_clusters)
    if not centers:
        return features.select("ticker", *FEATURES, lit(0).alias("cluster"))
    return points.select(
        "ticker", *FEATURES, _refine_clusters(points, centers).alias("cluster")
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Add the features as z-scores `x` and `y`. A constant feature becomes 0.

    Each feature is first divided by its largest finite absolute value, which preserves z-scores but
    prevents overflow when squaring. Non-finite values are replaced with twice that maximum.
    """
    max_abs_values = features.agg(
        *(F.max(when(is_finite(n), F.abs(n))) for n in FEATURES)
    ).first()
    scaled = (
        when(is_finite(name), col(name) / (max_abs or 1.0)).otherwise(2.0)
        for name, max_abs in zip(FEATURES, max_abs_values, strict=True)
    )
    points = features.withColumns(dict(zip("xy", scaled, strict=True)))
    moments = points.agg(
        *(array(avg(n), when(varies(n), stddev_samp(n))) for n in "xy")
    )
    return points.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip("xy", moments.first(), strict=True)
        }
    )


def _fit_coarse_centers(points: DataFrame, n_clusters: int) -> Centers:
    """Run the early k-means iterations on the driver, with points binned into a fixed-size grid."""
    grid_keys = (floor(atan(name) * (GRID_LINES / math.pi)) for name in "xy")
    cells = (
        rank_all(points, "volatility", "ticker")
        .groupBy(_assign_band(n_clusters).alias("band"), *grid_keys)
        .agg(count("*").alias("size"), avg("x").alias("x"), avg("y").alias("y"))
        .toArrow()
    )
    labels, sizes = cells["band"].to_numpy(), cells["size"].to_numpy()
    coords = np.column_stack([cells["x"], cells["y"]])
    centers = np.empty((0, 2))
    for _ in range(MAX_ITERATIONS if len(cells) else 0):
        masks = [labels == label for label in np.unique(labels)]
        centers = np.array(
            [np.average(coords[mask], axis=0, weights=sizes[mask]) for mask in masks]
        )
        new_labels = ((coords[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels) or len(set(new_labels)) < len(centers):
            break
        labels = new_labels
    return dict(enumerate(map(tuple, centers.tolist())))


def _assign_band(n_bands: int) -> Column:
    """Bucket `position` into equal-sized, zero-indexed bands. The first bands get the extra rows."""
    band_size = f"(group_size DIV {n_bands})"
    remainder = f"(group_size % {n_bands})"
    return expr(
        f"if(position <= {remainder} * ({band_size} + 1), (position - 1) DIV ({band_size} + 1),"
        f" (position - 1 - {remainder}) DIV greatest({band_size}, 1))"
    )


def _refine_clusters(points: DataFrame, centers: Centers) -> Column:
    """Run Lloyd's algorithm on all points until convergence and return the cluster label column."""
    labels, prev_centers = set(centers), None
    for _ in range(MAX_ITERATIONS):
        clusters = _collect_cluster_stats(points, centers, prev_centers or centers)
        n_points, n_reassigned = (
            sum(cluster[name] for cluster in clusters) for name in ("size", "moved")
        )
        if prev_centers and n_reassigned <= MAX_REASSIGNED_FRACTION * n_points:
            labels_by_volatility = sorted(
                centers, key=lambda label: centers[label][::-1]
            )
            return (
                array_position(
                    lit(labels_by_volatility), _nearest_center(prev_centers).label
                )
                - 1
            ).cast("int")
        prev_centers, centers = centers, {
            cluster.label: (cluster.x, cluster.y) for cluster in clusters
        }
        farthest_points = [
            cluster.farthest for cluster in clusters if cluster.can_split
        ]
        if farthest_points and (empty_clusters := labels - set(centers)):
            prev_centers, centers = None, {
                **centers,
                min(empty_clusters): (max(farthest_points).x, max(farthest_points).y),
            }
    raise ArithmeticError(f"The profiles did not settle in {MAX_ITERATIONS} passes")


def _collect_cluster_stats(
    points: DataFrame, centers: Centers, prev_centers: Centers
) -> list[Row]:
    """Collect each cluster's mean, size, count of newly assigned points and farthest point."""
    return (
        points.select(
            "x",
            "y",
            _nearest_center(centers).alias("now"),
            _nearest_center(prev_centers).alias("before"),
        )
        .groupBy(col("now.label").alias("label"))
        .agg(
            # Clamp the mean: for identical points it can be off by one ULP, which would reassign
            # them to a reseeded center.
            *(
                expr(f"greatest(min({n}), least(avg({n}), max({n}))) AS {n}")
                for n in "xy"
            ),
            expr("count(*) AS size"),
            expr("count_if(now.label != before.label) AS moved"),
            expr("min(x) < max(x) OR min(y) < max(y) AS can_split"),
            expr("max(struct(now.distance, x, y)) AS farthest"),
        )
        .collect()
    )


def _nearest_center(centers: Centers) -> Column:
    """Return the squared `distance` and `label` of the center nearest to (`x`, `y`)."""
    candidates = ", ".join(
        f"struct(pow(x - {x!r}d, 2) + pow(y - {y!r}d, 2) AS distance, {label} AS label)"
        for label, (x, y) in centers.items()
    )
    return expr(f"array_min(array({candidates}))")
