"""Return correlations between securities, within peer groups and across the whole market."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, posexplode, size

from barwright.analytics.prices import (
    MIN_RETURNS,
    build_return_series,
    filter_valid_bars,
)
from barwright.kernels import pairs
from barwright.operators.components import find_connected_components
from barwright.operators.skew import lookup_join
from barwright.operators.tiles import BLOCK_SIZE, compare_in_tiles, with_blocks
from barwright.runtime.literals import empty_frame
from barwright.runtime.scratch import materialize
from barwright.schemas import to_ddl

LINK_CORRELATION_THRESHOLD = 0.9
HIGH_CORRELATION_THRESHOLD = 0.95
CORRELATION_LOOKBACK_DAYS = 63

# Probability that LSH misses a pair exactly at the threshold; it is lower for more correlated pairs.
LSH_FALSE_NEGATIVE_RATE = 0.002

# Target number of chance collisions per LSH bucket, assuming the typical correlation below.
BUCKET_SIZE = 128
TYPICAL_CORRELATION = 0.3
BUCKETS_PER_CALL = 64

_PEER_GROUP_KEY = ("peer_group_id",)
_CORRELATED_PAIRS_SCHEMA = {
    "ticker_a": "string",
    "ticker_b": "string",
    "correlation": "double",
}


def peer_covariances(
    prices: DataFrame, securities: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute covariance and correlation matrices per peer group, one row per cell above the diagonal.

    Each pair uses only the dates on which both securities have a return.
    """
    return compare_in_tiles(
        _build_peer_series(prices, securities, block_size),
        _PEER_GROUP_KEY,
        partial(pairs.covariances, min_days=MIN_RETURNS),
        "ticker_a string, ticker_b string, peer_group_id bigint, n_days bigint,"
        " covariance double, correlation double",
    )


def correlation_clusters(
    prices: DataFrame,
    securities: DataFrame,
    threshold: float = LINK_CORRELATION_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster securities into connected components of highly correlated peers.

    Each security gets its cluster's minimum ticker and size. Each tile emits at most one edge per
    member, so even a fully correlated group never produces an all-pairs table.
    """
    edges = compare_in_tiles(
        _build_peer_series(prices, securities, block_size),
        _PEER_GROUP_KEY,
        partial(pairs.spanning_links, min_days=MIN_RETURNS, threshold=threshold),
        "node string, to string",
    )
    non_root_members = find_connected_components(edges).toDF("ticker", "cluster_ticker")
    cluster_sizes = non_root_members.groupBy("cluster_ticker").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        securities.select("ticker")
        .join(non_root_members, "ticker", "left")
        .withColumn("cluster_ticker", coalesce("cluster_ticker", "ticker"))
    )
    return (
        lookup_join(members, cluster_sizes, ["cluster_ticker"], "left")
        .fillna({"cluster_size": 1})
        .select("ticker", "cluster_ticker", "cluster_size")
    )


def find_correlated_pairs(
    prices: DataFrame,
    threshold: float = HIGH_CORRELATION_THRESHOLD,
    bucket_size: int = BUCKET_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs across the market whose latest-quarter return correlation is at least `threshold`.

    Correlation is the cosine similarity of centered series, so random-hyperplane locality-sensitive
    hashing (LSH; Charikar, 2002) puts similar series in the same bucket. Only series that share a
    bucket are compared. Correlations are exact. Oversized buckets are tiled, never truncated.
    """
    required_days = CORRELATION_LOOKBACK_DAYS + 1
    daily_counts = (
        prices.groupBy("date").count().orderBy(desc("date")).take(required_days)
    )
    if len(daily_counts) < required_days:
        return empty_frame(prices.sparkSession, _CORRELATED_PAIRS_SCHEMA)
    num_tickers = min(row["count"] for row in daily_counts)
    planes = _generate_hyperplanes(num_tickers, threshold, bucket_size)
    hashed_series = materialize(
        filter_valid_bars(prices.filter(col("date") >= daily_counts[-1].date))
        .groupBy("ticker")
        .agg(
            expr(
                "sort_array(collect_list(struct(date, adj_close))).adj_close AS closes"
            )
        )
        .filter(size("closes") == required_days)
        .mapInArrow(
            partial(
                pairs.hash_directions,
                planes=planes,
                buckets=math.ceil(num_tickers / bucket_size),
            ),
            "ticker string, direction array<double>, buckets array<bigint>",
        )
    )
    bucket_keys = ["band", "bucket"]
    bucketed_series = hashed_series.select(
        "ticker", "direction", posexplode("buckets").alias(*bucket_keys)
    )
    bucket_batch_id = expr(f"bucket DIV {BUCKETS_PER_CALL}")
    members = with_blocks(bucketed_series, bucket_keys, block_size).withColumn(
        "shelf", bucket_batch_id
    )
    compare = partial(pairs.close_directions, threshold=threshold)
    matched_pairs = compare_in_tiles(
        members, ["band", "shelf"], compare, to_ddl(_CORRELATED_PAIRS_SCHEMA)
    )
    return matched_pairs.groupBy("ticker_a", "ticker_b").agg(
        F.max("correlation").alias("correlation")
    )


def _build_peer_series(
    prices: DataFrame, securities: DataFrame, block_size: int
) -> DataFrame:
    peers = securities.select("ticker", *_PEER_GROUP_KEY).dropna()
    return build_return_series(prices).join(
        with_blocks(peers, _PEER_GROUP_KEY, block_size), "ticker"
    )


def _generate_hyperplanes(
    num_tickers: int, threshold: float, bucket_size: int
) -> np.ndarray:
    """Generate random hyperplanes for LSH.

    Uses enough bits per band to keep buckets small, and enough bands to meet
    `LSH_FALSE_NEGATIVE_RATE`.
    """

    def collision_probability(correlation: float) -> float:
        return 1 - math.acos(correlation) / math.pi

    bits_per_band = max(
        1,
        math.ceil(
            math.log(
                bucket_size / num_tickers, collision_probability(TYPICAL_CORRELATION)
            )
        ),
    )
    band_miss_rate = 1 - collision_probability(threshold) ** bits_per_band
    num_bands = (
        math.ceil(math.log(LSH_FALSE_NEGATIVE_RATE, band_miss_rate))
        if band_miss_rate > LSH_FALSE_NEGATIVE_RATE
        else 1
    )
    return np.random.default_rng(0).standard_normal(
        (num_bands, bits_per_band, CORRELATION_LOOKBACK_DAYS)
    )
