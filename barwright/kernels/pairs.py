"""Pairwise comparison of the return series in a tile using matrix multiplication."""

import numpy as np
import pyarrow as pa

from barwright.kernels.series import (
    Batches,
    center_returns,
    from_matrix,
    build_return_matrix,
    to_matrix,
    normalize_returns,
)

# A variance below this fraction of its sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def covariances(tile: pa.Table, min_days: int) -> pa.Table:
    """Compute covariance and correlation for the tile's pairs with at least `min_days` of overlap."""
    tile = tile.sort_by("ticker")
    a, b, n_days, covariance, correlation = _compute_pair_statistics(tile, min_days)
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(a),
            "ticker_b": tile["ticker"].take(b),
            "peer_group_id": tile["peer_group_id"].take(a),
            "n_days": n_days.astype(np.int64),
            "covariance": covariance,
            "correlation": pa.array(correlation, from_pandas=True),
        }
    )


def spanning_links(tile: pa.Table, min_days: int, threshold: float) -> pa.Table:
    """Link each ticker to the smallest ticker in its connected component of correlated pairs.

    The resulting spanning forest preserves connectivity with fewer edges than the tile has tickers.
    """
    tile = tile.sort_by("ticker")
    a, b, _, _, correlation = _compute_pair_statistics(tile, min_days)
    a = a[correlation >= threshold]
    b = b[correlation >= threshold]
    roots = np.arange(len(tile))
    while not np.array_equal(roots[a], roots[b]):
        np.minimum.at(roots, np.concatenate([a, b]), roots[np.concatenate([b, a])])
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "node": tile["ticker"].take(non_roots),
            "to": tile["ticker"].take(roots[non_roots]),
        }
    )


def hash_directions(batches: Batches, planes: np.ndarray, buckets: int) -> Batches:
    """Convert `closes` to a unit return vector (`direction`) and assign an LSH bucket per band.

    `planes` has shape (bands, bits, returns). Vectors with the same sign signature for a band's
    hyperplanes share a bucket. Most signatures are rare, so they are hashed into `buckets` large
    enough to justify a matrix multiplication. Constant returns have no direction and are dropped.
    """
    n_bands, n_bits, n_returns = planes.shape
    hash_weights = np.random.default_rng(0).integers(2**56, size=n_bits)
    for batch in filter(len, batches):
        closes = to_matrix(batch["closes"])
        returns = closes[:, 1:] / closes[:, :-1] - 1
        non_constant = np.flatnonzero(returns.min(axis=1) < returns.max(axis=1))
        directions, _ = normalize_returns(
            returns[non_constant], np.ones((len(non_constant), n_returns), dtype=bool)
        )
        signatures = (directions @ planes.reshape(-1, n_returns).T > 0).reshape(
            len(non_constant), n_bands, n_bits
        )
        yield pa.record_batch(
            {
                "ticker": batch["ticker"].take(non_constant),
                "direction": from_matrix(directions),
                "buckets": from_matrix(signatures @ hash_weights % buckets),
            }
        )


def close_directions(tiles: pa.Table, threshold: float) -> pa.Table:
    """Find the pairs with a correlation of at least `threshold` within the tile of each `bucket`."""
    tiles = tiles.sort_by([("bucket", "ascending"), ("ticker", "ascending")])
    directions = to_matrix(tiles["direction"])
    matches = []
    _, starts, sizes = np.unique(tiles["bucket"], return_index=True, return_counts=True)
    for start, end in zip(starts, starts + sizes, strict=True):
        correlations = np.minimum(directions[start:end] @ directions[start:end].T, 1.0)
        a, b = np.nonzero(
            _tile_pair_mask(tiles[start:end]) & (correlations >= threshold)
        )
        matches.append((start + a, start + b, correlations[a, b]))
    a, b, correlation = map(np.concatenate, zip(*matches, strict=True))
    tickers = tiles["ticker"]
    return pa.table(
        {
            "ticker_a": tickers.take(a),
            "ticker_b": tickers.take(b),
            "correlation": correlation,
        }
    )


def _tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the tile's pairs a < b: across its two blocks, or within its only block."""
    block = tile["block"].to_numpy()
    other_block = tile["other_block"].to_numpy()
    return np.triu(other_block[:, None] == block[None, :], k=1)


def _compute_pair_statistics(tile: pa.Table, min_days: int) -> tuple[np.ndarray, ...]:
    """Return pair indices, overlap days, covariance and correlation (NaN for a constant series)."""
    returns, observed = build_return_matrix(tile)
    centered = center_returns(returns, observed)
    mask = observed.astype(float)
    overlap = mask @ mask.T
    sums = centered @ mask.T
    sums_sq = centered**2 @ mask.T
    a, b = np.nonzero(_tile_pair_mask(tile) & (overlap >= min_days))
    n_days = overlap[a, b]
    s_ab = (centered @ centered.T)[a, b] - sums[a, b] * sums[b, a] / n_days
    s_aa = sums_sq[a, b] - sums[a, b] ** 2 / n_days
    s_bb = sums_sq[b, a] - sums[b, a] ** 2 / n_days

    unstable = (s_aa <= _CANCELLATION_TOLERANCE * sums_sq[a, b]) | (
        s_bb <= _CANCELLATION_TOLERANCE * sums_sq[b, a]
    )
    for pair in np.flatnonzero(unstable & (sums_sq[a, b] > 0) & (sums_sq[b, a] > 0)):
        pair_returns = returns[[a[pair], b[pair]]][
            :, observed[a[pair]] & observed[b[pair]]
        ]
        # Subtract the first value before centering so a constant series becomes exactly zero.
        pair_returns = pair_returns - pair_returns[:, :1]
        x, y = pair_returns - pair_returns.mean(axis=1, keepdims=True)
        s_ab[pair], s_aa[pair], s_bb[pair] = x @ y, x @ x, y @ y

    norm_product = np.sqrt(s_aa) * np.sqrt(s_bb)
    correlation = np.divide(
        s_ab, norm_product, out=np.full(len(s_ab), np.nan), where=norm_product > 0
    )
    return a, b, n_days, s_ab / (n_days - 1), np.clip(correlation, -1.0, 1.0)
