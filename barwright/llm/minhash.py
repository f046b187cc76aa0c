"""One-permutation MinHash with optimal densification (Li et al., 2012; Shrivastava, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    is_run_start,
)
from barwright.llm.tokens import WHITESPACE, Words

# Number of densification probes per vectorized NumPy step.
PROBES_PER_STEP = 1 << 15


def build_shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` lowercased words. A shorter text is one shingle."""
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit hashes of each text's shingles (see `build_shingle_set`) and offsets."""
    words = Words(pc.ascii_lower(texts), WHITESPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still yields a full-width shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hash_strings(words.strings)
    rolling_hashes = padded
    for shift in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded[shift:]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)
    for row in np.split(hashes, offsets[1:-1]):
        row.sort()
    is_first = is_run_start(hashes)
    is_first[offsets[:-1][sizes > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of `num_bins` equal ranges, or zeros if it is empty.

    Densification fills an empty bin from the first non-empty bin in its random probe sequence,
    which is the same for all sets. The probability that two sets match in a given bin then equals
    their Jaccard similarity.
    """
    flat_bins = offsets_to_row_indices(offsets) * num_bins + _assign_bins(
        hashes, num_bins
    )
    min_indices = np.flatnonzero(is_run_start(flat_bins))
    signatures = np.zeros((len(offsets) - 1) * num_bins, np.uint64)
    is_filled = np.zeros(len(signatures), bool)
    signatures[flat_bins[min_indices]], is_filled[flat_bins[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, num_bins))
    attempt = 1
    while len(empty_bins):
        attempts = np.arange(attempt, attempt + PROBES_PER_STEP // len(empty_bins) + 1)
        bin_ids = (empty_bins % num_bins)[:, None]
        probe_hashes = mix64(
            (attempts * num_bins + bin_ids).view(np.uint64) * GOLDEN_GAMMA
        )
        probes = empty_bins[:, None] - bin_ids + _assign_bins(probe_hashes, num_bins)
        source_bins = probes[
            np.arange(len(empty_bins)), is_filled[probes].argmax(axis=1)
        ]
        signatures[empty_bins] = signatures[source_bins]
        empty_bins = empty_bins[~is_filled[source_bins]]
        attempt = attempts[-1] + 1
    return signatures.reshape(-1, num_bins)


def compute_band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key for each band of each signature."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    salted_hashes = mix64(signatures + position_salts).reshape(
        len(signatures), num_bands, -1
    )
    return salted_hashes.sum(axis=2).view(np.int64)


def _assign_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * num_bins >> 32).view(np.int64)
