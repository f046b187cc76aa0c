"""A minimal perfect hash function mapping n distinct keys to 0..n - 1 (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move to
the next, smaller level. A key's slot is its rank: the number of set bits before its own. This takes
about 3.3 bits per key and fewer than two probes on average, regardless of the number of keys.
"""

import numpy as np

from barwright.llm.arrays import GOLDEN_GAMMA, BitVector, mix64

BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash, stored as the concatenated bit arrays and sizes of its levels."""

    def __init__(self, level_sizes: list[int], bits: BitVector):
        self._level_sizes, self._bits = level_sizes, bits

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        levels = []
        while len(keys) or not levels:
            size = max(BITS_PER_KEY * len(keys), 64)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels], BitVector.of(np.concatenate(levels))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        words = np.frombuffer(data, "<u8")
        bits_start = 1 + int(words[0])
        return cls(words[1:bits_start].tolist(), BitVector(words[bits_start:]))

    def to_bytes(self) -> bytes:
        header = np.array([len(self._level_sizes), *self._level_sizes], "<u8")
        return header.tobytes() + self._bits.words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self._level_sizes):
            positions = level_start + _hash_to_positions(keys[pending], level, size)
            found = self._bits[positions]
            slots[pending[found]] = self._bits.rank(positions[found])
            pending = pending[~found]
            level_start = level_start + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64((mix64(keys) + level) * GOLDEN_GAMMA) % size).view(np.int64)
