"""An FM-index over an integer sequence, with batched phrase search.

Based on Ferragina and Manzini (2000): the Burrows-Wheeler transform is stored in a wavelet tree,
and the suffix array is sampled at every `SAMPLE_RATE`-th text position.
"""

import numpy as np

from barwright.llm.arrays import BitVector, concat_ranges, is_run_start

SAMPLE_RATE = 16

# Sentinel that terminates the indexed sequence and pads phrases. All other symbols are greater.
END_SYMBOL = 0


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, with each level's nodes concatenated.

    Levels branch on the least significant bit first, with all zero branches before all one branches.
    This keeps the leaves sorted, so a traversal returns a symbol's rank plus the number of smaller
    symbols, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            is_one = symbols & (1 << level) != 0
            zero_branch = symbols.compress(~is_one)
            self._levels.append((BitVector.of(is_one), len(zero_branch)))
            symbols = np.concatenate([zero_branch, symbols.compress(is_one)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (the LF mapping).

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, (bits, num_zeros) in enumerate(self._levels):
            is_one = bits[positions] if symbols is None else symbols & (1 << level) != 0
            ones_before = bits.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An FM-index over a sequence of symbols in the range 1 to `alphabet_size` - 1."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = np.append(symbols, END_SYMBOL).astype(
            np.min_scalar_type(alphabet_size)
        )
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._sampled = BitVector.of(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's phrase index and start position. Phrases are `END_SYMBOL`-padded rows."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != END_SYMBOL))
            bounds = np.stack([low[active], high[active]])
            low[active], high[active] = self._transform.sorted_rank(
                bounds, symbols[active]
            )
        return np.repeat(np.arange(len(phrases)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Find each row's text position by following the LF mapping back to a sampled position."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled[rows]
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
        return starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end with `END_SYMBOL`."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffix_array, rank = np.empty((2, size), np.int64)
    tied_rows = suffixes = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes[order]
        is_group_start = is_run_start(keys[order])
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows.compress(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        suffixes = suffix_array[tied_rows]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
