"""Flat NumPy views of Arrow columns, for the steps that run inside tasks.

Rows of varying length are one array of values plus `offsets`: row i is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12

# 2^64 divided by the golden ratio, the usual multiplier for spreading consecutive integers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, a one-to-one scrambling of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Several ranges of integers, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's sum, which is zero for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `unpack`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_from_row_indices(
    values: np.ndarray | pa.Array, owners: np.ndarray, rows: int
) -> pa.ListArray:
    """One list for each of `rows` rows, from values in the order of their owners."""
    return lists_from_offsets(values, np.searchsorted(owners, np.arange(rows + 1)))


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch between rows, so that working memory follows `max_bytes` or the longest text."""
    offsets, start = unpack_strings(texts)[1], 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end
    # A worker outlives its task, and Arrow would keep what the largest slice needed.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's batches, each cut by the size of its `text` column."""
    return (
        batch[part]
        for batch in batches
        for part in iter_slices(batch["text"], max_bytes)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, read eight bytes at a time."""
    data, offsets = unpack_strings(strings)
    lengths = np.diff(offsets)
    lanes = (lengths + 7) // 8
    inset = 8 * concat_ranges(0, lanes)
    at_any_byte = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    surplus = np.maximum(inset + 8 - np.repeat(lengths, lanes), 0).view(np.uint64)
    values = at_any_byte[np.repeat(offsets[:-1], lanes) + inset] << (8 * surplus)
    sums = row_sums(
        mix64(values + (inset.view(np.uint64) + 1) * GOLDEN_GAMMA),
        lengths_to_offsets(lanes),
    )
    return mix64(sums + lengths.view(np.uint64))


class BitVector:
    """Bits that answer in constant time how many are set before a position."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        below = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word] + np.bitwise_count(self.words[word] & below)
