"""Vectorized extraction of words, character n-grams and tokenizer chunks from batches of text."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.arrays import (
    lists_from_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_strings,
    is_run_start,
    unpack_strings,
)

# Word separator bytes. Non-ASCII characters are never separators.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# UTF-8 lead bytes covering all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.encode()

# The row index within a batch and the hash bucket are packed into one 32-bit sort key.
MAX_BUCKET_BITS = 20

# N-grams of long texts are hashed in windows of this many characters.
WINDOW_CHARACTERS = 1 << 19


class Words:
    """A batch of texts split into words. Text i maps to `strings[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, texts: pa.Array, separators: bytes):
        self._data, self._text_starts = unpack_strings(_pad_with_spaces(texts))
        is_word_byte = ~_byte_membership_mask(self._data, separators)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self._text_starts) // 2
        self.strings = pack_strings(
            self._data.compress(is_word_byte),
            lengths_to_offsets(self._ends - self._starts),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each word range within its text, in code points."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_starts[self.text_of(first)] + 1,
                self._starts[first],
                self._ends[last],
            )
        )
        return start - text_start, end - text_start


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with one row per text and one column per hash bucket."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def divided_by(self, row_divisors: np.ndarray) -> "SparseRows":
        return self._replace(
            values=self.values / np.repeat(row_divisors, np.diff(self.offsets))
        )


def char_ngrams(
    texts: pa.Array, orders: Sequence[int], within_words: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and 32-bit hash of each n-gram, in batches. Texts are space-padded."""
    padded_texts = _pad_with_spaces(texts)
    all_code_points = np.frombuffer(
        unpack_strings(padded_texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    all_row_indices = offsets_to_row_indices(
        lengths_to_offsets(pc.utf8_length(padded_texts).to_numpy()), np.uint32
    )
    for start in range(0, len(all_code_points), WINDOW_CHARACTERS):
        window = slice(start, start + WINDOW_CHARACTERS + max(orders) - 1)
        code_points = np.maximum(all_code_points[window], ord(" "))
        row_indices = all_row_indices[window]
        hashes = np.ones(len(code_points) + 1, np.uint32)
        is_valid = np.ones(len(code_points) + 1, bool)
        is_valid[WINDOW_CHARACTERS:] = False
        for order in range(1, max(orders) + 1):
            hashes = (hashes[:-1] ^ code_points[order - 1 :]) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            is_valid = is_valid[:-1] & (
                row_indices[: len(hashes)] == row_indices[order - 1 :]
            )
            if within_words and order > 2:
                is_valid &= code_points[order - 2 : -1] != ord(" ")
            if order in orders:
                yield row_indices[order - 1 :][is_valid], hashes[is_valid]


def count_features(
    features: Iterable[tuple[np.ndarray, np.ndarray]], num_texts: int, bucket_bits: int
) -> SparseRows:
    """Count (row index, 32-bit hash) pairs, bucketed by the top `bucket_bits` bits of the hash."""
    if not 0 < bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must be from 1 to {MAX_BUCKET_BITS}.")
    key_batches = (
        row_indices << bucket_bits | hashes >> (32 - bucket_bits)
        for row_indices, hashes in features
    )
    if num_texts == 1:
        # A very long text gets its own batch. Count in place to avoid holding all its features.
        counts = np.zeros(1 << bucket_bits, np.int64)
        for keys in key_batches:
            np.add.at(counts, keys, 1)
        nonzero_buckets = np.flatnonzero(counts)
        return SparseRows(
            np.array([0, len(nonzero_buckets)]),
            nonzero_buckets,
            counts[nonzero_buckets].astype(np.float32),
        )
    keys = np.concatenate(list(key_batches))
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    distinct_keys = keys[run_starts]
    return SparseRows(
        np.searchsorted(
            distinct_keys >> bucket_bits, np.arange(num_texts + 1, dtype=np.uint32)
        ),
        (distinct_keys & ((1 << bucket_bits) - 1)).astype(np.int64),
        np.diff(run_starts, append=len(keys)).astype(np.float32),
    )


class ChunkEncoder:
    """Encode texts as token ids, calling `encode` only for chunks that are not cached.

    A chunk starts at whitespace followed by a visible character, or at punctuation after a letter.
    These boundaries are safe because the byte-level BPE split pattern always starts a match there
    and matches the preceding text as if the input ended. Only the first `MEMORY_BYTES` of chunks
    are cached, since frequent chunks tend to appear early.
    """

    MEMORY_BYTES = 24 << 20

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._encode = encode
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = unpack_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _byte_membership_mask(
            data[:-1], WHITESPACE
        ) & ~_byte_membership_mask(data[1:], _WHITESPACE_LEAD_BYTES)
        is_boundary[1:-1] |= _byte_membership_mask(
            data[:-1], _LETTERS
        ) & _byte_membership_mask(data[1:], _PUNCTUATION)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = pack_strings(data, bounds).dictionary_encode()
        token_ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        pa.default_memory_pool().release_unused()
        return joined(token_ids, np.searchsorted(bounds, offsets))

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        # Build the hash table from this batch and probe it with the larger cache to keep it small.
        match_indices = pc.index_in(self._chunks, chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_ids = self._encode(
            new_chunks.cast(pa.large_string()).to_numpy(False).tolist()
        )
        token_ids = pa.concat_arrays(
            [self._ids.filter(match_indices.is_valid()), new_ids]
        )
        if self._chunks.nbytes + self._ids.nbytes < self.MEMORY_BYTES:
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def joined(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate `lists[offsets[i]:offsets[i + 1]]` into output list i."""
    return lists_from_offsets(lists.values, lists.offsets.to_numpy()[offsets])


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def _byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
