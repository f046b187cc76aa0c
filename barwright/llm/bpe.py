"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized across text pieces.

Pieces of similar length form the rows of a padded matrix. Each iteration merges the leftmost
lowest-ranked pair in every row, shrinks the matrix by one column and drops finished rows. The size
of the merge table depends only on the vocabulary file, and encoding itself requires no shuffle.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barwright.llm.arrays import (
    lists_from_offsets,
    lengths_to_offsets,
    pack_strings,
    concat_ranges,
    slice_batches,
    unpack_strings,
)
from barwright.llm.documents import (
    limit_arrow_batch_size,
    repartition_if_small,
    sanitized_text,
)
from barwright.llm.tokens import ChunkEncoder, joined

# Pre-tokenization regex of the public byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODE_BATCH_ROWS = 256

# Merge time is quadratic in row width, so longer pieces are merged in sliding windows.
WINDOW_BYTES = 1024

_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """A BPE encoder and decoder in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_table = pd.Index(np.fromiter(merges, np.int64))
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a `.tiktoken` file, which has a Base64-encoded token and its rank on each line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a text-to-ids encoder. With the default pattern, it encodes each word only once."""
        if self._pattern == SPLIT_PATTERN:
            return ChunkEncoder(self._encode_strings)
        return lambda texts: self._encode_strings(texts.to_pylist())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary.")
        data, offsets = unpack_strings(tokens)
        return pack_strings(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _encode_strings(self, texts: list[str]) -> pa.ListArray:
        matches = list(map(regex.compile(self._pattern).findall, texts))
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return joined(ids, lengths_to_offsets(np.fromiter(map(len, matches), np.int64)))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up single-token pieces directly and merge the rest in power-of-two length buckets."""
        data, offsets = unpack_strings(pieces)
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_PAD).to_numpy()
        widths = np.where(vocab_ids == _PAD, 1 << np.frexp(lengths - 1)[1], 0)
        results = [(np.flatnonzero(widths == 0), vocab_ids[widths == 0, None])]
        for width in np.unique(widths[(widths > 0) & (widths <= WINDOW_BYTES)]):
            piece_indices = np.flatnonzero(widths == width)
            matrix = np.full((len(piece_indices), width), _PAD, np.int32)
            bucket_bytes = data[
                concat_ranges(offsets[piece_indices], lengths[piece_indices])
            ]
            matrix[np.arange(width) < lengths[piece_indices, None]] = self._byte_ids[
                bucket_bytes
            ]
            results += [(piece_indices[rows], ids) for rows, ids in self._merge(matrix)]
        for piece_index in np.flatnonzero(widths > WINDOW_BYTES):
            results.append(
                (
                    [piece_index],
                    self._merge_long(pieces[piece_index].as_py(), WINDOW_BYTES)[None],
                )
            )
        values = np.concatenate([ids[ids != _PAD] for _, ids in results])
        counts = np.concatenate([(ids != _PAD).sum(axis=1) for _, ids in results])
        order = np.argsort(
            np.concatenate([piece_indices for piece_indices, _ in results])
        )
        return lists_from_offsets(values, lengths_to_offsets(counts)).take(order)

    def _merge(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply all merges, yielding the original indices and padded ids of rows as they finish."""
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_PAD)
        ranks, source_rows = self._rank(ids[:, :-1], ids[:, 1:]), np.arange(len(ids))
        while len(ids):
            merge_cols = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(ids)), merge_cols]
            if (is_done := merged_ids == _NO_MERGE).any():
                yield source_rows[is_done], ids[is_done]
                ids, ranks, source_rows, merge_cols, merged_ids = (
                    values[~is_done]
                    for values in (ids, ranks, source_rows, merge_cols, merged_ids)
                )
            rows = np.arange(len(ids))
            width = ids.shape[1] - 1
            keep_mask = np.arange(width + 1) != merge_cols[:, None]
            ids = ids[keep_mask].reshape(len(rows), width)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 1)
            ids[rows, merge_cols] = merged_ids
            adjacent_cols = np.stack([merge_cols - 1, merge_cols])
            ranks[rows, adjacent_cols] = self._rank(
                ids[rows, adjacent_cols], ids[rows, adjacent_cols + 1]
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pair_table.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_long(self, piece: bytes, window_bytes: int) -> np.ndarray:
        """Encode overlapping windows, each starting at a token boundary of the previous window.

        A token sequence is a piece's encoding if and only if every adjacent pair is the encoding of
        its own bytes. The result is therefore exact when consecutive windows agree on the boundary
        token. If they disagree, the piece is retried with larger windows.
        """

        @cache
        def encode_window(chunk: bytes) -> np.ndarray:
            ((_, ids),) = self._merge(
                self._byte_ids[np.frombuffer(chunk, np.uint8)][None]
            )
            return ids[ids != _PAD]

        start, finalized_ids, ids = 0, [], encode_window(piece[:window_bytes])
        while start + window_bytes < len(piece):
            boundary = len(ids) * 7 // 8
            finalized_ids.append(ids[:boundary])
            start += len(unpack_strings(self._tokens.take(ids[:boundary]))[0])
            expected_id, ids = ids[boundary], encode_window(
                piece[start : start + window_bytes]
            )
            if not boundary or ids[0] != expected_id:
                return self._merge_long(piece, 4 * window_bytes)
        return np.concatenate([*finalized_ids, ids])


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` (without special tokens), plus `decoded` if `decode` is set.

    Null or empty text produces no tokens. Rows are encoded independently, so null ids and duplicate
    rows are preserved. Runtime is linear in text length. Empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.encoder()
        for batch in slice_batches(batches):
            encoded = batch.drop_columns("text").append_column(
                "token_ids", encoder(batch["text"])
            )
            yield _with_decoded(encoded, codec) if decode else encoded

    texts = repartition_if_small(
        docs.select(docs["doc_id"].cast("bigint"), sanitized_text().alias("text"))
    )
    output_schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded binary" if decode else ""
    )
    return limit_arrow_batch_size(texts).mapInArrow(encode_batches, output_schema)


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    A null list decodes to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(DECODE_BATCH_ROWS):
                yield _with_decoded(sub_batch, codec)

    encoded_docs = encoded_docs.drop("decoded")
    return encoded_docs.mapInArrow(
        decode_batches, StructType([*encoded_docs.schema]).add("decoded", "binary")
    )


def _with_decoded(batch: pa.RecordBatch, codec: BytePairCodec) -> pa.RecordBatch:
    return batch.append_column(
        "decoded", codec.decode(batch["token_ids"]).cast(pa.binary())
    )
