"""Sharded binary storage for token ids, with a minimal perfect hash index on document id.

A store is a directory containing:

- `tokens-*.bin`: unframed little-endian token ids, 16-bit if the vocabulary fits and 32-bit
  otherwise. Documents are sorted by ascending id within and across shards.
- `index-*.mph`: one file per hash bucket of document ids. Each holds the byte length of a perfect
  hash function (64 bits), the serialized function, and one `INDEX_ENTRY_DTYPE` record per slot.
- `manifest.json`: the token id width and ordered lists of the files above. It is written last.
  Each task attempt uses a unique file name, so orphaned files from lost executors are never listed.

Tasks open the files through `pyarrow.fs`, which supports shared mounts, HDFS, S3 and GCS.
"""

import json
from collections.abc import Callable, Iterator
from itertools import accumulate
from math import ceil
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from barwright.llm.arrays import (
    lists_from_offsets,
    mix64,
    lengths_to_offsets,
    pack_strings,
    slice_batches,
    is_run_start,
)
from barwright.llm.documents import limit_arrow_batch_size, sanitized_text
from barwright.llm.perfect_hash import PerfectHash
from barwright.llm.tokens import ChunkEncoder
from barwright.runtime.files import SharedPath
from barwright.runtime.scratch import materialize, scratch_scope
from barwright.runtime.sizing import estimate_input_bytes, get_max_tasks

# The fingerprint is a bijective hash of the document id, so lookups have no false positives.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)

KEYS_PER_INDEX_FILE = 1 << 20

# Each distinct word is tokenized about once per shard, so avoid small shards.
STORED_BYTES_PER_SHARD = 128 << 20
UNKNOWN_SIZE = 1 << 62

BATCH_BYTES = 2 << 20
STRINGS_PER_CALL = 512
DOCUMENTS_PER_READ = 256


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize documents with a `tokenizers` JSON file, append `end_id` to each and store them.

    If `shards` is not set, it is estimated from the input size. Special token strings are encoded
    as ordinary text. Null or empty text is stored as just `end_id`. Rows with a null id are
    dropped, and duplicate ids keep the lexicographically greatest text. Empty input creates an
    empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    store_dir = SharedPath(spark, location).absolute()
    manifest_file = SharedPath(spark, f"{store_dir}/manifest.json")
    if manifest_file.exists():
        raise FileExistsError(f"There is already a token store in {store_dir}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = slice_batches(batches, BATCH_BYTES)
        if (batch := next(sliced_batches, None)) is None:
            return
        encode = build_text_encoder(tokenizer_json)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        file_name = f"tokens-{shard_id:05}-{uuid4().hex}.bin"
        with _open_output_stream(store_dir, file_name) as file:
            while batch is not None:
                token_ids = encode(batch["text"])
                token_counts = token_ids.value_lengths().to_numpy()
                payload = token_ids.flatten().to_numpy().astype(id_type)
                file.write(np.insert(payload, np.cumsum(token_counts), end_id))
                offsets = tokens_written + lengths_to_offsets(token_counts + 1)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard_id),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                batch = next(sliced_batches, None)

    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
        .filter("doc_id IS NOT NULL")
        .repartitionByRange(shards or _estimate_shard_count(docs), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .sortWithinPartitions("doc_id")
    )
    entry_schema = (
        "doc_id bigint, shard bigint, file string, offset bigint, n_tokens bigint"
    )
    with scratch_scope():
        entries = materialize(
            limit_arrow_batch_size(sorted_docs).mapInArrow(write_shard, entry_schema)
        )
        shard_sizes = entries.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        shard_files = sorted(shard_sizes.collect())
        shard_starts = accumulate((row.n_tokens for row in shard_files), initial=0)
        buckets = max(len(shard_files), ceil(entries.count() / KEYS_PER_INDEX_FILE), 1)
        manifest = {
            "id_type": id_type,
            "end_id": end_id,
            "shards": [
                {**row.asDict(), "start": start}
                for row, start in zip(shard_files, shard_starts)
            ],
            "index": _write_index(entries.drop("file"), store_dir, buckets),
        }
    manifest_file.publish_text(json.dumps(manifest))


def read_token_store(keys: DataFrame, location: str) -> DataFrame:
    """Read the stored tokens for each distinct `doc_id` in `keys`.

    Returns `start` (the document's global token offset), `n_tokens` and `token_bytes` (its token
    ids as little-endian unsigned 32-bit integers). Null and missing keys are omitted. Each lookup
    costs one index read and one shard read, regardless of the size of the store.
    """
    store_dir = SharedPath(keys.sparkSession, location).absolute()
    manifest = json.loads(
        SharedPath(keys.sparkSession, f"{store_dir}/manifest.json").read_text()
    )
    index_files = manifest["index"]
    id_type = np.dtype(manifest["id_type"])
    shards_by_id = {shard["shard"]: shard for shard in manifest["shards"]}

    def lookup_bucket(bucket_keys: pa.Table) -> pa.Table:
        file_name = index_files[bucket_keys["bucket"][0].as_py()]
        doc_ids, entries = _lookup_index_entries(
            store_dir, file_name, bucket_keys["doc_id"].to_numpy()
        )
        fields = {
            field: entries[field].astype(np.int64)
            for field in INDEX_ENTRY_DTYPE.names[1:]
        }
        return pa.table({"doc_id": doc_ids, **fields})

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_boundary = is_run_start(batch["shard"].to_numpy())
            is_boundary[::DOCUMENTS_PER_READ] = True
            bounds = [*np.flatnonzero(is_boundary), len(batch)]
            for entries in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
                yield _read_payloads(
                    store_dir,
                    shards_by_id[entries["shard"][0].as_py()],
                    id_type,
                    entries,
                )

    distinct_keys = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
    return (
        _group_by_bucket(distinct_keys, len(index_files))
        .applyInArrow(
            lookup_bucket, "doc_id bigint, offset bigint, shard bigint, n_tokens bigint"
        )
        .repartitionById(max(len(shards_by_id), 1), col("shard").cast("int"))
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            read_tokens,
            "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary",
        )
    )


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids, caching words for plain byte-level BPE."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_sequence(sequence: str | list[str]) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast(
            [sequence],
            is_pretokenized=isinstance(sequence, list),
            add_special_tokens=False,
        )
        return np.array(encoding.ids, np.int32)

    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return lambda texts: pa.array(
            map(encode_sequence, texts.to_pylist()), pa.list_(pa.int32())
        )

    # Byte-level tokens use one character per byte, so their lengths locate the chunk boundaries.
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        batches = (
            chunks[i : i + STRINGS_PER_CALL]
            for i in range(0, len(chunks), STRINGS_PER_CALL)
        )
        token_ids = np.concatenate(
            [np.empty(0, np.int32), *map(encode_sequence, batches)]
        )
        chunk_bounds = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        return lists_from_offsets(
            token_ids,
            np.searchsorted(lengths_to_offsets(token_lengths[token_ids]), chunk_bounds),
        )

    return ChunkEncoder(encode_chunks)


def _estimate_shard_count(docs: DataFrame) -> int:
    spark = docs.sparkSession
    input_bytes = estimate_input_bytes(docs)
    if input_bytes >= UNKNOWN_SIZE:
        return get_max_tasks(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(input_bytes / STORED_BYTES_PER_SHARD),
    )


def _group_by_bucket(df: DataFrame, buckets: int) -> GroupedData:
    """Group rows by `doc_id` hash bucket. Distinct ids hash uniformly, so there is little skew."""
    bucket = pmod(xxhash64("doc_id"), buckets).cast("int")
    return (
        df.withColumn("bucket", bucket)
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
    )


def _write_index(entries: DataFrame, store_dir: str, buckets: int) -> list[str | None]:
    """Write the index files and return their names in bucket order, with None for empty buckets."""

    def write_bucket(bucket_entries: pa.Table) -> pa.Table:
        keys = bucket_entries["doc_id"].to_numpy().view(np.uint64)
        perfect_hash = PerfectHash.of(keys)
        slots = perfect_hash.slots(keys)
        hash_table = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        hash_table["fingerprint"][slots] = mix64(keys)
        for field in INDEX_ENTRY_DTYPE.names[1:]:
            hash_table[field][slots] = bucket_entries[field].to_numpy()
        bucket = bucket_entries["bucket"][0].as_py()
        header = perfect_hash.to_bytes()
        file_name = f"index-{bucket:05}-{uuid4().hex}.mph"
        with _open_output_stream(store_dir, file_name) as file:
            file.write(
                len(header).to_bytes(8, "little") + header + hash_table.tobytes()
            )
        return pa.table({"bucket": [bucket], "file": [file_name]})

    index_files = _group_by_bucket(entries, buckets).applyInArrow(
        write_bucket, "bucket bigint, file string"
    )
    return list(map(dict(index_files.collect()).get, range(buckets)))


def _lookup_index_entries(
    store_dir: str, file_name: str | None, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `doc_ids` found in the index file and their entries."""
    if file_name is None:
        return doc_ids[:0], np.empty(0, INDEX_ENTRY_DTYPE)
    with _open_input_file(store_dir, file_name) as file:
        header_size = int.from_bytes(file.read(8), "little")
        slots = PerfectHash.from_bytes(file.read(header_size)).slots(
            doc_ids.view(np.uint64)
        )
        read_order = np.argsort(slots)[np.count_nonzero(slots < 0) :]
        starts = 8 + header_size + slots[read_order] * INDEX_ENTRY_DTYPE.itemsize
        entries = np.frombuffer(
            _read_ranges(file, starts, starts + INDEX_ENTRY_DTYPE.itemsize),
            INDEX_ENTRY_DTYPE,
        )
    is_match = entries["fingerprint"] == mix64(doc_ids[read_order].view(np.uint64))
    return doc_ids[read_order][is_match], entries[is_match]


def _read_payloads(
    store_dir: str, shard: dict, id_type: np.dtype, entries: pa.RecordBatch
) -> pa.RecordBatch:
    offsets = entries["offset"].to_numpy()
    token_counts = entries["n_tokens"].to_numpy()
    with _open_input_file(store_dir, shard["file"]) as file:
        data = _read_ranges(
            file,
            offsets * id_type.itemsize,
            (offsets + token_counts) * id_type.itemsize,
        )
    payloads = pack_strings(
        np.frombuffer(data, id_type).astype("<u4"), 4 * lengths_to_offsets(token_counts)
    )
    return pa.record_batch(
        {
            "doc_id": entries["doc_id"],
            "start": shard["start"] + offsets,
            "n_tokens": token_counts,
            "token_bytes": payloads.cast(pa.binary()),
        }
    )


def _read_ranges(file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Read and concatenate byte ranges, coalescing adjacent ranges into a single read."""
    is_first, is_last = np.ones((2, len(starts)), bool)
    is_first[1:] = is_last[:-1] = starts[1:] != ends[:-1]
    merged_ranges = zip(starts[is_first].tolist(), ends[is_last].tolist())
    data = b"".join(file.read_at(end - start, start) for start, end in merged_ranges)
    if len(data) < (ends - starts).sum():
        raise EOFError("A file of the token store is shorter than its index says.")
    return data


def _open_output_stream(store_dir: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(quote(store_dir, safe="/:@"))
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{file_name}")


def _open_input_file(store_dir: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(quote(store_dir, safe="/:@"))
    return fs.open_input_file(f"{path}/{file_name}")
