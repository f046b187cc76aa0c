"""Detect and remove benchmark contamination in training documents using per-shard FM-indexes.

Each task splits its documents into shards, indexes each shard and searches it for benchmark n-grams,
so the search needs no text shuffle. The benchmark is first split into size-bounded n-gram blocks by
separate tasks. The corpus is scanned once per block, and Spark merges the matches into spans.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    floor,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nvl2,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from barwright.llm.arrays import (
    lists_from_offsets,
    lists_from_row_indices,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    build_struct_array,
)
from barwright.llm.documents import (
    DOCUMENT_KEY,
    materialize_distinct,
    select_document_results,
    split_by_id_filter,
    apply_text_kernel,
    text_sha256,
    sanitized_text,
    exclude_documents,
)
from barwright.llm.fm_index import END_SYMBOL, FMIndex
from barwright.llm.tokens import NON_ALPHANUMERIC, Words
from barwright.runtime.scratch import materialize, create_scratch_location

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_CHARACTERS = 4 << 20

# Marks the end of a document, or a run of words that are not in the benchmark vocabulary.
_GAP_SYMBOL = END_SYMBOL + 1

_BLOCK_SCHEMA = "vocabulary array<binary>, item_ids array<string>, windows binary, owned binary, block bigint"

_MATCHES_SCHEMA = (
    "n_words bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, last_word: bigint, start: bigint, end: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return each document's `n_words`, matched word count `n_hit`, matched `item_ids` and `spans`.

    A word is matched if it is part of an occurrence of `window_words` consecutive words from a
    benchmark item (`item_id`, `text`), or of an entire shorter item. Text is split on
    non-alphanumeric ASCII characters, and only A-Z are lowercased. A span is a maximal run of matched
    words, from `start` to `end` (exclusive) in code points. Item ids are sorted as strings.

    Null or empty documents and items have no words. Items with a null id still match but are omitted
    from `item_ids`. A null `doc_id` is treated like any other id. Rows with the same id and text are
    deduplicated. Empty `docs` produces no rows, and an empty `benchmark` produces no matches.
    """
    block_matches = []
    for block in _iter_benchmark_blocks(benchmark, window_words, block_characters):
        matches_col = apply_text_kernel(
            _BenchmarkWindows(block, window_words).search, _MATCHES_SCHEMA, shard_bytes
        )
        block_matches.append(
            materialize_distinct(
                select_document_results(docs, matches_col, text_sha256())
            )
        )
    return _merged(reduce(DataFrame.union, block_matches))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no matches."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return all rows, with the spans reported by `find_contamination` removed from `text`."""

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    matches = materialize(
        find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    )
    candidates, clean_docs = split_by_id_filter(docs, matches)
    keyed = candidates.select(
        struct("doc_id", text_sha256()).alias("key"), struct("*").alias("row")
    )
    joined = keyed.join(
        matches.select(struct(*DOCUMENT_KEY).alias("key"), "spans"), "key", "left"
    )
    cleaned_text = remove_spans_udf(make_valid_utf8("row.text"), "spans")
    row = col("row").withField("text", nvl2("spans", cleaned_text, "row.text"))
    return clean_docs.union(joined.select(row.alias("row")).select("row.*"))


class _BenchmarkWindows:
    """A benchmark block's distinct windows (word n-grams) as symbol rows, with their source items."""

    def __init__(self, block: pa.Table, window_words: int):
        windows, window_item_pairs = (
            block[name][0].as_buffer() for name in ("windows", "owned")
        )
        self._vocabulary = block["vocabulary"][0].values.cast(pa.large_binary())
        self._windows = np.frombuffer(windows, "<i4").reshape(-1, window_words)
        self._lengths = (self._windows != END_SYMBOL).sum(axis=1)
        self._item_ids = block["item_ids"][0].values
        window_indices, item_indices = (
            np.frombuffer(window_item_pairs, "<i4").reshape(-1, 2).T
        )
        self._items = lists_from_row_indices(
            item_indices, window_indices, len(self._windows)
        )

    def search(self, shard: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(shard), NON_ALPHANUMERIC)
        symbols = np.insert(
            _encode_words(words, self._vocabulary), words.offsets[1:], _GAP_SYMBOL
        )
        indexed_positions = np.flatnonzero(
            (symbols != _GAP_SYMBOL) | is_run_start(symbols)
        )
        index = FMIndex(
            symbols[indexed_positions], _GAP_SYMBOL + 1 + len(self._vocabulary)
        )
        windows, match_starts = index.find(self._windows)
        doc_offsets = lengths_to_offsets(np.diff(words.offsets) + 1)
        doc_indices = (
            np.searchsorted(doc_offsets, indexed_positions[match_starts], "right") - 1
        )
        return build_struct_array(
            n_words=np.diff(words.offsets),
            item_ids=self._items_found(doc_indices, windows, len(shard)),
            spans=_merge_overlapping_spans(
                words,
                indexed_positions[match_starts] - doc_indices,
                self._lengths[windows],
            ),
        )

    def _items_found(
        self, doc_indices: np.ndarray, windows: np.ndarray, num_docs: int
    ) -> pa.Array:
        doc_indices, windows = np.unique(np.stack([doc_indices, windows]), axis=1)
        item_indices = self._items.take(windows)
        pairs = [
            np.repeat(doc_indices, item_indices.value_lengths().to_numpy()),
            item_indices.flatten().to_numpy(),
        ]
        doc_indices, item_indices = np.unique(np.stack(pairs), axis=1)
        return lists_from_row_indices(
            self._item_ids.take(item_indices), doc_indices, num_docs
        )


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(words.strings, vocabulary).fill_null(-1).to_numpy()
        + _GAP_SYMBOL
        + 1
    )


def _merge_overlapping_spans(
    words: Words, first_word: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping matches and return a list of spans for each document."""
    order = np.argsort(first_word)
    first_word, max_last_word = first_word[order], np.maximum.accumulate(
        (first_word + lengths - 1)[order]
    )
    is_span_start, is_span_end = np.ones((2, len(first_word)), bool)
    is_span_start[1:] = is_span_end[:-1] = first_word[1:] > max_last_word[:-1]
    first_word = first_word[is_span_start]
    last_word = max_last_word[is_span_end]
    doc_indices, (start, end) = words.text_of(first_word), words.spans(
        first_word, last_word
    )
    doc_offsets = words.offsets[doc_indices]
    spans = build_struct_array(
        first_word=first_word - doc_offsets,
        last_word=last_word - doc_offsets,
        start=start,
        end=end,
    )
    return lists_from_row_indices(spans, doc_indices, len(words.offsets) - 1)


def _iter_benchmark_blocks(
    benchmark: DataFrame, window_words: int, block_characters: int
) -> Iterator[pa.Table]:
    """Build and write all blocks on executors, then fetch them one at a time. Yields at least one."""

    def build_block(items: pa.Table) -> pa.Table:
        item_ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
        return _block(item_ids, texts, window_words).append_column(
            "block", items["block"][:1]
        )

    spark = benchmark.sparkSession
    blocks = (
        _assign_blocks(benchmark, block_characters)
        .groupBy("block")
        .applyInArrow(build_block, _BLOCK_SCHEMA)
    )
    location = create_scratch_location(spark)
    blocks.write.mode("append").partitionBy("block").parquet(location)
    stored_blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(location)
    block_ids = stored_blocks.select("block").collect()
    for (block_id,) in block_ids:
        yield stored_blocks.filter(col("block") == block_id).toArrow()
    if not block_ids:
        yield _block(pa.array([], pa.string()), pa.array([], pa.string()), window_words)


def _assign_blocks(benchmark: DataFrame, block_characters: int) -> DataFrame:
    """Assign each item a `block`: its cumulative start offset floor-divided by `block_characters`."""

    def preceding_size(window_spec: WindowSpec) -> Column:
        return F.sum("size").over(window_spec) - col("size")

    items = materialize(
        benchmark.select(
            col("item_id").cast("string"),
            sanitized_text().alias("text"),
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("row"),
        ).withColumn("size", length("text") + 1)
    )
    partition_sizes = items.groupBy("part").agg(F.sum("size").alias("size"))
    partition_offsets = partition_sizes.select(
        "part", preceding_size(Window.orderBy("part")).alias("origin")
    )
    start_offset = col("origin") + preceding_size(
        Window.partitionBy("part").orderBy("row")
    )
    items_with_offsets = items.join(broadcast(partition_offsets), "part")
    return items_with_offsets.select(
        "item_id", "text", floor(start_offset / block_characters).alias("block")
    )


def _block(item_ids: pa.Array, texts: pa.Array, window_words: int) -> pa.Table:
    """Build a single row of vocabulary, item ids, distinct windows and window-item pairs (`owned`)."""
    words = Words(pc.ascii_lower(texts), NON_ALPHANUMERIC)
    vocabulary = words.strings.unique()
    symbols = _encode_words(words, vocabulary)
    word_counts = np.diff(words.offsets)
    windows_per_item = np.maximum(word_counts - window_words + 1, word_counts > 0)
    item_indices = np.repeat(np.arange(len(texts)), windows_per_item)
    positions = concat_ranges(words.offsets[:-1], windows_per_item)[
        :, None
    ] + np.arange(window_words)
    positions[positions >= words.offsets[item_indices + 1, None]] = len(symbols)
    windows = np.append(symbols, np.int32(END_SYMBOL))[positions]
    windows, window_indices = np.unique(windows, axis=0, return_inverse=True)
    window_item_pairs = np.unique(
        np.stack([window_indices.ravel(), item_indices], axis=1), axis=0
    )
    return pa.table(
        {
            "vocabulary": lists_from_offsets(
                vocabulary.cast(pa.binary()), [0, len(vocabulary)]
            ),
            "item_ids": lists_from_offsets(item_ids, [0, len(item_ids)]),
            "windows": [windows.astype("<i4").tobytes()],
            "owned": [window_item_pairs.astype("<i4").tobytes()],
        }
    )


def _merged(found: DataFrame) -> DataFrame:
    """Aggregate to one row per document, merging overlapping or adjacent spans in one shuffle."""
    # Keep item ids only on the first exploded span of each row.
    spans = found.select("*", posexplode_outer("spans").alias("number", "span")).select(
        *DOCUMENT_KEY,
        "n_words",
        expr("if(number = 0, item_ids, null) AS item_ids"),
        "span.*"
    )
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    all_item_ids = flatten(collect_list("item_ids"))
    merged_spans = (
        spans.withColumn("opens", col("first_word") > prev_max_end + 1)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "n_words", "run")
        .agg(
            (F.max("last_word") - F.min("first_word") + 1).alias("n_hit"),
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            all_item_ids.alias("item_ids"),
        )
    )
    return merged_spans.groupBy(*DOCUMENT_KEY, "n_words").agg(
        coalesce(F.sum("n_hit"), lit(0)).alias("n_hit"),
        sort_array(array_distinct(array_compact(all_item_ids))).alias("item_ids"),
        sort_array(collect_list(when(col("n_hit") > 0, col("span")))).alias("spans"),
    )


def _remove_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["end"])),
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
