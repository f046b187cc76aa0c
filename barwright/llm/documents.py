"""Helpers for reading and filtering documents without shuffling the full corpus text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    shiftright,
    xxhash64,
)

from barwright.llm.arrays import SLICE_BYTES, iter_slices
from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import is_small_input

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_sha256")

# Size of the broadcast Bloom filter in `split_by_id_filter`, in 64-bit words (one per row).
FILTER_WORDS = 1 << 21

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 11 << 20


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def text_sha256() -> Column:
    return sha2(coalesce(col("text"), lit("")), 256).alias("text_sha256")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already have enough splits."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(parallelism) if is_small_input(docs) else docs


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size limit, unless it is already configured.

    Spark's default allows 64 MB of text per batch, and a task holds several copies off-heap.
    """
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return docs


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only the sanitized `text` column and prepare it for processing in Python."""
    return repartition_if_small(
        limit_arrow_batch_size(docs).select(sanitized_text().alias("text"))
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to the sanitized text as an Arrow UDF, in slices of about `slice_bytes`."""

    @arrow_udf(result_type)
    def kernel_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    return kernel_udf(sanitized_text())


def select_document_results(
    docs: DataFrame, result_col: Column, *extra_cols: Column
) -> DataFrame:
    """Select `doc_id`, any `extra_cols` and the fields of the `result_col` struct."""
    texts = repartition_if_small(limit_arrow_batch_size(docs).select("doc_id", "text"))
    results = texts.select("doc_id", *extra_cols, result_col.alias("result"))
    return results.select(*results.columns[:-1], "result.*")


def split_by_id_filter(
    docs: DataFrame, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into candidates whose id may be in `listed` and rows whose id is definitely not.

    Uses a broadcast, fixed-size, single-hash Bloom filter, so only the candidates need an exact
    join. False positives increase as the filter fills up, but there are no false negatives.
    """

    def hash_to_bit_position(rows: DataFrame) -> tuple[Column, Column]:
        id_hash = xxhash64(rows["doc_id"].cast("bigint"))
        return pmod(shiftright(id_hash, 6), FILTER_WORDS), pmod(id_hash, 64).cast("int")

    word_index, bit_index = hash_to_bit_position(listed)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bloom_filter = broadcast(
        listed.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_index = hash_to_bit_position(docs)
    is_set = (bloom_filter["word"] == word_index) & (
        bit_get(bloom_filter["bits"], bit_index) == 1
    )
    return docs.join(bloom_filter, is_set, "left_semi"), docs.join(
        bloom_filter, is_set, "left_anti"
    )


def materialize_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate and materialize `rows`, shuffling full rows only for possibly duplicated ids."""
    rows = materialize(rows)
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1")
    if not duplicate_ids.count():
        return rows
    candidates, unique_rows = split_by_id_filter(rows, duplicate_ids)
    return materialize(unique_rows.union(candidates.distinct()))


def anti_join_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOCUMENT_KEY` is not in `listed`."""
    digest = sha2(coalesce(docs["text"], lit("")), 256)
    join_condition = docs["doc_id"].eqNullSafe(listed["doc_id"]) & (
        digest == listed["text_sha256"]
    )
    return docs.join(listed, join_condition, "left_anti")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Like `anti_join_documents`, but prefilter by id to avoid shuffling rows that cannot match."""
    exclusions = materialize(exclusions.select(*DOCUMENT_KEY))
    candidates, unmatched_docs = split_by_id_filter(docs, exclusions)
    return unmatched_docs.union(anti_join_documents(candidates, exclusions))
