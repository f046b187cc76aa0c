"""Shared model training utilities: bounded example sampling and distributed gradient descent."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from barwright.llm.arrays import pack_strings, unpack_strings
from barwright.llm.documents import limit_arrow_batch_size, sanitized_text
from barwright.runtime.scratch import materialize

# Number of parameters per block when deltas are shuffled and summed.
PARAMETER_BLOCK_SIZE = 1024

_DELTA_SCHEMA = "block bigint, examples double, change binary"

# Updates the parameters in place from one partition and returns the number of examples processed.
DescentFn = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text` and `label` for the documents in `labels` (`doc_id`, `label`).

    At most `max_examples` labels are sampled by id hash, so they can be broadcast and no text is
    shuffled. Null ids and labels are ignored. If an id has several labels, the maximum is used.
    """
    labels = labels.select("doc_id", "label").dropna()
    hash_bucket = pmod(xxhash64("doc_id", lit("example")), max(labels.count(), 1))
    sampled = (
        labels.filter(hash_bucket < 2 * max_examples)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    texts = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
    )
    return materialize(texts.select(sanitized_text().alias("text"), "label"))


def binarize_labels(labels: DataFrame) -> DataFrame:
    """Convert each non-null `label` to 1 if it is true or positive, and to 0 otherwise."""
    return labels.select(
        "doc_id", (col("label").cast("double") > 0).cast("int").alias("label")
    )


@contextmanager
def dealt_out(examples: DataFrame, replicas: int) -> Iterator[DataFrame]:
    """Yield the examples in `replicas` cached shards, partitioned and ordered by content hash."""
    replica_id = pmod(F.hash("text"), replicas)
    shards = examples.repartitionById(replicas, replica_id)
    shards = shards.sortWithinPartitions(xxhash64("text"), "label").persist()
    try:
        yield shards
    finally:
        shards.unpersist()


def run_parameter_mixing_round(
    df: DataFrame, parameters: np.ndarray, descent_fn: DescentFn
) -> np.ndarray:
    """Run one round of iterative parameter mixing (McDonald et al., 2010) on float32 parameters.

    Each task runs gradient descent from `parameters` on its own partition. The deltas are averaged
    per block, weighted by example count, so the driver collects only one model-sized result
    regardless of the number of tasks.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(parameters)
    padding = -parameters.size % PARAMETER_BLOCK_SIZE
    num_blocks = (parameters.size + padding) // PARAMETER_BLOCK_SIZE

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_params = broadcast_params.value.copy()
        if num_examples := descent_fn(local_params, batches):
            delta = np.pad(
                (local_params - broadcast_params.value).ravel()
                * np.float32(num_examples),
                (0, padding),
            )
            yield _build_delta_batch(
                np.arange(num_blocks), np.full(num_blocks, float(num_examples)), delta
            )

    def merge_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        example_counts, delta_sums = _sum_deltas(batches, num_blocks)
        block_ids = np.flatnonzero(example_counts)
        yield _build_delta_batch(
            block_ids, example_counts[block_ids], delta_sums[block_ids]
        )

    deltas = (
        df.mapInArrow(train_partition, _DELTA_SCHEMA)
        .repartition("block")
        .mapInArrow(merge_deltas, _DELTA_SCHEMA)
    )
    example_counts, delta_sums = _sum_deltas(deltas.toArrow().to_batches(), num_blocks)
    broadcast_params.destroy()
    mean_delta = (
        delta_sums / np.maximum(example_counts, 1).astype(np.float32)[:, None]
    ).ravel()
    return parameters + mean_delta[: parameters.size].reshape(parameters.shape)


def _build_delta_batch(
    block_ids: np.ndarray, example_counts: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    packed = pack_strings(
        deltas.ravel(), np.arange(len(block_ids) + 1) * 4 * PARAMETER_BLOCK_SIZE
    ).cast(pa.binary())
    return pa.record_batch(
        {"block": block_ids, "examples": example_counts, "change": packed}
    )


def _sum_deltas(
    batches: Iterator[pa.RecordBatch], num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    example_counts = np.zeros(num_blocks)
    delta_sums = np.zeros((num_blocks, PARAMETER_BLOCK_SIZE), np.float32)
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        np.add.at(example_counts, block_ids, batch["examples"].to_numpy())
        deltas = (
            unpack_strings(batch["change"])[0]
            .view(np.float32)
            .reshape(-1, PARAMETER_BLOCK_SIZE)
        )
        for block_id, delta in zip(block_ids, deltas):
            delta_sums[block_id] += delta
    return example_counts, delta_sums
