"""A quality classifier on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and within-word character n-grams are hashed to rows of an embedding table. A
document's embeddings are mean-pooled and classified by a softmax layer. Tasks train both layers by
stochastic gradient descent, and Spark averages their parameters after each round.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwright.llm.arrays import (
    hash_strings,
    mix64,
    offsets_to_row_indices,
    row_sums,
    slice_batches,
    build_struct_array,
)
from barwright.llm.documents import select_document_results, apply_text_kernel
from barwright.llm.tokens import (
    WHITESPACE,
    SparseRows,
    Words,
    char_ngrams,
    count_features,
)
from barwright.llm.training import (
    binarize_labels,
    dealt_out,
    get_labelled_texts,
    run_parameter_mixing_round,
)
from barwright.runtime.scratch import scratch_scope

NGRAM_ORDERS = (3, 4, 5)
NUM_CLASSES = 2
MAX_EXAMPLES = 12_000

# N-grams need on the order of 100 bytes of working memory per character; small slices fit in cache.
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class EmbeddingTrainingConfig:
    """Model dimensions and training hyperparameters.

    The learning rate decays linearly over the rounds. In each round, a replica repeats its examples
    to reach about `min_steps` updates, so that a few hundred labels are enough to converge.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    learning_rate: float = 0.5
    rounds: int = 4
    replicas: int = 6
    min_steps: int = 1500

    def layers(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split `parameters` into the embedding table and the output layer (one row per class)."""
        return parameters[:-NUM_CLASSES], parameters[-NUM_CLASSES:]

    def initial(self) -> np.ndarray:
        parameters = np.zeros(
            ((1 << self.bucket_bits) + NUM_CLASSES, self.dimensions), np.float32
        )
        (embeddings, output), rng = self.layers(parameters), np.random.default_rng(0)
        embeddings[:] = rng.uniform(-0.01, 0.01, embeddings.shape)
        output[:] = rng.normal(0, self.dimensions**-0.5, output.shape)
        return parameters

    def descend(
        self,
        learning_rate: float,
        repeats: int,
        parameters: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> int:
        (embeddings, output), num_examples = self.layers(parameters), 0
        for batch in slice_batches(batches, SLICE_BYTES):
            offsets, buckets, frequencies = _compute_feature_frequencies(
                batch["text"], self.bucket_bits
            )
            examples = list(zip(offsets, offsets[1:], batch["label"].to_pylist()))
            for start, end, label in examples * repeats:
                doc_buckets = buckets[start:end]
                weights = frequencies[start:end]
                vectors = embeddings.take(doc_buckets, axis=0)
                mean = weights @ vectors
                error = _softmax(output @ mean)
                error[label] -= 1
                # Normalize updates so that the mean embedding moves equally for long and short texts.
                update = learning_rate * (error @ output) / (output**2).sum()
                embeddings[doc_buckets] = vectors - np.outer(
                    weights / (weights @ weights), update
                )
                output -= learning_rate * np.outer(error, mean) / (100 + mean @ mean)
            num_examples += len(batch)
        return num_examples


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one embedding per hash bucket and one output row per class."""

    embeddings: np.ndarray
    output: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    training: EmbeddingTrainingConfig = EmbeddingTrainingConfig(),
) -> QualityModel:
    """Train on at most `max_examples` of the `labels` (`doc_id`, `label`), where 1 is high quality.

    Null ids and labels are ignored, and an id with conflicting labels is treated as positive. With
    no training examples, the model scores every text 0.5.
    """
    parameters = training.initial()
    with scratch_scope():
        examples = get_labelled_texts(docs, binarize_labels(labels), max_examples)
        if not (num_examples := examples.count()):
            return QualityModel(*training.layers(np.zeros_like(parameters)))
        repeats = min(ceil(training.min_steps * training.replicas / num_examples), 50)
        with dealt_out(examples, training.replicas) as shards:
            for round_index in range(training.rounds):
                learning_rate = training.learning_rate * (
                    1 - round_index / training.rounds
                )
                train_partition = partial(training.descend, learning_rate, repeats)
                parameters = run_parameter_mixing_round(
                    shards, parameters, train_partition
                )
    return QualityModel(*training.layers(parameters))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's probability of being high quality as `score`, based on its full text.

    A null or empty text is scored on the end-of-text feature that every text has. Null ids and
    duplicate rows are preserved. Empty input returns an empty result.
    """
    # The output layer is linear, so apply it once to the embedding table instead of per document.
    bucket_logits = model.output @ model.embeddings.T
    bucket_bits = len(model.embeddings).bit_length() - 1

    def score_texts(texts: pa.Array) -> pa.Array:
        offsets, buckets, frequencies = _compute_feature_frequencies(texts, bucket_bits)
        logits = [
            row_sums(class_logits[buckets] * frequencies, offsets)
            for class_logits in bucket_logits
        ]
        return build_struct_array(score=_softmax(np.array(logits, np.float64))[1])

    return select_document_results(
        docs, apply_text_kernel(score_texts, "score double", SLICE_BYTES)
    )


def _compute_feature_frequencies(texts: pa.Array, bucket_bits: int) -> SparseRows:
    """Return the relative frequency of each feature bucket in each text."""
    words = Words(texts, WHITESPACE)
    row_indices = offsets_to_row_indices(words.offsets, np.uint32)
    hashes = hash_strings(words.strings)
    # Hash bigrams by the difference of their word hashes, so all doubled words share one embedding.
    is_same_text = row_indices[1:] == row_indices[:-1]
    bigram_hashes = mix64(np.diff(hashes)[is_same_text] + 1)
    features = [
        (row_indices, hashes.astype(np.uint32)),
        (row_indices[1:][is_same_text], bigram_hashes.astype(np.uint32)),
        (np.arange(len(texts), dtype=np.uint32), np.zeros(len(texts), np.uint32)),
        *char_ngrams(texts, NGRAM_ORDERS, within_words=True),
    ]
    counts = count_features(features, len(texts), bucket_bits)
    return counts.divided_by(row_sums(counts.values, counts.offsets))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
