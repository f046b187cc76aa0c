"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as L2-normalized TF-IDF vectors over hashed n-grams. Tasks train with
FTRL-Proximal and an elastic-net penalty (McMahan et al., 2013), whose L1 term leaves most weights
at zero, and Spark averages their states after each pass. The probabilities are then calibrated by
temperature scaling on a holdout set (Guo et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, crc32, lit, pmod, xxhash64

from barwright.llm.arrays import row_sums, slice_batches, build_struct_array
from barwright.llm.documents import (
    select_document_results,
    apply_text_kernel,
    select_texts,
)
from barwright.llm.tokens import SparseRows, char_ngrams, count_features
from barwright.llm.training import (
    dealt_out,
    get_labelled_texts,
    run_parameter_mixing_round,
)
from barwright.runtime.scratch import scratch_scope

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3)
MAX_EXAMPLES = 12_000

# Upper bound on buckets times languages, which limits the size of the broadcast model.
MAX_WEIGHTS = 1 << 24

# One in this many examples is held out for calibration.
CALIBRATION_FOLDS = 8
TEMPERATURES = np.geomspace(0.05, 5, 61)

# N-grams need on the order of 100 bytes of working memory per character; small slices fit in cache.
SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with a per-weight learning rate of `alpha / (beta + sqrt(n))`.

    For each weight, the state holds z, the adjusted gradient sum, and n, the squared gradient sum.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3
    replicas: int = 6

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state[:, 0], np.maximum(state[:, 1], 0)
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        active_state = state[buckets]
        weights = self.weights(active_state)
        n = np.maximum(active_state[:, 1], 0)
        error = np.exp(_log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        active_state[:, 1] = n + gradient**2
        active_state[:, 0] += (
            gradient - weights * (np.sqrt(active_state[:, 1]) - np.sqrt(n)) / self.alpha
        )
        state[buckets] = active_state


@dataclass(frozen=True)
class LanguageIdentifier:
    """A sparse language classifier.

    `row_of_bucket` maps each bucket to its row in `weights`, or to -1 if all its weights are zero.
    """

    languages: list[str]
    idf: np.ndarray
    row_of_bucket: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        vectors = _compute_tf_idf(texts, self.idf)
        weight_rows = self.row_of_bucket[vectors.buckets]
        active = np.flatnonzero(weight_rows >= 0)
        terms = (
            self.weights.take(weight_rows[active], axis=0)
            * vectors.values[active, None]
        )
        return row_sums(terms, np.searchsorted(active, vectors.offsets)).astype(
            np.float64
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        predicted = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
            log_p = _log_softmax(self.logits(texts)[has_letters] / self.temperature)
            predicted[has_letters], score[has_letters] = log_p.argmax(axis=1), np.exp(
                log_p.max(axis=1)
            )
        return build_struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(predicted),
            score=score,
        )


def fit_language_identifier(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    bucket_bits: int = 17,
    ftrl: Ftrl = Ftrl(),
) -> LanguageIdentifier:
    """Train a language identifier on the documents with a non-null `lang` label.

    Document frequencies are computed over all labelled documents. The weights are fitted on a
    stratified sample of at most `max_examples` ids, with an equal quota for each language.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    max_languages = MAX_WEIGHTS >> bucket_bits
    lang_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(lang_counts) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer bucket_bits.")
    idf = _compute_idf(labelled, sum(lang_counts.values()), bucket_bits)
    state = np.zeros((len(idf), 2, len(lang_counts)), np.float32)
    if not lang_counts:
        return _build_sparse_model([], idf, ftrl.weights(state))

    def train_partition(state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        num_examples = 0
        for batch in slice_batches(batches, SLICE_BYTES):
            offsets, buckets, values = _compute_tf_idf(batch["text"], idf)
            for start, end, label in zip(
                offsets, offsets[1:], batch["label"].to_pylist()
            ):
                ftrl.learn(state, buckets[start:end], values[start:end], label)
            num_examples += len(batch)
        return num_examples

    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    sample_key = pmod(xxhash64("doc_id"), lit(list(lang_counts.values()))[label])
    labels = labelled.filter(sample_key < max_examples / len(lang_counts)).select(
        "doc_id", label.alias("label")
    )
    with scratch_scope():
        examples = get_labelled_texts(labelled, labels, max_examples)
        # Skip the holdout for languages with few examples, which need all of them for training.
        has_enough_examples = lit(
            [count >= 2 * CALIBRATION_FOLDS for count in lang_counts.values()]
        )
        is_holdout = has_enough_examples[col("label")] & (
            crc32("text") % CALIBRATION_FOLDS == 0
        )
        with dealt_out(examples.filter(~is_holdout), ftrl.replicas) as shards:
            for _ in range(ftrl.passes):
                state = run_parameter_mixing_round(shards, state, train_partition)
        model = _build_sparse_model(list(lang_counts), idf, ftrl.weights(state))
        return replace(
            model,
            temperature=_calibrate_temperature(model, examples.filter(is_holdout)),
        )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict each row's `language` from its full text, with the probability as `score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties resolve to the language that sorts first. Null ids and duplicate rows are
    preserved. Empty input returns an empty result.
    """
    result = apply_text_kernel(
        model.identify, "language string, score double", SLICE_BYTES
    )
    return select_document_results(docs, result)


def _count_ngrams(texts: pa.Array, bucket_bits: int) -> SparseRows:
    return count_features(
        char_ngrams(pc.utf8_lower(texts), NGRAM_ORDERS), len(texts), bucket_bits
    )


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts, len(idf).bit_length() - 1)
    vectors = counts._replace(values=(1 + np.log(counts.values)) * idf[counts.buckets])
    return vectors.divided_by(np.sqrt(row_sums(vectors.values**2, vectors.offsets)))


def _compute_idf(docs: DataFrame, num_docs: int, bucket_bits: int) -> np.ndarray:
    def count_docs_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in slice_batches(batches, SLICE_BYTES):
            np.add.at(doc_counts, _count_ngrams(batch["text"], bucket_bits).buckets, 1)
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "documents": doc_counts[nonzero_buckets]}
        )

    texts = select_texts(docs)
    counts = texts.mapInArrow(
        count_docs_per_bucket, "bucket long, documents long"
    ).groupBy("bucket")
    buckets, doc_counts = counts.sum("documents").toArrow()
    frequencies = np.bincount(
        buckets.to_numpy(), doc_counts.to_numpy(), 1 << bucket_bits
    )
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _build_sparse_model(
    languages: list[str], idf: np.ndarray, weights: np.ndarray
) -> LanguageIdentifier:
    is_nonzero = weights.any(axis=1)
    row_of_bucket = np.where(is_nonzero, np.cumsum(is_nonzero) - 1, -1).astype(np.int32)
    return LanguageIdentifier(languages, idf, row_of_bucket, weights[is_nonzero])


def _calibrate_temperature(model: LanguageIdentifier, examples: DataFrame) -> float:
    """Return the temperature that minimizes cross-entropy, with label smoothing of 1 / (n + 2)."""
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    smoothing = 1 / (num_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = np.zeros(len(TEMPERATURES))
        for batch in slice_batches(batches, SLICE_BYTES):
            log_p = _log_softmax(
                model.logits(batch["text"]) / TEMPERATURES[:, None, None]
            )
            target_log_p = log_p[:, np.arange(len(batch)), batch["label"].to_numpy()]
            loss -= (
                (1 - smoothing) * target_log_p + smoothing * log_p.mean(axis=2)
            ).sum(axis=1)
        yield pa.record_batch({"temperature": TEMPERATURES, "loss": loss})

    losses = examples.mapInArrow(
        compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    return min(
        (loss, temperature) for temperature, loss in losses.sum("loss").collect()
    )[1]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
