"""Detect toxic passages as maximal-scoring segments of token log-odds.

Spark computes each token's document frequency in the toxic and clean classes. Tokens that are
significantly more frequent in toxic documents are scored by their log-odds under a Dirichlet prior;
all others share a negative background score. A linear scan finds all maximal segments (Ruzzo and
Tompa, 1999). Significance is based on the E-value: in a clean text of n words, about K n exp(-S)
segments reach score S by chance (Karlin and Altschul, 1990). The significant segments are summed
into an evidence score, which a fitted Gumbel curve maps to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from barwright.llm.arrays import (
    hash_strings,
    lists_from_row_indices,
    offsets_to_row_indices,
    slice_batches,
    is_run_start,
    build_struct_array,
)
from barwright.llm.documents import (
    limit_arrow_batch_size,
    select_document_results,
    split_by_id_filter,
    repartition_if_small,
    apply_text_kernel,
    sanitized_text,
)
from barwright.llm.near_dedup import find_near_duplicates
from barwright.llm.tokens import NON_ALPHANUMERIC, Words
from barwright.llm.training import binarize_labels
from barwright.operators.skew import salted_join
from barwright.runtime.scratch import materialize, scratch_scope

MAX_EXAMPLES = 1_000_000

# Each word also emits a prefix token of this many bytes, to generalize to unseen inflections.
STEM_BYTES = 5

# Prior pseudo-counts per token, split between the two classes in proportion to their size.
PRIOR_COUNT = 2.0

# Critical value of the likelihood-ratio statistic at p = 0.001.
G_TEST_THRESHOLD = 10.83

# Minimum effect size. In large samples even weak associations are significant, but they reflect
# topic or length rather than toxicity.
MIN_LOG_ODDS = 1.5

# A token needs at least 1 / MAX_LEXICON of the total toxic count, which caps the broadcast lexicon.
MAX_LEXICON = 1 << 20

# Maximum E-value (expected chance segments per clean text) for a passage to be significant.
E_VALUE_THRESHOLD = 0.05

# Evidence is clipped to this range for calibration. The curve is flat outside it.
EVIDENCE_RANGE = (-20.0, 100.0)

_SCORE_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Per-class document frequencies of the discriminative `tokens`, and totals over all tokens."""

    tokens: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: float
    all_clean: float

    @property
    def background(self) -> float:
        """The pooled log-odds of all unscored tokens. Must be negative for segments to end."""
        is_scored = self.log_odds() > 0
        background_toxic = 1 - self.toxic[is_scored].sum() / (
            self.all_toxic + PRIOR_COUNT
        )
        background_clean = 1 - self.clean[is_scored].sum() / (
            self.all_clean + PRIOR_COUNT
        )
        return min(log(background_toxic / background_clean), -1e-3)

    def log_odds(self, left_out: int | None = None) -> np.ndarray:
        """Return each token's score, optionally leaving out one occurrence with label `left_out`."""
        toxic = self.toxic - (left_out == 1)
        clean = np.maximum(self.clean - (left_out == 0), 0)
        toxic_rate = self.all_toxic / max(self.all_toxic + self.all_clean, 1)
        expected = np.outer([toxic_rate, 1 - toxic_rate], toxic + clean)
        observed = np.stack([toxic, clean])
        g_statistic = 2 * (
            observed * np.log(np.maximum(observed, 1e-9) / expected)
        ).sum(axis=0)
        scores = np.log(
            (toxic / toxic_rate + PRIOR_COUNT)
            / (clean / (1 - toxic_rate) + PRIOR_COUNT)
        )
        return np.where(
            (g_statistic >= G_TEST_THRESHOLD) & (scores >= MIN_LOG_ODDS), scores, 0
        )

    def scan(
        self, texts: pa.Array, left_out: int | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's evidence score and significant passages."""
        words, word_ids, tokens = _tokenize(texts)
        lexicon_indices = self.tokens.get_indexer(tokens.ravel()).reshape(tokens.shape)
        scores = np.append(self.log_odds(left_out), 0)[lexicon_indices].max(axis=0)[
            word_ids
        ]
        hits = np.flatnonzero(scores > 0)
        background = self.background
        segments = [
            segment
            for text_hits in np.split(
                hits, np.flatnonzero(is_run_start(words.text_of(hits)))[1:]
            )
            for segment in find_maximal_segments(
                text_hits.tolist(), scores[text_hits].tolist(), background
            )
        ]
        first, last, log_odds = np.array(segments).reshape(-1, 3).T
        first = first.astype(np.int64)
        last = last.astype(np.int64)
        row_indices = words.text_of(first)
        neg_log_e_value = log_odds - np.log(
            -np.expm1(background) * np.diff(words.offsets)[row_indices]
        )
        is_significant = neg_log_e_value >= -log(E_VALUE_THRESHOLD)

        max_evidence = np.full(len(texts), EVIDENCE_RANGE[0])
        np.maximum.at(max_evidence, row_indices, neg_log_e_value)
        total_evidence = np.bincount(
            row_indices, neg_log_e_value * is_significant, len(texts)
        )
        start, end = words.spans(first, last)
        p_value = -np.expm1(-np.exp(-neg_log_e_value))
        passages = build_struct_array(
            start=start, end=end, log_odds=log_odds, p_value=p_value
        )
        return np.where(
            total_evidence > 0, total_evidence, max_evidence
        ), lists_from_row_indices(
            passages.filter(is_significant), row_indices[is_significant], len(texts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a Gumbel calibration curve. `floor` is the toxicity rate given no evidence."""

    lexicon: Lexicon
    location: float = 5.0
    scale: float = 1.0
    floor: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        standardized = np.maximum((evidence - self.location) / self.scale, -30)
        return self.floor + (1 - self.floor) * np.exp(-np.exp(-standardized))

    def judge(self, texts: pa.Array) -> pa.Array:
        evidence, passages = self.lexicon.scan(texts)
        return build_struct_array(
            score=self.probability(evidence), evidence=evidence, passages=passages
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on up to `max_examples` of the `labels` (`doc_id`, `label`), where 1 is toxic.

    Exact and near duplicates with the same label count as one example, both for training and for
    the limit. Null ids and labels are ignored, and an id with both labels is treated as toxic. If
    either class has no examples, the model flags nothing as toxic.
    """
    with scratch_scope():
        examples = _deduplicate_examples(docs, binarize_labels(labels), max_examples)
        model = ToxicityModel(
            _build_lexicon(materialize(_count_tokens_by_label(examples)))
        )
        return _calibrate(model, examples) if len(model.lexicon.tokens) else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's toxicity probability (`score`), `evidence` and significant `passages`.

    A passage has `start` and exclusive `end` in code points, `log_odds` and `p_value`. Scores are
    adjusted for length, so long clean texts do not score higher by chance. Null or empty text gets
    the minimum score. Null ids and duplicate rows are preserved. Empty input returns an empty
    result.
    """
    return select_document_results(docs, apply_text_kernel(model.judge, _SCORE_SCHEMA))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only rows whose `score_toxicity` score is below `threshold`."""
    return limit_arrow_batch_size(docs).where(
        apply_text_kernel(model.judge, _SCORE_SCHEMA)["score"] < threshold
    )


def find_maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[tuple[int, int, float]]:
    """Return (first position, last position, score) for every maximal segment, in linear time.

    `positions` must be ascending, with their positive scores in `scores`. All other positions get
    the negative `background` score.
    """
    # Each stack entry holds a segment's endpoints, the cumulative sums before and after it, and
    # the index of the nearest earlier entry with a lower starting sum.
    stack, running_sum, prev_position = [], 0.0, -1
    for last, score in zip(positions, scores):
        first, start_sum = last, running_sum + background * (last - prev_position - 1)
        running_sum = start_sum + score
        prev_position = last
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index][2] >= start_sum:
                lower_index = stack[lower_index][4]
            if lower_index < 0 or stack[lower_index][3] >= running_sum:
                break
            merge_index = lower_index
            first, _, start_sum, _, lower_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((first, last, start_sum, running_sum, lower_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Keep one `text` per `label` and near-duplicate group so duplicates are not overweighted.

    Text digests determine each group's representative and which groups are sampled to fit
    `max_examples`, so the result is independent of row order. The selection is broadcast, and only
    near-duplicate candidates have their text shuffled.
    """
    labels = materialize(
        labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    candidate_docs = split_by_id_filter(
        limit_arrow_batch_size(docs).select("doc_id", "text"), labels
    )[0]
    # Add a surrogate key because a doc_id may repeat, with the same or different text.
    row_id = monotonically_increasing_id().alias("row")
    texts = materialize(
        candidate_docs.select("doc_id", row_id, sanitized_text().alias("text"))
    )
    duplicate_groups = find_near_duplicates(texts.selectExpr("row AS doc_id", "text"))
    representatives = materialize(
        salted_join(texts.drop("text"), labels, ["doc_id"])
        .join(duplicate_groups.withColumnRenamed("doc_id", "row"), "row")
        .groupBy("component_id", "label")
        .agg(
            min_by("row", "text_sha256").alias("row"),
            F.min("text_sha256").alias("digest"),
        )
    )
    if (num_examples := representatives.count()) > max_examples:
        sample_key = pmod(xxhash64("digest"), num_examples)
        sample = representatives.where(sample_key < 2 * max_examples).orderBy(
            sample_key, "digest", "label"
        )
        representatives = materialize(sample.limit(max_examples))
    examples = repartition_if_small(texts).join(
        broadcast(representatives.select("row", "label")), "row"
    )
    return examples.select("text", "label")


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their dictionary indices, and word and stem hashes per distinct word."""
    words = Words(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    encoded = words.strings.dictionary_encode()
    stems = pc.binary_slice(encoded.dictionary, 0, STEM_BYTES)
    tokens = np.stack([hash_strings(encoded.dictionary), ~hash_strings(stems)])
    return words, encoded.indices.to_numpy(), tokens.view(np.int64)


def _count_tokens_by_label(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each `token`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            words, word_ids, tokens = _tokenize(texts)
            distinct_tokens, token_indices = np.unique(tokens, return_inverse=True)
            token_indices = token_indices.reshape(tokens.shape)[:, word_ids]
            token_doc_keys = np.sort(
                token_indices << 32 | offsets_to_row_indices(words.offsets), axis=None
            )
            yield pa.record_batch(
                {
                    "token": distinct_tokens,
                    "label": np.full(len(distinct_tokens), label),
                    "documents": np.bincount(
                        token_doc_keys[is_run_start(token_doc_keys)] >> 32
                    ),
                }
            )

    def sum_for_label(label: int) -> Column:
        return F.sum(when(col("label") == label, col("documents")).otherwise(0))

    partial_counts = examples.mapInArrow(
        count_partition, "token long, label long, documents long"
    )
    return partial_counts.groupBy("token").agg(
        sum_for_label(1).alias("toxic"), sum_for_label(0).alias("clean")
    )


def _build_lexicon(token_counts: DataFrame) -> Lexicon:
    """Collect candidate tokens whose toxic count is over two standard deviations above expected."""
    all_toxic, all_clean = (
        token_counts.agg(F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )
    toxic_rate = all_toxic / max(all_toxic + all_clean, 1)
    expected = toxic_rate * (col("toxic") + greatest(col("clean") - 1, lit(0)))
    candidates = token_counts.where(
        (col("toxic") >= max(2, all_toxic / MAX_LEXICON))
        & (col("toxic") > expected + 2 * sqrt(expected * (1 - toxic_rate)))
    )
    tokens, toxic, clean = (
        column.to_numpy() for column in candidates.toArrow().sort_by("token")
    )
    return Lexicon(pd.Index(tokens), toxic, clean, all_toxic, all_clean)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the calibration curve by maximum likelihood on leave-one-out evidence scores."""

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            evidence = np.clip(
                model.lexicon.scan(texts, left_out=label)[0], *EVIDENCE_RANGE
            )
            yield pa.record_batch(
                {
                    "evidence": np.round(4 * evidence) / 4,
                    "label": np.full(len(texts), label),
                }
            )

    scored_examples = examples.mapInArrow(
        compute_evidence, "evidence double, label long"
    )
    histogram = scored_examples.groupBy("evidence", "label").count().collect()
    evidence, label, count = np.array(sorted(histogram)).T
    # Platt's smoothed targets prevent a step function when the classes are perfectly separable.
    smoothing = 1 / (np.where(label, count @ label, count @ (1 - label)) + 2)
    target = np.where(label, 1 - smoothing, smoothing)

    def log_likelihood(candidate: ToxicityModel) -> float:
        p = np.minimum(candidate.probability(evidence), target.max())
        return count @ (target * np.log(p) + (1 - target) * np.log1p(-p))

    param_grid = product(
        np.arange(0, 30, 0.5), np.geomspace(0.5, 8, 9), np.geomspace(1e-4, 0.2, 8)
    )
    return max(
        (
            replace(model, location=loc, scale=scale, floor=floor)
            for loc, scale, floor in param_grid
        ),
        key=log_likelihood,
    )


def _iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in slice_batches(batches):
        for label in batch["label"].unique():
            yield label.as_py(), batch["text"].filter(pc.equal(batch["label"], label))
