"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

A token is predicted hierarchically: its class, its subclass and its slot, each by a softmax over
`BRANCHING_FACTOR` branches. Frequent tokens get a dedicated slot; rarer ones share a slot and split
its probability by count. The logits at each level sum one hashed weight row per n-gram and
skip-gram context feature, plus a bias chosen so that zero weights give the smoothed unigram model.

The vocabulary is a Spark table of any size. Only its most frequent tokens are broadcast, and all
others are looked up by a join, so every count is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from barwright.llm.arrays import (
    lists_from_offsets,
    lengths_to_offsets,
    pack_strings,
    row_sums,
    slice_batches,
    is_run_start,
    build_struct_array,
    unpack_strings,
)
from barwright.llm.documents import (
    select_document_results,
    apply_text_kernel,
    select_texts,
)
from barwright.llm.tokens import WHITESPACE, Words
from barwright.llm.training import run_parameter_mixing_round
from barwright.operators.skew import salted_join
from barwright.runtime.scratch import materialize

SMOOTHING = 0.1
BRANCHING_FACTOR = 16
TREE_DEPTH = 3
NUM_SLOTS = BRANCHING_FACTOR**TREE_DEPTH

# Token lags for each context feature: a bigram, a trigram and two skip-grams. The last byte of the
# previous token is an additional feature, which is informative even for out-of-vocabulary tokens.
CONTEXT_FEATURES = ((1,), (1, 2), (2,), (1, 3))

# Longer tokens are never broadcast, so capping the token count also caps the broadcast size.
MAX_COMMON_BYTES = 64

TOKENS_PER_UPDATE = 1024
SLICE_BYTES = 4 << 20

# Row lookups dominate the runtime, so tasks store weights as 16-bit fixed point with this scale.
WEIGHT_UNIT = np.float32(2**-10)
CACHE_LINE_BYTES = 64

_ONES = np.ones(BRANCHING_FACTOR, np.float32)


@dataclass(frozen=True)
class MaxEntTrainingConfig:
    """Training hyperparameters. Rounds use disjoint documents and a decaying learning rate."""

    row_bits: int = 17
    common_tokens: int = 1 << 18
    learning_rate: float = 0.1
    rounds: int = 2


class TokenClasses:
    """Maps common tokens to softmax slots. Rare and unseen tokens share the last slot."""

    def __init__(self, common_counts: pa.Table, smoothed_total: float):
        self.tokens = common_counts["token"].combine_chunks().cast(pa.large_binary())
        smoothed = common_counts["count"].to_numpy() + SMOOTHING
        self._log_counts = np.append(np.log10(smoothed), 0)
        self._slots = np.append(
            _assign_frequency_slots(self.tokens, smoothed), NUM_SLOTS - 1
        )
        rare_mass = max(smoothed_total - smoothed.sum(), SMOOTHING)
        mass = (
            np.bincount(self._slots, np.append(smoothed, rare_mass), NUM_SLOTS) + 1e-9
        )
        nodes = [
            mass.reshape(BRANCHING_FACTOR**depth, BRANCHING_FACTOR, -1).sum(axis=2)
            for depth in range(TREE_DEPTH)
        ]
        branch_mass = np.concatenate(nodes)
        self._bias = np.log(
            branch_mass / branch_mass.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        self._log_share = np.log(mass / mass.sum())
        # Precompute the path to each slot: the node visited and the branch taken at each level.
        prefixes = (
            np.arange(NUM_SLOTS)
            // BRANCHING_FACTOR ** np.arange(TREE_DEPTH - 1, -1, -1)[:, None]
        )
        self._nodes = (
            lengths_to_offsets([len(level) for level in nodes])[:-1, None]
            + prefixes // BRANCHING_FACTOR
        )
        self._branches = prefixes % BRANCHING_FACTOR

    def descend(
        self,
        learning_rate: float,
        weights: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> int:
        """Update `weights` in place by minibatch gradient descent and return the token count.

        Updates are averaged per weight row within a minibatch, so frequent features move no further
        per update than rare ones and a single learning rate suits both.
        """
        quantized = _to_fixed_point(weights)
        rng = np.random.default_rng(0)
        num_tokens = 0
        row_dtype = np.dtype((np.void, quantized.itemsize * BRANCHING_FACTOR))
        scaled_rate = round(learning_rate / WEIGHT_UNIT)
        for batch in slice_batches(batches, SLICE_BYTES):
            tokens, offsets = _tokenize(batch["text"])
            for contexts, slots in self._minibatches(
                tokens, self._numbers(tokens), offsets
            ):
                rows, scores, targets = self._predict(quantized, contexts, slots)
                scores *= (scaled_rate / (scores @ _ONES))[:, None]
                scores.ravel()[targets] -= scaled_rate
                rows, updates = _average_updates_by_row(rows, scores)
                # Stochastic rounding keeps small updates unbiased.
                updates += rng.random()
                values = quantized.take(rows, axis=0, mode="clip")
                values -= np.floor(updates, out=updates).astype(np.int16)
                quantized.view(row_dtype).ravel()[rows] = values.view(row_dtype).ravel()
            num_tokens += len(tokens)
        weights[:] = quantized * WEIGHT_UNIT
        return num_tokens

    def score(self, weights: np.ndarray, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores and the `rare` tokens that still need a count lookup."""
        weights, (tokens, offsets) = _to_fixed_point(weights), _tokenize(texts)
        token_ids, gains = self._numbers(tokens), []
        for contexts, slots in self._minibatches(tokens, token_ids, offsets):
            _, scores, targets = self._predict(weights, contexts, slots)
            level_log_p = np.log(scores.take(targets) / (scores @ _ONES)).reshape(
                TREE_DEPTH, -1
            )
            gains.append(level_log_p.sum(axis=0) - self._log_share[slots])
        rare_indices = np.flatnonzero(token_ids == len(self.tokens))
        return build_struct_array(
            n_tokens=np.diff(offsets),
            common_sum=row_sums(self._log_counts.take(token_ids), offsets),
            context_gain=row_sums(np.concatenate(gains), offsets) / log(10),
            rare=lists_from_offsets(
                tokens.take(rare_indices).cast(pa.binary()),
                np.searchsorted(rare_indices, offsets),
            ),
        )

    def _numbers(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in `self.tokens`, or `len(self.tokens)` if it is absent."""
        # Build the hash table on the batch's few distinct tokens to keep it small, and probe it
        # with the common tokens.
        encoded = tokens.dictionary_encode()
        positions = (
            pc.index_in(self.tokens, encoded.dictionary).fill_null(-1).to_numpy()
        )
        token_ids = np.full(len(encoded.dictionary) + 1, len(positions), np.int32)
        token_ids[positions] = np.arange(len(positions))
        return token_ids.take(encoded.indices.to_numpy())

    def _minibatches(
        self, tokens: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield minibatches of context hashes and target slots, zero-padding each text's start."""

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[offsets[:-1]] = 0
            return shifted

        history = [token_ids.view(np.uint32) + 1]
        for _ in range(max(map(max, CONTEXT_FEATURES))):
            history.append(lag(history[-1]))
        features = [
            [lag(_get_last_bytes(tokens))],
            *([history[n] for n in lags] for lags in CONTEXT_FEATURES),
        ]
        contexts = np.empty((len(features), len(token_ids)), np.uint32)
        for feature_id, (hashes, words) in enumerate(zip(contexts, features), start=1):
            hashes[:] = feature_id << 28
            for word in words:
                hashes ^= word
                hashes *= np.uint32(0x9E3779B1)
                hashes ^= hashes >> 15
        for start in range(0, len(token_ids), TOKENS_PER_UPDATE):
            minibatch = slice(start, start + TOKENS_PER_UPDATE)
            yield contexts[:, minibatch], self._slots.take(token_ids[minibatch])

    def _predict(
        self, weights: np.ndarray, contexts: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weight row indices, unnormalized branch probabilities and flat target indices."""
        nodes = self._nodes.take(slots, axis=1)
        rows = (contexts.astype(np.int64)[:, None] + nodes).reshape(len(contexts), -1)
        rows &= len(weights) - 1
        values = weights.take(rows, axis=0, mode="clip")
        logits = values.sum(axis=0, dtype=np.int16).astype(np.float32)
        logits *= WEIGHT_UNIT
        logits += self._bias.take(nodes.ravel(), axis=0, mode="clip")
        targets = (
            np.arange(0, logits.size, BRANCHING_FACTOR)
            + self._branches.take(slots, axis=1).ravel()
        )
        return rows, np.exp(logits, out=logits), targets


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` has every training `token`, and `train_tokens` is the total count."""

    counts: DataFrame
    train_tokens: int
    smoothed_total: float
    classes: TokenClasses
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame, training: MaxEntTrainingConfig = MaxEntTrainingConfig()
) -> LanguageModel:
    """Build the vocabulary and train the model on every token of every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    Duplicate rows count each time. The weights depend slightly on how the input is partitioned.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_chunks = (
                _tokenize(chunk["text"])[0]
                for chunk in slice_batches([batch], SLICE_BYTES)
            )
            tokens, counts = pa.concat_arrays(
                list(map(pc.value_counts, token_chunks))
            ).flatten()
            encoded = tokens.cast(pa.binary()).dictionary_encode()
            totals = np.bincount(encoded.indices, counts).astype(np.int64)
            yield pa.record_batch({"token": encoded.dictionary, "count": totals})

    texts = select_texts(docs)
    partial_counts = texts.mapInArrow(count_tokens, "token binary, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    smoothed_total = total_tokens + SMOOTHING * (vocab_size + 1)
    # The minimum count bounds the input to the top-k sort, regardless of vocabulary size.
    common_counts = (
        counts.filter(col("count") >= total_tokens / (64 * training.common_tokens))
        .filter(length("token") <= MAX_COMMON_BYTES)
        .orderBy(desc("count"), "token")
        .limit(training.common_tokens)
    )
    classes = TokenClasses(common_counts.toArrow(), smoothed_total)

    weights = np.zeros((1 << training.row_bits, BRANCHING_FACTOR), np.float32)
    for round_index in range(training.rounds):
        round_texts = texts.filter(
            pmod(xxhash64("text"), training.rounds) == round_index
        )
        train_partition = partial(
            classes.descend, training.learning_rate / (1 + round_index)
        )
        weights = run_parameter_mixing_round(round_texts, weights, train_partition)
    return LanguageModel(counts, total_tokens, smoothed_total, classes, weights)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's log10 probability under the model (`score`) and unigrams (`base_score`).

    `n_tokens` includes the end-of-text token, and `n_known` counts the tokens seen in training. A
    null or empty text has only the end-of-text token. Null ids and duplicate rows are preserved.
    Empty input returns an empty result, and a model fitted on empty input scores every text 0.
    """
    partial_scores = apply_text_kernel(
        partial(model.classes.score, model.weights),
        "n_tokens long, common_sum double, context_gain double, rare array<binary>",
        SLICE_BYTES,
    )
    scored_docs = materialize(
        select_document_results(docs, partial_scores).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_tokens = scored_docs.select("row", posexplode("rare").alias("place", "token"))
    counts_by_row = salted_join(rare_tokens, model.counts, ["token"]).groupBy("row")
    rare_stats = counts_by_row.agg(
        count("*").alias("n_rare_known"),
        F.sum(F.log10(col("count") + SMOOTHING)).alias("rare_sum"),
    )
    num_unknown = col("n_rare") - col("n_rare_known")
    base_score = (
        col("common_sum")
        + col("rare_sum")
        + num_unknown * log10(SMOOTHING)
        - col("n_tokens") * log10(model.smoothed_total)
    )
    return (
        scored_docs.withColumn("n_rare", size("rare"))
        .join(rare_stats, "row", "left")
        .fillna(0, ["n_rare_known", "rare_sum"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - num_unknown).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("context_gain")).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flattened tokens and per-text offsets. The end-of-text token is the empty string."""
    words = Words(pc.ascii_lower(texts), WHITESPACE)
    data, byte_offsets = unpack_strings(words.strings)
    ends = words.offsets[1:]
    return pack_strings(
        data, np.insert(byte_offsets, ends, byte_offsets[ends])
    ), lengths_to_offsets(np.diff(words.offsets) + 1)


def _average_updates_by_row(
    rows: np.ndarray, updates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `rows` and their mean updates. `updates[i]` applies to `rows[:, i]`."""
    keys = np.sort(rows << 32 | np.arange(len(updates)), axis=None)
    rows, columns = keys >> 32, keys & 0xFFFFFFFF
    is_first = is_run_start(rows)
    is_singleton = is_first & np.append(is_first[1:], True)
    singletons = np.flatnonzero(is_singleton)
    duplicates = np.flatnonzero(~is_singleton)
    starts = np.flatnonzero(is_first[duplicates])
    # View float pairs as complex numbers to sum two branches at a time.
    pairs = updates.take(columns[duplicates], axis=0, mode="clip").view(np.complex64)
    means = np.add.reduceat(pairs, starts).view(np.float32)
    means /= np.diff(starts, append=len(duplicates)).astype(np.float32)[:, None]
    return (
        rows[np.concatenate([singletons, duplicates[starts]])],
        np.concatenate([updates.take(columns[singletons], axis=0, mode="clip"), means]),
    )


def _to_fixed_point(weights: np.ndarray) -> np.ndarray:
    """Quantize weights to units of `WEIGHT_UNIT`, aligned so that no row spans two cache lines."""
    buffer = np.empty(weights.size + CACHE_LINE_BYTES, np.int16)
    start = -buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize
    quantized = buffer[start : start + weights.size].reshape(weights.shape)
    quantized[:] = np.rint(weights / WEIGHT_UNIT)
    return quantized


def _get_last_bytes(tokens: pa.Array) -> np.ndarray:
    data, offsets = unpack_strings(tokens)
    return np.pad(data, (1, 0))[offsets[1:]] * (np.diff(offsets) > 0)


def _assign_frequency_slots(tokens: pa.Array, mass: np.ndarray) -> np.ndarray:
    """Balance token mass over all but the last slot, ordered by trailing punctuation, then count."""
    capacity = mass.sum()
    for _ in range(30):
        capacity = max(np.minimum(mass, capacity).sum() / (NUM_SLOTS - 1), 1)
    last_bytes = _get_last_bytes(tokens)
    is_letter = (last_bytes >= 0x80) | (
        (last_bytes >= ord("a")) & (last_bytes <= ord("z"))
    )
    order = np.lexsort((-mass, np.where(is_letter, ord("a"), last_bytes)))
    slot_fractions = np.minimum(mass[order] / capacity, 1)
    slots = np.empty(len(mass), np.int64)
    slots[order] = np.minimum(np.cumsum(slot_fractions) - slot_fractions, NUM_SLOTS - 2)
    return slots
