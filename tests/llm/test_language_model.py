from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm.language_model import (
    BRANCHING_FACTOR,
    WEIGHT_UNIT,
    MaxEntTrainingConfig,
    TokenClasses,
    fit_language_model,
    score_likelihood,
)
from barwright.llm.queries import likelihood_scores
from barwright.llm.statements import statement
from tests.comparison import assert_tables_equal, connect
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    assign_fold,
    sort_rows,
    generate_text,
)
from tests.rows import values


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_unigram_scores_match_reference_sql_and_model_beats_baseline(
    spark, small_corpus
):
    scores = likelihood_scores(spark, small_corpus).toArrow()
    held_out_ids = [
        doc_id
        for doc_id in scores["doc_id"].to_pylist()
        if assign_fold(doc_id, 10) == 0
    ]
    cursor = (
        connect(small_corpus)
        .cursor()
        .register("held_out", pa.table({"doc_id": held_out_ids}))
    )
    expected = cursor.sql(statement("unigram_scores")).to_arrow_table()
    assert_tables_equal(scores.drop_columns("score"), expected)
    held_out_scores = scores.to_pandas().query("held_out")
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.9


@pytest.mark.parametrize("common_tokens", [1, 1000])
def test_token_counts_are_exact_regardless_of_broadcast_size(
    spark, odd_docs, common_tokens
):
    texts = [text for _, text in EDGE_CASE_ROWS[:8]] + ["x" * 100]
    config = MaxEntTrainingConfig(row_bits=10, common_tokens=common_tokens)
    model = fit_language_model(make_docs_df(spark, enumerate(texts)), config)
    counts = Counter(token for text in texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(log10((n + 0.1) / smoothed_total) for n in token_counts),
        )
        for doc_id, text in EDGE_CASE_ROWS
        for token_counts in [[counts[token] for token in tokenize(text)]]
    )
    rows = values(score_likelihood(odd_docs, model))
    assert [row[:4] for row in rows] == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]
    assert all(-np.inf < row[4] < 0 for row in rows)


def test_learns_dependency_on_token_two_positions_back(spark):
    def make_text(seed: int, shift: int) -> str:
        rng = Random(seed)
        context_ids = rng.choices(range(8), k=100)
        return " ".join(
            f"a{n} x{rng.randrange(300)} b{(n + shift) % 8}" for n in context_ids
        )

    model = fit_language_model(
        make_docs_df(spark, [(n, make_text(n, 0)) for n in range(1500)])
    )
    eval_docs = make_docs_df(
        spark, [(0, make_text(-9999, 0)), (1, make_text(-9999, 3))]
    )
    (_, unshifted_score), (_, shifted_score) = values(
        score_likelihood(eval_docs, model), "doc_id", "score"
    )
    assert unshifted_score > shifted_score + 50


@pytest.mark.parametrize(
    "texts", [[""], ["a b", "a b", "a b", "a c"], ["a c b a a b c"] * 100]
)
def test_minibatch_update_averages_gradients_per_weight_row(monkeypatch, texts):
    classes = TokenClasses(
        pa.table({"token": [b"", b"a", b"b", b"c"], "count": [9] * 4}), 36.5
    )
    gradients, original_predict = {}, classes._predict

    def predict_spy(*args):
        weight_rows, *_, exp_logits, target_indices = prediction = original_predict(
            *args
        )
        errors = -exp_logits / exp_logits.sum(axis=1, keepdims=True)
        errors.ravel()[target_indices] += 1
        for (_, column), row in np.ndenumerate(weight_rows):
            gradients.setdefault(row, []).append(errors[column])
        return prediction

    monkeypatch.setattr(classes, "_predict", predict_spy)
    weights, expected = np.zeros((2, 1 << 12, BRANCHING_FACTOR), np.float32)
    classes.descend(0.5, weights, iter([pa.record_batch({"text": texts})]))
    for row, row_gradients in gradients.items():
        expected[row] = 0.5 * np.mean(row_gradients, axis=0)
    assert expected.any() and np.abs(weights - expected).max() <= WEIGHT_UNIT


def test_probabilities_of_all_texts_sum_to_one(spark):
    texts = ["a", "", "a", "a a"] * 3000
    model = fit_language_model(make_docs_df(spark, enumerate(texts)))
    eval_docs = make_docs_df(spark, [(n, "a " * n) for n in range(40)])
    scores = np.array(values(score_likelihood(eval_docs, model), "score", "base_score"))
    assert (10**scores).sum(axis=0) == pytest.approx(1, abs=1e-3)


def test_handles_empty_input(spark, no_docs):
    model = fit_language_model(no_docs)
    assert score_likelihood(no_docs, model).isEmpty()
    scores_df = score_likelihood(make_docs_df(spark, [(1, generate_text(1, 4))]), model)
    assert values(scores_df) == [
        (1, 5, 0, pytest.approx(0), pytest.approx(0, abs=1e-4))
    ]
