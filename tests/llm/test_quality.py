import numpy as np
import pytest

from barwright.llm.quality import EmbeddingTrainingConfig, fit_quality, score_quality
from barwright.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    assign_fold,
    make_labels_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import values

FAST_TRAINING_CONFIG = EmbeddingTrainingConfig(
    bucket_bits=16, rounds=2, replicas=2, min_steps=600
)


def shouting(seed: int, words: int = 60) -> str:
    return generate_text(seed, words).upper().replace(" ", "!! ")


def stuttering(seed: int) -> str:
    return " ".join(word for word in generate_text(seed, 4).split() for _ in range(15))


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 60) for n in range(200)]
    texts += [
        make_low_quality_text(n)
        for make_low_quality_text in (shouting, stuttering)
        for n in range(30)
    ]
    labels = make_labels_df(spark, [(n, int(n < 200)) for n in range(len(texts))])
    docs = add_conflicting_columns(make_docs_df(spark, enumerate(texts)))
    return fit_quality(
        docs, add_conflicting_columns(labels), training=FAST_TRAINING_CONFIG
    )


def test_detects_low_quality_text_with_unseen_words_or_clean_prefix(spark, model):
    texts = [
        generate_text(-1, 60),
        "BACEDIFOGU!! LAMENIPORU!! " * 9,
        "lamenipo " * 40,
        f"{generate_text(-2, 500)} {shouting(-3, 20_000)}",
    ]
    scores = values(score_quality(make_docs_df(spark, enumerate(texts)), model))
    assert [score > 0.5 for _, score in scores] == [True, False, False, False]


def test_edge_case_scores_are_valid_probabilities(model, odd_docs, no_docs):
    rows = values(score_quality(odd_docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert dict(rows)[-5] == dict(rows)[1]
    assert score_quality(no_docs, model).isEmpty()


def test_training_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels = make_labels_df(
        spark, [(-5, 0), (1, 0), (5, 1), (5, 0), (6, None), (None, 1)]
    )
    scores = dict(
        values(
            score_quality(
                odd_docs, fit_quality(odd_docs, labels, training=FAST_TRAINING_CONFIG)
            )
        )
    )
    assert scores[1] < 0.5 < scores[5]
    untrained_model = fit_quality(no_docs, labels, training=FAST_TRAINING_CONFIG)
    assert set(values(score_quality(odd_docs, untrained_model), "score")) == {(0.5,)}


def test_accuracy_on_held_out_documents(spark, small_corpus):
    labels = read_table(spark, small_corpus, "labels")
    rows = quality_scores(spark, small_corpus).join(labels, "doc_id").collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean([row.quality == row.predicted for row in rows if row.held_out]) >= 0.97
    )
