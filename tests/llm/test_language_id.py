import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, translate, when

from barwright.llm.language_id import Ftrl, fit_language_identifier, identify_languages
from barwright.llm.queries import document_languages, read_table
from barwright.runtime.literals import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    assign_fold,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import values

# Syllables and document count for each of three synthetic languages.
LANGUAGES = {
    "aa": ("ba ce di fo gu la me ni po ru sé tö", 600),
    "bb": ("kra zhu wy ox ba ce", 200),
    "cc": ("да не по ко", 4),
}


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (lang, generate_text(n, 30, syllables))
        for lang, (syllables, num_docs) in LANGUAGES.items()
        for n in range(num_docs)
    ]
    examples += [(None, generate_text(1, 30, "да не")), ("aa", None)]
    records = (
        {"doc_id": n, "lang": lang, "text": text}
        for n, (lang, text) in enumerate(examples)
    )
    schema = {"doc_id": "bigint", "lang": "string", "text": "string"}
    return add_conflicting_columns(literal_frame(spark, records, schema))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_identifier(labelled, max_examples=240)


def test_identifies_rare_language_and_uses_full_text(spark, model):
    texts = [generate_text(-1, 12, syllables) for syllables, _ in LANGUAGES.values()]
    texts.append(
        f"{generate_text(-2, 30, LANGUAGES['bb'][0])} {generate_text(-3, 30_000)}"
    )
    predictions_df = identify_languages(make_docs_df(spark, enumerate(texts)), model)
    assert values(predictions_df, "doc_id", "language") == list(
        enumerate(["aa", "bb", "cc", "aa"])
    )


def test_texts_without_letters_are_undetermined(spark, model, odd_docs, no_docs):
    docs = odd_docs.union(
        add_conflicting_columns(make_docs_df(spark, [(7, "12 … 😀 ٣"), (8, "漢")]))
    )
    rows = values(identify_languages(docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for *_, score in rows
    )
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0) for n in (None, -5, 1, 2, 7)
    ]
    assert identify_languages(no_docs, model).isEmpty()


@pytest.mark.parametrize(("lang", "expected"), [(None, {"und"}), ("aa", {"und", "aa"})])
def test_handles_fewer_than_two_languages(odd_docs, lang, expected):
    model = fit_language_identifier(
        odd_docs.withColumn("lang", lit(lang).cast("string"))
    )
    assert {
        row.language for row in identify_languages(odd_docs, model).collect()
    } == expected


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = fit_language_identifier(
        labelled, max_examples=240, ftrl=Ftrl(l1=0.1)
    )
    assert 0 < len(sparse_model.weights) < len(model.weights) / 2


def test_unregularized_ftrl_matches_adagrad():
    ftrl = Ftrl(l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((5, 2, 3))
    weights = np.zeros((5, 3))
    squared_gradient_sum = np.zeros((5, 3))
    for x, label in zip(rng.normal(size=(30, 5)), rng.integers(3, size=30)):
        ftrl.learn(state, np.arange(5), x, label)
        exp_logits = np.exp(x @ weights)
        gradient = np.outer(x, exp_logits / exp_logits.sum() - np.eye(3)[label])
        squared_gradient_sum += gradient**2
        weights -= ftrl.alpha / (ftrl.beta + np.sqrt(squared_gradient_sum)) * gradient
    np.testing.assert_allclose(ftrl.weights(state), weights, atol=1e-9)


def test_confidence_is_calibrated_with_noisy_labels(labelled):
    is_flipped = pmod(F.hash("doc_id"), 5) == 0
    noisy_label = when(is_flipped, translate("lang", "ab", "ba")).otherwise(col("lang"))
    noisy_df = labelled.filter("lang != 'cc'").withColumn("lang", noisy_label)
    predictions_df = identify_languages(noisy_df, fit_language_identifier(noisy_df))
    assert predictions_df.agg(avg("score")).first()[0] == pytest.approx(0.8, abs=0.1)


def test_accuracy_on_held_out_documents(spark, small_corpus):
    docs = read_table(spark, small_corpus, "documents").drop("text")
    rows = document_languages(spark, small_corpus).join(docs, "doc_id").collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.99
