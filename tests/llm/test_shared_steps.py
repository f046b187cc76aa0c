import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from barwright.llm import documents, tokens
from barwright.llm.arrays import BitVector, hash_strings, iter_slices
from barwright.llm.tokens import NON_ALPHANUMERIC, Words, char_ngrams, count_features
from barwright.llm.training import get_labelled_texts, run_parameter_mixing_round
from tests.llm.corpus import make_docs_df, make_labels_df, generate_text
from tests.rows import values

TEXTS = st.lists(st.text("ab é😀\n.", max_size=30), min_size=1, max_size=6)
hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


@hypothesis_settings
@given(TEXTS)
def test_words_and_spans_match_regex_tokenization(texts):
    words = Words(pa.array(["skipped", *texts])[1:], NON_ALPHANUMERIC)
    indices = np.arange(len(words.strings))
    actual = zip(
        words.text_of(indices),
        *words.spans(indices, indices),
        words.strings.to_pylist(),
    )
    assert list(actual) == [
        (text_index, *match.span(), match[0].encode())
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^ \n.]+", text)
    ]


@hypothesis_settings
@given(TEXTS, st.booleans())
def test_ngram_counts_match_naive_implementation(texts, within_words):
    ngrams = char_ngrams(pa.array(texts), (2, 4), within_words)
    offsets, _, counts = count_features(ngrams, len(texts), 20)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = f" {text} ".replace("\n", " ")
        expected = Counter(
            padded[i : i + n] for n in (2, 4) for i in range(len(padded) - n + 1)
        )
        expected_counts = (
            n
            for ngram, n in expected.items()
            if not (within_words and " " in ngram[1:-1])
        )
        assert sorted(counts[start:end]) == sorted(expected_counts)


def test_windowed_ngram_counts_match_single_pass(monkeypatch):
    text = generate_text(1, 300)
    offsets, *single_pass = count_features(
        char_ngrams(pa.array([text, ""]), (1, 4), True), 2, 16
    )
    monkeypatch.setattr(tokens, "WINDOW_CHARACTERS", 7)
    _, *windowed = count_features(char_ngrams(pa.array([text]), (1, 4), True), 1, 16)
    np.testing.assert_array_equal(windowed, np.array(single_pass)[:, : offsets[1]])


@hypothesis_settings
@given(st.lists(st.text("a\0", max_size=20), min_size=1))
def test_hashes_are_equal_iff_strings_are_equal(strings):
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@pytest.mark.parametrize("size", [0, 63, 64, 65, 640])
def test_bit_vector_rank_is_correct_through_end_position(size):
    bits = np.random.default_rng(size).random(size) < 0.5
    assert BitVector.of(bits).rank(np.arange(size + 1)).tolist() == [
        0,
        *np.cumsum(bits),
    ]


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a" * size for size in (3, 3, 50, 0, 4, 4, 4)])
    assert list(iter_slices(texts, 8)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


@pytest.mark.parametrize("words", [1, 1 << 10])
def test_exclude_documents_is_exact_even_with_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(documents, "FILTER_WORDS", words)
    docs_df = spark.range(900).selectExpr(
        "nullif(int(id), 0) AS doc_id", "string(id) AS text"
    )
    excluded_df = docs_df.filter("int(text) % 3 = 0").select(
        "doc_id", documents.text_sha256()
    )
    assert values(documents.exclude_documents(docs_df, excluded_df)) == [
        (n, str(n)) for n in range(900) if n % 3
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Deliberately malformed text: 0xFF is not valid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert values(docs_df.select(documents.sanitized_text())) == [("a�b",)]


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    docs_df = make_docs_df(spark, [(n, str(n)) for n in range(300)])
    labels_df = make_labels_df(
        spark, [(n, n % 2) for n in range(300)] + [(None, 1), (1, None)]
    )
    sample = values(get_labelled_texts(docs_df, labels_df, 40))
    assert len(sample) == 40
    assert sample == values(
        get_labelled_texts(docs_df.repartition(3), labels_df.repartition(5), 40)
    )


def test_parameter_mixing_weights_task_updates_by_example_count(spark):
    def train_partition(parameters, batches):
        num_examples = sum(map(len, batches))
        parameters += num_examples
        return num_examples

    df = spark.range(4).repartitionById(3, expr("int(id = 0)"))
    initial = np.arange(3000, dtype=np.float32).reshape(-1, 3)
    np.testing.assert_allclose(
        run_parameter_mixing_round(df, initial, train_partition),
        initial + (3 * 3 + 1 * 1) / 4,
    )
