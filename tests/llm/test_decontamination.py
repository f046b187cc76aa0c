import os
import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import decontamination
from barwright.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from barwright.llm.fm_index import END_SYMBOL, FMIndex, build_suffix_array
from barwright.llm.queries import benchmark_contamination
from barwright.llm.tokens import Words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    hash_text,
    make_docs_df,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import values

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
SYMBOLS = st.lists(st.sampled_from([1, 2, 2, 300]), max_size=90)


def make_items_df(spark, rows):
    return add_conflicting_columns(
        make_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


def compute_expected_contamination(rows, items, ngram_size: int = 10) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    results = []
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        matches = list(WORD_PATTERN.finditer(text))
        words, hit_positions, matched_item_ids = (
            tuple(match[0].encode().lower() for match in matches),
            set(),
            set(),
        )
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ngram_item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_item_ids
        starts = [
            matches[n].start()
            for n in sorted(hit_positions)
            if n - 1 not in hit_positions
        ]
        ends = [
            matches[n].end()
            for n in sorted(hit_positions)
            if n + 1 not in hit_positions
        ]
        sorted_item_ids = sorted(map(str, matched_item_ids - {None}))
        results.append(
            (
                doc_id,
                hash_text(text),
                len(words),
                len(hit_positions),
                sorted_item_ids,
                list(zip(starts, ends)),
            )
        )
    return sort_rows(results)


@settings(deadline=None, derandomize=True, database=None)
@given(
    SYMBOLS, st.lists(st.lists(st.sampled_from([1, 2, 7, 300]), min_size=1, max_size=4))
)
def test_fm_index_finds_every_occurrence(text, phrases):
    terminated_text = [*text, END_SYMBOL]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    assert (
        build_suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    )
    padded_phrases = np.array(
        [(phrase + [END_SYMBOL] * 3)[:4] for phrase in phrases], int
    ).reshape(-1, 4)
    assert sorted(zip(*FMIndex(np.array(text, int), 301).find(padded_phrases))) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_characters": 60}])
def test_shard_and_block_sizes_do_not_affect_results(spark, limits):
    def make_text(seed: int, num_words: int) -> str:
        return "".join(
            Random(seed).choices(["a ", "A, ", "b\n", "é-", "c_", "😀 "], k=num_words)
        )

    rows = [
        (n, make_text(n, n) + " other words " + make_text(-n, 9)) for n in range(60)
    ]
    items = [(n, make_text(100 + n, 2 + n % 6)) for n in range(14)]
    result_df = find_contamination(
        make_docs_df(spark, rows), make_items_df(spark, items), 4, **limits
    )
    assert values(result_df) == compute_expected_contamination(rows, items, 4)


def test_benchmark_is_tokenized_on_executors_without_extra_passes_per_partition(
    spark, monkeypatch
):
    def tokenize_on_executor(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("The benchmark was tokenized outside the tasks.")
        return Words(*args)

    driver_pid = os.getpid()
    materialize_calls = []
    original_materialize = decontamination.materialize_distinct
    monkeypatch.setattr(decontamination, "Words", tokenize_on_executor)
    monkeypatch.setattr(
        decontamination,
        "materialize_distinct",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )
    items = [(n, f"item {n} x") for n in range(10, 40)]
    rows = [(n, f"of item {n} x and item {n + 9} x") for n in range(45)]
    benchmark = make_items_df(spark, items).repartition(7)
    result_df = find_contamination(
        make_docs_df(spark, rows), benchmark, block_characters=100
    )
    assert (
        values(result_df) == compute_expected_contamination(rows, items)
        and len(materialize_calls) == 3
    )


def test_phrase_does_not_match_across_documents_or_intervening_words(spark):
    docs = make_docs_df(
        spark, [(n, text) for n in range(4) for text in ("two one", "one x y two")]
    )
    assert drop_contaminated(docs, make_items_df(spark, [(1, "one two")])).count() == 8


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    items = [
        (1, None),
        (2, "..."),
        (None, "word"),
        (10, generate_text(3, 12)),
        (9, generate_text(3, 11)),
    ]
    items += [(7, LONG_TEXT[-200:]), (7, LONG_TEXT[-200:]), (8, generate_text(1, 10))]
    benchmark = make_items_df(spark, items)
    expected = compute_expected_contamination(EDGE_CASE_ROWS, items)
    assert values(find_contamination(odd_docs, benchmark)) == expected
    clean_hashes = {row[1] for row in expected if not row[3]}
    clean_rows = sort_rows(
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if hash_text(row[1]) in clean_hashes
    )
    assert (
        values(drop_contaminated(odd_docs, benchmark)) == clean_rows
        and len(clean_rows) == 7
    )
    assert drop_contaminated(odd_docs, make_items_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(no_docs, benchmark).isEmpty()


def test_cut_contamination_removes_only_matched_spans(spark):
    rows = [
        (1, "é: One, two! Keep (one two)."),
        (1, "one"),
        (None, "one two"),
        (None, None),
    ]
    cleaned_df = cut_contamination(
        add_conflicting_columns(make_docs_df(spark, rows)),
        make_items_df(spark, [(1, "one two")]),
    )
    expected = [(None, None), (None, ""), (1, "one"), (1, "é: ! Keep ().")]
    assert values(cleaned_df) == [(*row, *CONFLICTING_COLUMNS) for row in expected]


def test_query_matches_reference_on_sample_corpus(spark, small_corpus):
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{small_corpus}/{name}").to_pylist()
        ]
        for name in ("documents.parquet", "benchmark.parquet")
    )
    assert values(benchmark_contamination(spark, small_corpus).drop("spans")) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hash_text(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, _, n_words, n_hit, item_ids, _ in compute_expected_contamination(
            rows, items
        )
    ]


def test_rows_are_deduplicated_before_merging_spans(spark, monkeypatch):
    merge_input_counts = []
    original_merge = decontamination._merged
    monkeypatch.setattr(
        decontamination,
        "_merged",
        lambda df: merge_input_counts.append(df.count()) or original_merge(df),
    )
    docs = make_docs_df(
        spark, [(1, "a b c"), (1, "c d"), (None, "a b")] * 100 + [(2, "a b c")]
    )
    benchmark = make_docs_df(spark, [(7, "a b")]).toDF("item_id", "text")
    rows = values(find_contamination(docs, benchmark), "doc_id", "n_words", "n_hit")
    assert rows == [(None, 2, 2), (1, 2, 0), (1, 3, 2), (2, 3, 2)]
    assert merge_input_counts == [4]
