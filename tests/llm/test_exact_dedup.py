from collections import Counter
from itertools import product

import pytest

from barwright.llm import exact_dedup
from barwright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from barwright.llm.queries import exact_duplicates
from barwright.llm.statements import statement
from tests.comparison import assert_tables_equal, connect
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    hash_text,
    make_docs_df,
    sort_rows,
)
from tests.rows import values

# Covers texts that are prefixes of others, reordered blocks, and characters split across blocks.
EDGE_CASE_TEXTS = [
    "".join(letters) for size in range(6) for letters in product("aé\0", repeat=size)
]


def compute_expected_duplicates(rows: list[tuple]) -> list[tuple]:
    rows = [(doc_id, text or "") for doc_id, text in rows]
    group_sizes = Counter(text for _, text in rows)
    canonical_ids = {text: doc_id for doc_id, text in sort_rows(rows)}
    return sort_rows(
        (
            doc_id,
            canonical_ids[text],
            group_sizes[text],
            doc_id == canonical_ids[text],
            hash_text(text),
        )
        for doc_id, text in set(rows)
    )


def test_query_matches_reference_sql(spark, small_corpus):
    expected = connect(small_corpus).sql(statement("exact_duplicates")).to_arrow_table()
    assert_tables_equal(exact_duplicates(spark, small_corpus).toArrow(), expected)


@pytest.mark.parametrize("sort_runs", [1, 1 << 24])
def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch, sort_runs):
    monkeypatch.setattr(exact_dedup, "SORT_RUNS", sort_runs)
    rows = list(enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::7] + ["A", "a "]))
    assert values(
        find_exact_duplicates(make_docs_df(spark, rows), block_bytes=1)
    ) == compute_expected_duplicates(rows)


def test_handles_skewed_duplicate_group(spark, as_if_huge):
    rows = list(enumerate(EDGE_CASE_TEXTS + ["aaéa"] * 180))
    assert values(
        find_exact_duplicates(make_docs_df(spark, rows), block_bytes=3)
    ) == compute_expected_duplicates(rows)


def test_handles_edge_case_rows(odd_docs):
    assert values(
        find_exact_duplicates(odd_docs, 1 << 18)
    ) == compute_expected_duplicates(EDGE_CASE_ROWS)
    expected_rows = {row for row in EDGE_CASE_ROWS if row[1] is not None}
    deduplicated_df = drop_exact_duplicates(odd_docs, 1 << 18)
    assert deduplicated_df.columns == odd_docs.columns
    assert values(deduplicated_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
