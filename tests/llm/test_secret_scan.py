"""All credentials in this module are fake test data."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.queries import leaked_secrets
from barwright.llm.secret_scan import RULES, SecretRule, find_secrets
from barwright.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_postings,
    find_matching_documents,
    build_trigram_query,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    hash_text,
    make_docs_df,
    sort_rows,
    get_executed_plan,
    add_conflicting_columns,
)
from tests.rows import values

# Fake credentials, near misses and separators.
FRAGMENTS = [
    "PassWord = 'made+up/1'",
    "token=token = madeup12",
    'API_key":abcdef',
    "apikey:12345",
    "ſecret=madeup12",
    "AKIA" + "X" * 15,
    "AKIA" + "X0" * 8,
    "ab01" * 6,
    "f" * 23,
    "ghp_" + "x" * 36,
    "xoxb-0000000000-madeup",
    "AIza" + "x" * 35,
    "sk_live_" + "x" * 24,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "db://nobody:madeup@host",
    "-----BEGIN MADE UP PRIVATE KEY-----",
    *[" ", "\n", " é😀İ "] * 4,
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", "é", r"\w", "(?=a)"]
    ),
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}{}", "({}|{})", "({})?{}", "{}({})+", "({}){{2}}{}", "({})*{}"]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=8,
)


def compute_expected_secrets(rows, rules=RULES) -> list[tuple]:
    def scan_text(text: str) -> list[tuple]:
        matches = sorted(
            (match.start(), rule_index, match.end(), rule.kind)
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        )
        return [(start, end, kind) for start, _, end, kind in matches]

    return sort_rows(
        (doc_id, hash_text(text), scan_text(text or "")) for doc_id, text in set(rows)
    )


def matches_query(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.operator == "AND" else any)(
        matches_query(text, term) for term in query.terms
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = build_trigram_query(pattern)
    for _ in range(60):
        text = "".join(rng.choices(["a", "b", "B", "c", "abc", "cab", "é"], k=5))
        assert matches_query(text, query) or not re.search(pattern, text)


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("(?i)api_?key").trigrams == set(
        "api pik ike key pi_ i_k _ke".split()
    )


def test_index_returns_only_documents_with_all_trigrams(spark):
    docs_df = make_docs_df(
        spark, enumerate(["a TOKEN", "tok ken", "ken oke tok", "", None])
    )
    queries = {"token": build_trigram_query("token.+")}
    assert values(
        find_matching_documents(build_postings(docs_df), queries), "doc_id"
    ) == [(0,), (2,)]


def test_indexed_scan_matches_full_scan(spark):
    rows = [(n, "".join(Random(n).choices(FRAGMENTS, k=n % 9))) for n in range(300)]
    docs_df = make_docs_df(spark, rows)
    expected = compute_expected_secrets(rows)
    assert values(find_secrets(docs_df)) == expected
    assert values(find_secrets(docs_df, postings=build_postings(docs_df))) == expected
    assert {kind for *_, secrets in expected for *_, kind in secrets} == {
        rule.kind for rule in RULES
    }


@pytest.mark.parametrize("pattern", ["[0-9]{3}", "pin[0-9]"])
def test_finds_secrets_when_all_or_no_rules_have_trigrams(spark, pattern):
    rows = [(1, "pin1234567"), (2, "none")]
    rules = [SecretRule("pin", pattern)]
    assert values(
        find_secrets(make_docs_df(spark, rows), rules)
    ) == compute_expected_secrets(rows, rules)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    extra_rows = [(5, FRAGMENTS[0]), (5, FRAGMENTS[0]), (None, FRAGMENTS[2])]
    extra_rows += [(7, f"{LONG_TEXT} {FRAGMENTS[6]}"), (8, "é token=madeup " * 20_000)]
    secrets_df = find_secrets(
        odd_docs.union(add_conflicting_columns(make_docs_df(spark, extra_rows)))
    )
    assert values(secrets_df) == compute_expected_secrets(EDGE_CASE_ROWS + extra_rows)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop", get_executed_plan(secrets_df)
    )
    assert find_secrets(no_docs).isEmpty()


def test_leaked_secrets_matches_reference_on_sample_corpus(spark, small_corpus):
    docs = pq.read_table(f"{small_corpus}/documents.parquet").to_pylist()
    expected = []
    for doc_id, _, secrets in compute_expected_secrets(
        (row["doc_id"], row["text"]) for row in docs
    ):
        counts = [
            sum(span[2] == kind for span in secrets)
            for kind in ("assign", "access", "hex")
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in secrets)
        expected.append((doc_id, *counts, hash_text(spans), spans))
    assert values(leaked_secrets(spark, small_corpus)) == expected
