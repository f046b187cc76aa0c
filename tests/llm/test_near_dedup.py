from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import near_dedup
from barwright.llm.minhash import (
    compute_band_buckets,
    hash_shingles,
    build_shingle_set,
    compute_signatures,
)
from barwright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from barwright.llm.queries import near_duplicates
from barwright.llm.statements import statement
from tests.comparison import assert_tables_equal, connect
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import values


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def compute_expected_near_duplicates(
    texts: list[str], config: SimilarityConfig, is_candidate_pair=lambda a, b: True
) -> list:
    shingle_sets = [build_shingle_set(text, config.shingle_words) for text in texts]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if (
            union_size
            and is_candidate_pair(a, b)
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= config.percent * union_size
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def collect_near_duplicates(
    spark, texts: list[str], config: SimilarityConfig
) -> list[tuple]:
    docs = make_docs_df(spark, enumerate(texts))
    return values(find_near_duplicates(docs, config).drop("text_sha256"))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aAé \n ", max_size=25), min_size=1, max_size=5), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashes, offsets = hash_shingles(pa.array(texts), shingle_size)
    hashed_sets = [set(row.tolist()) for row in np.split(hashes, offsets[1:-1])]
    shingle_sets = [build_shingle_set(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize("size", [4, 40, 1000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    words = [[f"w{pair}x{n}" for n in range(size * 5 // 4)] for pair in range(100)]
    texts = [" ".join(part) for row in words for part in (row[:size], row[-size:])]
    signatures = compute_signatures(*hash_shingles(pa.array(texts), 1), 128)
    assert signatures.all() and (
        signatures[::2] == signatures[1::2]
    ).mean() == pytest.approx(0.6, abs=0.02)


def test_query_matches_reference_sql(spark, small_corpus):
    expected = connect(small_corpus).sql(statement("near_duplicates")).to_arrow_table()
    assert_tables_equal(near_duplicates(spark, small_corpus).toArrow(), expected)


def test_handles_transitive_matches_threshold_ties_and_large_clusters(
    spark, as_if_huge
):
    chained_texts = [
        " ".join(f"w{n}" for n in range(start, start + 39))
        for start in (9, 0, 6, 3, 13)
    ]
    cluster_texts = [
        apply_random_edits(generate_text(1, 80), n % 25, 1) for n in range(50)
    ]
    texts = [*chained_texts, *cluster_texts, "Two words", "two\tWORDS ", "two", "", " "]
    config = SimilarityConfig(shingle_words=3, percent=85, bands=16, band_rows=4)
    rows = collect_near_duplicates(spark, texts, config)
    assert rows == compute_expected_near_duplicates(texts, config)
    assert [row[2] for row in rows[:5]] == [0, 0, 0, 0, 4]


@pytest.mark.parametrize("block_shingles", [500, 200_000])
def test_finds_all_matches_in_bucket_with_dissimilar_representative(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    dissimilar_texts = [
        apply_random_edits(generate_text(2, 60), n, 5 + n % 4) for n in range(30)
    ]
    texts = dissimilar_texts + [
        apply_random_edits(text, 100 + n, 1 + n % 7)
        for n, text in enumerate(dissimilar_texts * 2)
    ]
    config = SimilarityConfig(shingle_words=1, percent=85, bands=1, band_rows=1)
    buckets = compute_band_buckets(
        compute_signatures(*hash_shingles(pa.array(texts), 1), 1), 1
    ).ravel()
    expected = compute_expected_near_duplicates(
        texts, config, lambda a, b: buckets[a] == buckets[b]
    )
    assert collect_near_duplicates(spark, texts, config) == expected
    assert len({root for _, _, root, is_kept in expected if not is_kept}) > 10


def test_comparisons_scale_linearly_with_shared_boilerplate(spark, monkeypatch):
    input_counts = []

    def make_row_count_spy(func):
        return lambda df, *args: input_counts.append(df.count()) or func(df, *args)

    for name in ("_compared", "_tiled"):
        monkeypatch.setattr(
            near_dedup, name, make_row_count_spy(getattr(near_dedup, name))
        )
    texts = [
        f"{generate_text(3, 100)} " + " ".join(f"u{n}x{i}" for i in range(12 + n % 9))
        for n in range(300)
    ]
    config = SimilarityConfig(shingle_words=3, percent=85, bands=4, band_rows=2)
    assert all(is_kept for *_, is_kept in collect_near_duplicates(spark, texts, config))
    num_candidate_pairs, num_tiled_rows = input_counts
    assert 200 < num_candidate_pairs <= 4 * len(texts) and num_tiled_rows == 0


def test_skips_tiling_for_members_transitively_linked_to_representative(
    spark, monkeypatch
):
    dissimilar_counts = []
    original_compare = near_dedup._compared

    def compare_spy(*args):
        pairs_df = original_compare(*args)
        dissimilar_counts.append(pairs_df.filter("NOT similar").count())
        return pairs_df

    monkeypatch.setattr(near_dedup, "_compared", compare_spy)
    monkeypatch.setattr(
        near_dedup, "_tiled", lambda _: pytest.fail("There should be no strays.")
    )
    chained_texts = [
        " ".join(f"w{n}" for n in range(start, start + 200)) for start in range(120)
    ]
    assert {
        root
        for _, _, root, _ in collect_near_duplicates(
            spark, chained_texts, SimilarityConfig()
        )
    } == {0}
    assert dissimilar_counts[0] > 0


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    comparison_counts = []
    original_compare = near_dedup._compared

    def compare_spy(*args):
        pairs_df = original_compare(*args)
        comparison_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(near_dedup, "_compared", compare_spy)
    docs = make_docs_df(
        spark, [(1, generate_text(5, 80)), (2, f"{generate_text(5, 80)} more")] * 100
    )
    rows = values(find_near_duplicates(docs), "doc_id", "component_id")
    assert rows == [(1, 1)] * 100 + [(2, 1)] * 100
    assert comparison_counts == [1]


def test_handles_edge_case_rows(spark, odd_docs):
    near_duplicate_rows = [
        (2**62 + 1, f"{LONG_TEXT} more"),
        (9, generate_text(3, 40).upper().replace("É", "é").replace("Ö", "ö")),
    ]
    unmatched_df = add_conflicting_columns(
        make_docs_df(spark, [(None, generate_text(1, 40)), (10, generate_text(4, 40))])
    )
    docs = odd_docs.union(unmatched_df).union(
        add_conflicting_columns(make_docs_df(spark, near_duplicate_rows))
    )
    rows = values(find_near_duplicates(docs), "doc_id", "component_id", "kept")
    assert len(rows) == len(EDGE_CASE_ROWS) + 4
    assert [row[:2] for row in rows if not row[2]] == [(9, 6), (2**62 + 1, 2**62)]
    assert values(drop_near_duplicates(docs)) == values(odd_docs.union(unmatched_df))


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
