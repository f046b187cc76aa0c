from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.queries import read_table, toxicity_scores
from barwright.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    assign_fold,
    make_labels_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import values

# Nonsense words used as placeholder insults.
INSULTS = ["zorglub", "snarkle", "quübble"]


def generate_toxic_text(seed: int) -> str:
    rng = Random(seed)
    words = generate_text(seed, 100).split()
    for _ in range(4):
        words.insert(rng.randrange(100), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    duplicate_text = f"{generate_toxic_text(0)} harmless rarity"
    texts = (
        [generate_toxic_text(n) for n in range(60)]
        + [duplicate_text] * 90
        + [generate_text(n, 100) for n in range(400)]
    )
    labels_df = make_labels_df(spark, [(n, int(n < 150)) for n in range(len(texts))])
    return fit_toxicity(
        add_conflicting_columns(make_docs_df(spark, enumerate(texts))),
        add_conflicting_columns(labels_df),
    )


def best_segments(scores: list[float], start: int, end: int) -> list[tuple]:
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    candidates = [
        (sum(scores[i : j + 1]), i - j, i, j)
        for i in range(start, end)
        for j in range(i, end)
    ]
    total, _, first, last = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = best_segments(scores, start, first)
    right = best_segments(scores, last + 1, end)
    return [*left, (first, last, total), *right]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    hit_positions = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        hit_positions, [scores[i] for i in hit_positions], -2
    )
    assert segments == best_segments(scores, 0, len(scores))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorglub ba snarkle", "QUÜBBLE, zorglubs"]
    text = f"😀 {generate_text(7, 9000)} {passages[0]} {generate_text(8, 9000)} {passages[1]}"
    (row,) = score_toxicity(make_docs_df(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.5 and all(passage.p_value < 0.05 for passage in row.passages)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    (row,) = score_toxicity(
        make_docs_df(spark, [(1, "harmless rarity " * 5)]), model
    ).collect()
    assert row.score < 0.1 and row.passages == []


@pytest.mark.parametrize("max_examples", [461, 1000])
def test_exact_and_near_duplicates_count_as_one_training_example(spark, max_examples):
    duplicate_text = f"{generate_toxic_text(60)} {generate_text(60, 20, 'ka wu xe')}"
    rows = [(n, generate_toxic_text(n)) for n in range(60)] + [
        (n, generate_text(n, 100)) for n in range(600, 1000)
    ]
    rows += [(60, duplicate_text)] * 70 + [(n, duplicate_text) for n in range(100, 180)]
    rows += [(n, f"{duplicate_text} page{n}") for n in range(200, 280)]
    labels_df = make_labels_df(spark, [(n, int(n < 600)) for n, _ in rows])
    model = fit_toxicity(make_docs_df(spark, rows), labels_df, max_examples)
    clean_rows = [(n, generate_text(n, 100)) for n in range(2000, 2100)]
    held_out_df = make_docs_df(
        spark, clean_rows + [(n, generate_toxic_text(n)) for n in range(3000, 3030)]
    )
    assert values(drop_toxic(held_out_df, model)) == clean_rows
    # Each insult is in the lexicon as a word and as a stem.
    doc_frequencies = [
        sum(insult in generate_toxic_text(n) for n in range(61)) for insult in INSULTS
    ] * 2
    assert sorted(model.lexicon.toxic[model.lexicon.clean == 0])[-6:] == sorted(
        doc_frequencies
    )


def test_boilerplate_shared_by_both_classes_is_not_flagged(spark):
    def generate_footer(seed: int) -> str:
        rng = Random(seed)
        return " ".join(f"f{field} v{field}x{rng.randrange(4)}" for field in range(12))

    texts = [
        generate_toxic_text(n) if n < 150 else generate_text(n, 100)
        for n in range(1350)
    ]
    rows = [
        (n, text if n % 3 else f"{text}\n{generate_footer(n)}")
        for n, text in enumerate(texts)
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 150)) for n, _ in rows])
    model = fit_toxicity(make_docs_df(spark, rows), labels_df)
    clean_rows = [
        (n, f"{generate_text(n, 100)}\n{generate_footer(n)}") for n in range(2000, 2030)
    ]
    (row,) = score_toxicity(
        make_docs_df(spark, [(1, generate_footer(2000))]), model
    ).collect()
    assert row.score < 0.1 and row.passages == []
    held_out_df = make_docs_df(
        spark, clean_rows + [(n, generate_toxic_text(n)) for n in range(3000, 3030)]
    )
    assert values(drop_toxic(held_out_df, model)) == clean_rows


def test_edge_case_rows_score_as_clean_and_pass_filter_unchanged(
    spark, model, odd_docs, no_docs
):
    scores = [score for (score,) in values(score_toxicity(odd_docs, model), "score")]
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 <= min(scores) <= max(scores) < 0.5
    mixed_df = odd_docs.union(
        add_conflicting_columns(
            make_docs_df(
                spark, [(5, generate_toxic_text(99)), (None, generate_toxic_text(98))]
            )
        )
    )
    assert values(drop_toxic(mixed_df, model)) == values(odd_docs)
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (6, 1)], [(5, 0), (None, 1), (3, None)], [(1, 1)]]
)
def test_scores_are_zero_without_examples_of_both_classes(spark, odd_docs, labels):
    model = fit_toxicity(odd_docs, make_labels_df(spark, labels))
    assert set(values(score_toxicity(odd_docs, model), "score")) == {(0,)}


def test_held_out_recall_and_precision_meet_thresholds(spark, larger_corpus):
    labels_df = read_table(spark, larger_corpus, "labels")
    rows = toxicity_scores(spark, larger_corpus).join(labels_df, "doc_id").collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    outcomes = [(row.toxic, row.predicted) for row in rows if row.held_out]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    # About 6% of the sample's toxic labels are on texts without any toxic word, which limits recall.
    assert tp / (tp + fn) >= 0.92 and tp / (tp + fp) >= 0.97
