import pytest

import corpus_pipeline
from barwright.llm.queries import read_table
from barwright.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    hash_text,
    make_docs_df,
    make_labels_df,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_toxicity import generate_toxic_text
from tests.rows import values

CLEAN_DOCS = [(n, generate_text(n, 100)) for n in range(100, 400)]
TOXIC_DOCS = [(n, generate_toxic_text(n)) for n in range(400, 460)]
BENCHMARK_ITEM = generate_text(999, 30)
INJECTED_DOCS = [
    (500, generate_toxic_text(500)),
    (501, generate_text(100, 100)),
    (502, generate_text(101, 100) + " more"),
    (503, f"{generate_text(503, 100)} {BENCHMARK_ITEM}"),
]


def write_corpus(spark, data_dir, rows) -> str:
    labels = make_labels_df(
        spark,
        [(n, int(n >= 400)) for n, _ in CLEAN_DOCS + TOXIC_DOCS]
        + [(None, 1), (5, None)],
    )
    add_conflicting_columns(make_docs_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels.toDF("doc_id", "toxic").write.parquet(f"{data_dir}/labels.parquet")
    benchmark = make_docs_df(spark, [(1, BENCHMARK_ITEM), (None, None)]).toDF(
        "item_id", "text"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
    )
    docs, dropped_ids = read_table(spark, data_dir, "documents"), {}
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        dropped_ids[name], docs = [
            row[0] for row in values(docs.exceptAll(filtered_df))
        ], filtered_df
    assert dropped_ids == {
        "toxicity": [*range(400, 460), 500],
        "exact_dedup": [None, -5, 5, 100],
        "near_dedup": [502],
        "decontamination": [503],
    }
    decoded_hashes = values(tokenize(spark, docs, data_dir), "doc_id", "decoded_sha256")
    assert set(decoded_hashes) == {
        (row.doc_id, hash_text(row.text)) for row in docs.collect()
    }


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), (CLEAN_DOCS[:2] + INJECTED_DOCS[1:], [(101,), (501,)])]
)
def test_run_chains_the_stages(spark, tmp_path, rows, kept):
    assert (
        values(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)), "doc_id"
        )
        == kept
    )
