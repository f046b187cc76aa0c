"""Convert raw documents to token ids, removing toxic, duplicate and contaminated documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables.
Every stage but the last is a filter that returns the retained rows unchanged, with all columns.

Null text is treated as empty. Empty texts pass every filter except exact deduplication, which
keeps one of them, as it does for any duplicate row. Rows with a null id are filtered like any
other, but are never matched as near duplicates. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from barwright.llm.decontamination import drop_contaminated
from barwright.llm.exact_dedup import drop_exact_duplicates
from barwright.llm.near_dedup import drop_near_duplicates
from barwright.llm.queries import (
    TOXICITY_THRESHOLD,
    encode_and_decode,
    read_table,
    read_training_labels,
)
from barwright.llm.toxicity import drop_toxic, fit_toxicity
from barwright.runtime.scratch import create_scratch_location, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents predicted to be toxic."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of 5-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, as the surrounding text may leak its answer."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ids, then decode and hash it to audit the round trip."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, each reading the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_location(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
