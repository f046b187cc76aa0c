"""Predefined queries over a directory of `documents`, `labels` and `benchmark` Parquet tables.

Each is called as `query(spark, data_dir)` and returns one row per document. Queries that train a
model hold out one fold of the documents, flagged as `held_out`, for evaluation. Vocabulary files
are read from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from barwright.llm.bpe import BytePairCodec, encode_documents
from barwright.llm.decontamination import find_contamination
from barwright.llm.exact_dedup import find_exact_duplicates
from barwright.llm.language_id import fit_language_identifier, identify_languages
from barwright.llm.language_model import fit_language_model, score_likelihood
from barwright.llm.near_dedup import SimilarityConfig, find_near_duplicates
from barwright.llm.quality import fit_quality, score_quality
from barwright.llm.secret_scan import GENERIC_RULES, find_secrets
from barwright.llm.token_store import read_token_store, write_token_store
from barwright.llm.toxicity import fit_toxicity, score_toxicity
from barwright.runtime.scratch import create_scratch_location

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of `labels` as `label`, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    return labels.select("doc_id", col(column).alias("label"))


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out(5),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        "evidence",
        _format_spans(col("passages"), "start", "end").alias("passages"),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_held_out(10)))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_likelihood(docs, model).select(
        "doc_id",
        _is_held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, fold=2)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, col("language").alias("lang_pred"), "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id", _is_held_out(5), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    location = create_scratch_location(spark)
    write_token_store(
        docs, location, get_vocabulary_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    stored_docs = read_token_store(docs, location)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_bytes").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and return the spans to remove."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the generic rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(
            _format_spans(filter_by_kind(*generic_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% similarity of three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85, band_rows=8)
    duplicate_groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )
    return duplicate_groups.drop("text_sha256")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each row's `token_ids`, with digests for verifying the encode/decode round trip."""
    codec = BytePairCodec.from_file(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_documents(docs, codec, decode=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out(num_folds: int, fold: int = 0) -> Column:
    """Flag rows whose `doc_id` hashes to `fold`. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of spans as a string such as `3:17,40:52`."""
    span_strings = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(span_strings, ",")
