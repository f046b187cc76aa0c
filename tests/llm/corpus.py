"""Small test corpora. All text is synthetic."""

import zlib
from collections.abc import Iterable
from hashlib import sha256
from random import Random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.runtime.literals import literal_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score result row key word bits data value name position last run level text_sha256 spans "
    "bucket node to label found candidate token_ids decoded kept"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ce di fo gu la me ni po ru sé tö"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 250_000)

EDGE_CASE_ROWS = [
    (-5, None),
    (1, ""),
    (2, " \t\r\n\v\f"),
    (3, "Word"),
    (4, "ÉCOLE İstanbul ß 漢字 😀 x  y\x00z\x1c\x85 ."),
    (5, generate_text(1, 40)),
    (5, generate_text(1, 40)),
    (6, generate_text(2, 40)),
    (6, generate_text(3, 40)),
    (None, generate_text(4, 40)),
    (None, None),
    (2**62, LONG_TEXT),
]

# Arbitrary sequences of fragments that a tokenizer's split pattern treats specially.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            *" \n\t\r\v\x1c\x85\u00a0\u2003\u3000\u200b'.!é漢😀7²\0",
            " ",
            " ",
            "'s",
            "'ll",
            "the",
            "The",
        ]
        + ["<|endoftext|>", "e\u0301", "…", "«"]
    ),
    max_size=25,
).map("".join)


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    return literal_frame(spark, records, {"doc_id": "bigint", "text": "string"})


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    records = ({"doc_id": doc_id, "label": label} for doc_id, label in rows)
    return literal_frame(spark, records, {"doc_id": "bigint", "label": "int"})


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.rows.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def hash_text(text: str | None) -> str:
    return sha256((text or "").encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
