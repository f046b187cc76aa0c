import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwright.llm.perfect_hash import PerfectHash
from barwright.llm.queries import stored_tokens, get_vocabulary_path
from barwright.llm.token_store import (
    read_token_store,
    build_text_encoder,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
)
from tests.rows import values

BYTE_BPE_VOCAB_FILE = "byte_bpe_50k.json"


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def compute_expected_token_rows(
    texts: dict[int, str], name: str = BYTE_BPE_VOCAB_FILE, end_id: int = 2
) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, text in sorted(texts.items()):
        token_ids = [*library(name).encode(text, add_special_tokens=False).ids, end_id]
        rows.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return rows


@pytest.fixture(scope="module")
def encode():
    return build_text_encoder(
        Path(get_vocabulary_path(BYTE_BPE_VOCAB_FILE)).read_text()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = (np.arange(size) * 4096 - 99).view(np.uint64)
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(size))
    assert 8 * len(serialized) <= 4 * size + 1000


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(encode, texts):
    expected = library(BYTE_BPE_VOCAB_FILE).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_BPE_VOCAB_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_shards_store_raw_ids_in_order_and_support_key_lookup(
    spark, tmp_path, name, end_id
):
    texts = {n * 7919 % 500 - 100: generate_text(n, n % 20) for n in range(200)}
    store_dir = tmp_path / "a b"
    write_token_store(
        make_docs_df(spark, texts.items()),
        str(store_dir),
        get_vocabulary_path(name),
        end_id,
        5,
    )
    # Simulate an orphaned file left by a failed task.
    (store_dir / "tokens-00000-lost.bin").write_bytes(b"half written")

    expected = compute_expected_token_rows(texts, name, end_id)
    manifest = json.loads((store_dir / "manifest.json").read_text())
    shards = [
        np.fromfile(store_dir / shard["file"], manifest["id_type"])
        for shard in manifest["shards"]
    ]
    assert len(shards) == 5
    assert np.concatenate(shards).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )
    lookup_keys = [None, 0, *range(-300, 3000, 3)]
    result_df = read_token_store(
        make_docs_df(spark, [(key, None) for key in lookup_keys]), str(store_dir)
    )
    assert values(result_df) == [row for row in expected if row[0] in lookup_keys]


def test_handles_edge_case_rows(odd_docs, tmp_path):
    write_token_store(
        odd_docs, str(tmp_path), get_vocabulary_path(BYTE_BPE_VOCAB_FILE), 2, shards=6
    )
    texts = dict(
        sorted(
            (doc_id, text or "")
            for doc_id, text in EDGE_CASE_ROWS
            if doc_id is not None
        )
    )
    assert values(
        read_token_store(odd_docs, str(tmp_path))
    ) == compute_expected_token_rows(texts)


def test_empty_store_has_no_keys_and_rejects_overwrite(odd_docs, no_docs, tmp_path):
    write_token_store(
        no_docs, str(tmp_path), get_vocabulary_path(BYTE_BPE_VOCAB_FILE), 2
    )
    assert read_token_store(odd_docs, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(
            odd_docs, str(tmp_path), get_vocabulary_path(BYTE_BPE_VOCAB_FILE), 2
        )


def test_reading_truncated_shard_raises(spark, tmp_path):
    docs_df = make_docs_df(spark, [(1, generate_text(1, 50))])
    write_token_store(
        docs_df, str(tmp_path), get_vocabulary_path(BYTE_BPE_VOCAB_FILE), 2
    )
    (shard,) = tmp_path.glob("tokens-*.bin")
    shard.write_bytes(shard.read_bytes()[:20])
    with pytest.raises(Exception, match="shorter than its index says"):
        read_token_store(docs_df, str(tmp_path)).collect()


def test_stored_tokens_matches_reference_on_sample_corpus(spark, small_corpus):
    docs = pq.read_table(f"{small_corpus}/documents.parquet").to_pylist()
    expected = compute_expected_token_rows({row["doc_id"]: row["text"] for row in docs})
    checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert values(stored_tokens(spark, small_corpus)) == checksums
