import base64
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import bpe
from barwright.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from barwright.llm.queries import byte_pair_round_trip, get_vocabulary_path
from barwright.llm.tokens import ChunkEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    hash_text,
    sort_rows,
    generate_text,
)
from tests.rows import values


def load_encoders(vocab_name: str) -> tuple[BytePairCodec, tiktoken.Encoding]:
    lines = map(
        bytes.split, Path(get_vocabulary_path(vocab_name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        vocab_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.from_file(get_vocabulary_path(vocab_name)), reference


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    return load_encoders(request.param)


def assert_matches_tiktoken(
    texts: list[str], codec: BytePairCodec, reference: tiktoken.Encoding
):
    token_ids = codec.encoder()(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=8))
def test_edge_case_texts_match_tiktoken(encoders, texts):
    assert_matches_tiktoken(texts, *encoders)


def test_very_long_words_match_tiktoken(encoders):
    long_word = "".join(Random(0).choices("etaoinshré", k=9000))
    assert_matches_tiktoken(
        [" " + "a" * 30_001, long_word, "=" * 5000, " " * 3000 + "x"], *encoders
    )


@pytest.mark.parametrize("seed", range(6))
def test_windowed_encoding_matches_tiktoken_for_arbitrary_merge_ranks(
    monkeypatch, seed
):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", 8)
    rng = Random(seed)
    words = [
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)
    ]
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *words])
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "toy", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=size)) for size in range(90)]
    assert_matches_tiktoken(texts, BytePairCodec(ranks, ".+"), reference)


@pytest.mark.parametrize("memory", [0, 2000, 10**6])
def test_cache_size_does_not_affect_token_ids(encoders, monkeypatch, memory):
    monkeypatch.setattr(ChunkEncoder, "MEMORY_BYTES", memory)
    encode = encoders[0].encoder()
    reference = encoders[1]
    for text in (generate_text(seed, 60) for seed in range(9)):
        assert encode(pa.array([text])).to_pylist() == [reference.encode_ordinary(text)]


def test_decode_rejects_unknown_token_ids(encoders):
    with pytest.raises(IndexError):
        encoders[0].decode(pa.array([[1, 10**6]]))


def test_handles_edge_case_rows_and_empty_input(encoders, odd_docs, no_docs):
    codec, reference = encoders
    assert values(
        decode_documents(encode_documents(odd_docs, codec), codec)
    ) == sort_rows(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert decode_documents(encode_documents(no_docs, codec), codec).isEmpty()


def test_query_matches_tiktoken_on_sample_corpus(spark, small_corpus):
    _, reference = load_encoders("byte_bpe_50k.tiktoken")
    assert values(byte_pair_round_trip(spark, small_corpus)) == sorted(
        (
            row["doc_id"],
            len(token_ids),
            hash_text(" ".join(map(str, token_ids))),
            hash_text(row["text"]),
        )
        for row in pq.read_table(f"{small_corpus}/documents.parquet").to_pylist()
        for token_ids in [reference.encode_ordinary(row["text"])]
    )
