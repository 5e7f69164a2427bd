"""Test byte-level BPE against tiktoken as the reference implementation. All texts are synthetic."""

import hashlib
import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pingloom.llm import byte_bpe
from pingloom.llm.queries import token_digests
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    prose,
    make_docs_with_ids,
)
from tests.made_up import read_table_rows

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  a  b \n\n c\t ",
        "it's I'LL we'll",
        "<|endoftext|>",
        "naïve 日本語 🙂‍↔️",
        "\x00\x1c\x85\xa0\u2028 x",
    ),
    *(
        "a" * 30_001,
        "=" * 5_000,
        " " * 999 + "x",
        "ab" * 4_000,
        "1234567890" * 300,
        prose(1, 20_000),
    ),
]


def make_reference_encoder(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ids.items()}
    return tiktoken.Encoding(
        "peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_bpe.read_vocabulary(spark)


@pytest.fixture(scope="module")
def peer(vocabulary):
    return make_reference_encoder(vocabulary)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text(st.characters(max_codepoint=0x07FF)) | st.text("the rin'\n0"))
def test_encode_matches_tiktoken(vocabulary, peer, text):
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        peer.encode_ordinary(text)
    ]


def test_encoding_long_pieces_does_not_retain_memory(vocabulary):
    vocabulary.encode(pa.array(["a" * length for length in range(100, 120)]))
    tracemalloc.start()
    vocabulary.encode(pa.array(["a" * length for length in range(2_000, 2_100)]))
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 50_000


def test_alternate_vocabulary_matches_tiktoken_when_cache_overflows(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 50)
    alt_vocab = byte_bpe.read_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    rng = random.Random(1)
    tokens = sorted(alt_vocab.ids)
    texts = [
        "".join(rng.choices(tokens, k=6)).encode("latin-1").decode(errors="ignore")
        for _ in range(1500)
    ]
    texts += [text.replace(" ", "") for text in texts]
    assert alt_vocab.encode(pa.array(texts)).to_pylist() == make_reference_encoder(
        alt_vocab
    ).encode_ordinary_batch(texts)


def test_edge_case_rows_round_trip(spark, vocabulary, peer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, None), (99, None)]
    decoded = byte_bpe.decode(
        byte_bpe.encode(
            add_conflicting_columns(make_docs_with_ids(spark, rows)), vocabulary
        ),
        vocabulary,
    )
    expected = [
        (doc_id, peer.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(
        decoded.select("doc_id", "token_ids", "decoded", "score").collect(), expected
    )
    assert byte_bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_invalid_token_ids_decode_to_null(vocabulary):
    token_ids = pa.array(
        [[64], [], None, [64, None], [-1], [50_256]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256"):
        byte_bpe.Vocabulary({b"a": 0})


def test_token_digests_match_reference(spark, sample_dir, peer):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = peer.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(token_digests(spark, sample_dir).collect(), expected)
