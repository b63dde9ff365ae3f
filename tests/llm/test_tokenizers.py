"""Token counting and byte-level BPE against the public tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import sentencepiece
import tiktoken

from roadpulse.llm import byte_bpe, token_counts
from roadpulse.llm.common import documents, tokenizer_file

# Made up for the test: repeated letters, unknown characters, runs of spaces, text that looks like special tokens.
PARTS = ["a", "aa", "the", "thing", " ", "  ", "    ", "\n", "\t", "é", "中文", "😀", "é", "'", "'s", "'ll", "l", "00", "1",
         "--", "=", "x", " ", "▁", "<s>", "<|endoftext|>", "<0x0A>", ".", ",", "don't", "\r\n", "Ω", "\x00"]


def odd_texts(n: int, longest: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def byte_encoding():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_counts_equal_the_library_for_any_chunking(pieces, monkeypatch):
    counter = token_counts.transducer(tokenizer_file("piece_bpe_32k.model"))
    texts = odd_texts(3000, 30) + ["", " ", "   ", "a" * 5000, " " * 3000, "ab " * 3000]
    expected = [len(x) for x in pieces.encode(texts)]
    for chunk in (3, 17, 4096):
        monkeypatch.setattr(token_counts, "CHUNK", chunk)
        wrong = [t for t, n in zip(texts, expected) if counter.count(t) != n]
        assert not wrong


def test_count_starts_afresh_when_it_holds_too_many_states(pieces, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    counter = token_counts.Transducer.load(tokenizer_file("piece_bpe_32k.model"))
    texts = odd_texts(200, 20)
    assert [counter.count(t) for t in texts] == [len(x) for x in pieces.encode(texts)]


def test_tree_encoding_equals_the_library_at_any_leaf_size(byte_encoding):
    texts = odd_texts(1500, 60) + ["", "word " * 4000, "a" * 3000, " " * 3000, "中" * 2000, "'l" * 500]
    for leaf in (1, 5, 64):
        codec = byte_bpe.ByteBPE.load(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
        codec.leaf_chars = leaf
        for t in texts:
            ids = codec.encode(t)
            assert ids == byte_encoding.encode_ordinary(t)
            assert codec.decode(ids) == t.encode()


def test_documents_count_and_round_trip(spark, odd, pieces, byte_encoding):
    docs = documents(spark, odd)
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"]).collect()
    want = sorted((i is None, i or 0, len(t.encode()), n, n > 4096) for (i, t), n in
                  zip(texts, map(len, pieces.encode([t for _, t in texts]))))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in counted) == want
    digests = byte_bpe.round_trip_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep=["doc_id"])
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in digests.collect())
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert got == sorted((i is None, i or 0, len(ids), sha(",".join(map(str, ids)).encode()), sha(t.encode()))
                         for i, t in texts for ids in [byte_encoding.encode_ordinary(t)])


def test_empty_tables_clashing_names_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (3, "", "y")],
                                 "doc_id long, text string, n_tokens string")
    model, ranks = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    out = token_counts.count_tokens(rows, model)
    assert out.columns == ["doc_id", "text", "n_bytes", "n_tokens", "over_limit"]
    assert sorted((r.doc_id, r.n_tokens) for r in out.collect()) == [(1, 2), (1, 2), (2, 0), (3, 0)]
    assert token_counts.count_tokens(rows.limit(0), model).count() == 0
    encoded = byte_bpe.encode_documents(rows, ranks)
    back = byte_bpe.decode_documents(encoded, ranks)
    assert sorted((r.doc_id, r.decoded) for r in back.collect()) == [(1, "a b"), (1, "a b"), (2, ""), (3, "")]
    assert byte_bpe.encode_documents(rows.limit(0), ranks).count() == 0
