"""Byte-level BPE against the tokenizer library, on made-up texts with odd characters."""

import os
import random
import struct

import numpy as np
import pytest
import tiktoken
from ripplekit.llm import byte_bpe

#: The split pattern of the vocabulary, as the tokenizer library writes it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _library(ranks):
    return tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts(count):
    rng = random.Random(3)
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    parts = ["the ", " house", "'s", "'", "\n", "  ", "aaaa", "1234", "½", "_", "\x1c", "　", "é", "漢字", "🎉", "<|endoftext|>", "=" * 90, " " * 200]
    for k in range(count):
        yield "".join(rng.choice(parts) if k % 2 else rng.choice(every) + rng.choice("a1 !") for _ in range(rng.randint(0, 40)))


def test_ids_equal_those_of_the_tokenizer_library(spark, ranks):
    texts = [None, "", *_texts(2000), "ab" * 50_000, "x" * 100_000]
    docs = spark.createDataFrame([(k, t, b"clash") for k, t in enumerate(texts)], "doc_id bigint, text string, ids binary")
    library = _library(ranks)
    encoded = byte_bpe.encode_texts(docs, ranks, decode=True)
    got = {r.doc_id: r for r in byte_bpe.decode_ids(encoded, ranks).collect()}
    assert {r.doc_id: r.decoded for r in encoded.collect()} == {k: t or "" for k, t in enumerate(texts)}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[k].ids == struct.pack(f"<{len(ids)}I", *ids)
        assert got[k].text == (text or "")


def test_forgotten_states_change_nothing(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_STATES", 20)
    monkeypatch.setattr(byte_bpe, "MOST_PIECES", 5)
    vocabulary, library = byte_bpe.Vocabulary(ranks), _library(ranks)
    for text in _texts(100):
        assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_characters_appear_when_their_last_byte_arrives(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    ids = [ranks[bytes([b])] for b in "a漢é".encode()] + [ranks[b"\xe6"], ranks[b"b"]]
    assert list(byte_bpe.decoded((np.array([k]) for k in ids), tokens)) == ["a", "", "", "漢", "", "é", "", "�b", ""]


def test_no_rows(spark, ranks):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(none, ranks), ranks).count() == 0
