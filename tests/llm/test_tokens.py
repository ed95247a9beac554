"""Token ids against the tiktoken library, and the way back to the same bytes."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from strata.llm import tokens

DDL = "doc_id long, text string, tokens int, decoded string, id string"


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def library(vocabulary: tokens.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def odd_texts() -> list[str]:
    """Made-up texts: many scripts, white space of all kinds, marks of special tokens and long runs without a break."""
    draw = random.Random(5)
    signs = "aaabcdeéß ıЯж中文 ́‍👩‍💻\t\n\r\x1c\x85 　'sll0१½!?<|>\x00�"
    return ["", " ", "  two  spaces ", "it's we'LL", "<|endoftext|>", "x" * 40_000, "ab" * 20_000, " " * 9_999 + "x", "é" * 5_000, "=-" * 3000,
            "".join(draw.choice("acgt") for _ in range(20_000)), *("".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(500))]


def test_same_ids_as_the_library(spark, vocabulary):
    texts = [None, *odd_texts()]
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", 1, "", ""), (None, "no id", 1, "", "")], DDL)
    rows = tokens.decode_tokens(tokens.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 2
    encoding = library(vocabulary)
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert tokens.encode_texts(docs.limit(0), vocabulary).collect() == []


def test_every_document(spark, data_root):
    base = f"{data_root}/sf0.01"
    encoding = library(tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = tokens.document_tokens(spark, base).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.array(encoding.encode_ordinary(texts[row.doc_id]), "<u4")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(texts[row.doc_id].encode()).hexdigest())


def test_merges_by_any_ranks():
    """Ranks that no training would give: later merges may have lower ranks, and equal pairs overlap."""
    draw = random.Random(6)
    for _ in range(300):
        longer = {"".join(draw.choices("ab", k=draw.randrange(2, 5))).encode() for _ in range(8)}
        single = [bytes([b]) for b in range(256)]
        order = [*single, *draw.sample(sorted(longer), len(longer))]
        draw.shuffle(order)
        vocabulary = tokens.Vocabulary({token: rank for rank, token in enumerate(order)}, r"[ab]+")
        pieces = ["".join(draw.choices("ab", k=draw.randrange(1, 40))) for _ in range(20)]
        found = tokens.encode_all(pieces, vocabulary.pattern, tokens.Merges(vocabulary.ranks))
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library(vocabulary).encode_ordinary(piece) for piece in pieces]
