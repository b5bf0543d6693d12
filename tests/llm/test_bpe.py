"""Encoding and decoding against the tokenizers library."""

import hashlib
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from outlay.llm import bpe
from outlay.sources import read_table


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def own():
    return bpe.encoder(Path(bpe.default_vocabulary()).read_text(encoding="utf-8"))


def check(library, own, texts):
    got = own.encode(texts)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for text, a, b in zip(texts, got.to_pylist(), want):
        assert a == b, text[:200]
    assert own.decode(got).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in want]


def test_odd_texts(library, own):
    check(library, own, [
        "", " ", "Hello, World!! it's I'LL we’ve", "á é̂ ́x ÅΣΣ ΟΔΟΣ İstanbul ǅ ß ẞ", "日本語 123 ४५ ½²",
        "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>", "a\x1cb\x1d\x1e c\x85d\xa0e f​g", "a" * 5000, "na" * 3000 + "!" * 999,
        "\U0001f600\U0001f468‍\U0001f469 emoji", "the" * 70 + "ing", "\x00\x01\x7f",
    ])


def test_random_words(library, own):
    rng = random.Random(2)
    parts = ["th", "e", "ing", "er", "on", "x", "q", "é", "schtz", "'", "s", "ll", "!", "?", " ", "A", "ß", "7", "\n"]
    check(library, own, ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(5000)])


def test_documents(spark, sf, library):
    rows = {r["doc_id"]: r for r in bpe.tokenize_documents(spark, sf).collect()}
    texts = read_table(spark, sf, "documents").select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in texts:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        got = rows[r["doc_id"]]
        assert got["n_tokens"] == len(ids)
        assert got["ids_sha256"] == digest(" ".join(map(str, ids)))
        assert got["decoded_sha256"] == digest(library.decode(ids, skip_special_tokens=False))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a b", 5)], "doc_id bigint, text string, ids int")
    got = sorted((len(r["ids"]), r["decoded"]) for r in bpe.encode_and_decode(docs, bpe.default_vocabulary()).collect())
    assert got == [(0, ""), (0, ""), (2, "a</w> b</w>")]
    assert bpe.encode_and_decode(docs.limit(0), bpe.default_vocabulary()).count() == 0
