"""Secret spans against the patterns applied plainly.  All credentials here are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from outlay.llm import secrets
from outlay.sources import read_table

PLAIN = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def plain_spans(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, fits) in enumerate(PLAIN)
             for m in re.finditer(pattern, text) if fits(m)]
    return [s for _, _, s in sorted(found)]


def test_documents_match_plain_patterns(spark, sf):
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, sf, "documents").select("doc_id", "text").collect()}
    rows = secrets.document_secrets(spark, sf).collect()
    assert len(rows) == len(texts)
    assert sum(r["n_assign"] + r["n_access"] + r["n_hex"] for r in rows) > 5
    for r in rows:
        want = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(filter(None, r["spans"].split(",")))
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s.startswith(k) for s in want) for k, _, _ in PLAIN]


@pytest.mark.parametrize("easy", ["password", "Passw0rd", "welcome2021", "qwertyuiop", "aaaaaaaaaaaaaaaa", "14071999", "redhorse77", "14-07-1999", "1999/7/14", "14.07.99"])
def test_easy_values_cost_few_guesses(easy):
    assert secrets.guess_cost(easy) < secrets.HARD


@pytest.mark.parametrize("hard", ["x9$Kq!7vTz&2", "b7db7aa4a5fcc783", "gT5-pw8Lm#qz"])
def test_random_values_cost_many(hard):
    assert secrets.guess_cost(hard) >= secrets.HARD


def test_context_values_and_odd_rows(spark):
    texts = ["é pwd: x9$Kq!7vTz&2 end", "login: welcome2021", None, "", "token=abc12", "TOKEN : 'abc123", "secret=" + "a1" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r["i"]: [tuple(s) for s in r["s"]] for r in rows.select("i", secrets.find_secrets(F.col("text")).alias("s")).collect()}
    assert got == {
        0: [("guess", 7, 19)], 1: [], 2: [], 3: [], 4: [], 5: [("assign", 0, 15)],
        6: [("assign", 0, 200_007), ("hex", 7, 200_007)],
    }


@pytest.mark.parametrize("quote", ['"', "'"])
def test_long_quoted_values_are_judged(quote):
    # A made-up key.
    key = "-----BEGIN PRIVATE KEY-----" + r"\n" + "".join(hashlib.sha256(bytes([i])).hexdigest().upper() for i in range(31))
    text = f"{quote}private_key{quote}: {quote}{key}{quote}, next"
    assert len(key) > 2000 and secrets.spans_of(text) == [(16, 3, 16 + len(key))]
    assert secrets.spans_of(f"login: {quote}{'z' * 2000}{quote}") == []


def test_ordinary_words_are_no_secrets(spark):
    # The value in the last two texts is made up.
    texts = ["Comments are disabled here.", "Disabled again; patience helps.", "Have patience.", "auth: disabled",
             "The secret is patience", "login: 14-07-1999", "auth: qvzkwyxjhb", "auth: qvzkwyxjhb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    ranks = secrets.word_ranks(docs)
    got = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in docs.select("doc_id", secrets.find_secrets(F.col("text"), ranks).alias("s")).collect()}
    assert got == {i: [("guess", 6, 16)] if i > 5 else [] for i in range(8)}


def test_known_words_are_the_most_frequent_ones(spark):
    rows = [(f"word{'abcdefghij'[i]} " * 3,) for i in range(10) for _ in range(2 * i)]
    docs = spark.createDataFrame(rows, "text string")
    ranks = secrets.word_ranks(docs, vocabulary=4)
    found = [w for w in ranks if w.startswith("word")]
    assert found == ["wordj", "wordi", "wordh", "wordg"]
