"""Fill-in-the-middle against plain slicing of characters."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from outlay.llm import infilling
from outlay.sources import read_table


def expected(doc_id, text):
    """What one document becomes, by slicing characters."""
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_index_is_exact_for_any_steps():
    rng = np.random.default_rng(3)
    for steps in (rng.integers(1, 5, 100_000), np.r_[np.ones(50_000), np.full(50_000, 4)], np.ones(9), rng.integers(1, 2000, 5000)):
        offsets = np.r_[0, np.cumsum(steps.astype(np.int64))]
        index = infilling.OffsetIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
        assert index.residuals.dtype == np.int8
    assert len(infilling.OffsetIndex(np.arange(10**6)).starts) == 1
    assert len(infilling.OffsetIndex(np.empty(0, np.int64)).starts) == 0


def test_made_up_texts(spark):
    rng = random.Random(4)
    parts = ["a", "é", "日本", "\U0001f600", " ", "\n", "<", "<P", "S>", "\0", "́"]
    texts = [None, "", "x", "<P> is a mark", "日" * 3_000_000, *("".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(400))]
    rows = [(i - 1 if i else None, t, "b") for i, t in enumerate(texts)] + [(7, "again", "b"), (7, "again", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, first string")
    found = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple((x is None, x or 0) for x in row[:2]) + (row[-1],)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted((expected(i, t) for i, t, _ in rows), key=key)
    assert sorted(r["back"] for r in found) == sorted(t or "" for _, t, _ in rows)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_documents_table(spark, sf):
    digest = lambda text: sha256(text.encode()).hexdigest()
    want = []
    for r in read_table(spark, sf, "documents").select("doc_id", "text").collect():
        *columns, output = expected(r["doc_id"], r["text"])
        want.append((*columns, digest(output), digest(r["text"] or "")))
    assert sorted(map(tuple, infilling.infill_documents(spark, sf).collect())) == sorted(want)
