"""SimHash fingerprints against a bit-by-bit version, and groups against all pairs."""

import random

import numpy as np
import xxhash
from test_components import union_find

from outlay.llm import simhash
from outlay.sources import read_table


def plain_fingerprint(text, shingle=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=4):
    pairs = [(a, b) for i, a in prints.items() for j, b in prints.items() if i < j and (a ^ b).bit_count() <= distance]
    top = union_find(pairs)
    first = {}
    for i in sorted(prints):
        first.setdefault(top.get(prints[i], prints[i]), i)
    return {i: first[top.get(p, p)] for i, p in prints.items()}


def test_documents_match_all_pairs(spark, sf):
    docs = read_table(spark, sf, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    rows = simhash.near_duplicate_documents(spark, sf).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints)


def test_all_close_fingerprints_are_connected(spark):
    rng = random.Random(7)
    prints = []
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([2, 3, 60])):
            prints.append(at)
            for _ in range(rng.choice([1, 3, 4, 5])):
                at ^= 1 << rng.randrange(64)
    signed = [(p - (p >> 63 << 64),) for p in set(prints)]
    links = simhash.close_links(spark.createDataFrame(signed, "fp bigint"), 4).collect()
    got = union_find([(r["src"], r["dst"]) for r in links])
    want = union_find([(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4])
    assert got == want
    assert all(((r["src"] ^ r["dst"]) % 2**64).bit_count() <= 4 for r in links)


def test_dense_group_needs_few_links():
    prints = np.array([1 << i for i in range(62)] + [0], np.uint64)
    assert len(simhash.spanning_links(prints, 2)[0]) == 62


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(120_000))
    rows = [(3, None, 1), (2, " \t\n", 1), (5, "One", 1), (4, "one", 1), (9, long, 1), (None, "one", 1), (9, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp int")
    got = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == [(2, 2), (3, 2), (4, 4), (5, 4), (9, 9), (9, 9), (None, 4)]
    assert {r["doc_id"] for r in simhash.keep_first(docs).collect()} == {2, 4, 9}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.fingerprint_of(long.encode(), 4) == plain_fingerprint(long) - (plain_fingerprint(long) >> 63 << 64)


def test_one_row_of_each_group_stays(spark):
    # Made up: near copies, a repeated id with another text, and names that the operator uses itself.
    same = " ".join(f"word{i}" for i in range(400))
    names = ["doc_id", "text", "_kept_id", "component", "fp", "rows", "key", "first"]
    rows = [(3, same), (5, same + " end"), (5, same + " stop"), (5, "something else entirely"), (None, same), (None, "only here"), (7, "twice"), (7, "twice")]
    docs = spark.createDataFrame([(*r, *range(6)) for r in rows], names)
    kept = simhash.keep_first(docs)
    assert kept.columns == names
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(3, same), (5, "something else entirely"), (None, "only here"), (7, "twice")], key=str
    )
