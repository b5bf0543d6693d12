"""Nearest neighbours against brute force: recall, exact scores, ties and odd vectors."""

import os

import numpy as np

from outlay.llm import neighbours
from outlay.sources import read_table


def brute_force(rows, query, k=10):
    return sorted((float(np.sqrt(((query[1] - v) ** 2).sum())), i) for i, v in rows if i != query[0])[:k]


def test_recall_on_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = [(r["vec_id"], np.array(r["embedding"], float)) for r in read_table(spark, folder, "embeddings").collect()]
    found = {}
    for r in neighbours.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    queries = [r for r in rows if r[0] % 100 == 0]
    assert set(found) == {q[0] for q in queries} and all(len(f) == 10 for f in found.values())
    hits = 0
    vectors = dict(rows)
    for q in queries:
        hits += len({i for _, i in brute_force(rows, q)} & {i for _, i in found[q[0]]})
        assert found[q[0]] == sorted(found[q[0]])
        for score, i in found[q[0]]:
            assert np.isclose(score, np.sqrt(((q[1] - vectors[i]) ** 2).sum()), rtol=1e-13)
    assert hits / (10 * len(queries)) >= 0.9


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(30)] + [
        (100, [0.0, 1.0, 0.0]), (101, None), (102, [0.0, 0.0, 0.0]), (103, [float("nan"), 1.0, 0.0]),
        (104, [None, 1.0, 0.0]), (105, [float("inf"), 1.0, 0.0]),
    ]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id bigint, embedding array<float>, list int")
    got = neighbours.nearest(df, df.where("vec_id in (5, 100, 101, 102, 103, 104, 105)")).collect()
    by = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in {r["query_id"] for r in got}}
    assert by == {5: [0, 1, 2, 3, 4, 6, 7, 8, 9, 10], 100: list(range(10))}
    few = df.where("vec_id in (1, 2, 100)")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
