"""Factorisation machine: held-out accuracy, the pair identity and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from outlay.llm import quality
from outlay.sources import read_table


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = quality.score_documents(spark, folder).where("held_out").join(
        read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id"
    ).toPandas()
    good = rows["quality"] == 1
    assert len(rows) > 500
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95
    assert rows.loc[good, "predicted"].mean() > 0.97
    assert rows.loc[good, "score"].mean() > rows.loc[~good, "score"].mean() + 0.5


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    size = quality.SLOTS + quality.STATISTICS
    model = quality.FactorMachine(
        0.5, rng.normal(size=size), rng.normal(size=(size, 8)), np.zeros(quality.STATISTICS), np.ones(quality.STATISTICS)
    )
    at, values, starts = model.join([quality.features(t, 9, quality.Slots()) for t in ("one two two", "")])
    ends = [*starts[1:], len(at)]
    for row, (a, b) in enumerate(zip(starts, ends)):
        v = model.vectors[at[a:b]] * values[a:b, None]
        pairs = sum(v[i] @ v[j] for i in range(b - a) for j in range(i))
        want = 0.5 + model.weights[at[a:b]] @ values[a:b] + pairs
        assert np.isclose(model.margin(at, values, starts)[0][row], want)


def test_odd_rows(spark):
    texts = ["fine words here", None, "", "BAD!! BAD!!", "x " * 300_000, "\x00|"]
    docs = spark.createDataFrame([(i, t, None, 9) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint, quality int")
    labels = spark.createDataFrame([(0, 1), (3, 0), (1, None), (77, 1)], "doc_id bigint, quality int")
    model = quality.learn(docs, labels)
    got = docs.select(quality.score(F.col("text"), F.col("n_chars"), model).alias("s")).collect()
    assert len(got) == len(texts) and all(0 <= r["s"] <= 1 for r in got)
    assert quality.learn(docs, labels.limit(0)) is None
    assert docs.select(quality.score(F.col("text"), F.col("n_chars"), None).alias("s")).first()["s"] == 0.5
