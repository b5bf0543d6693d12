"""Mixing: targets are met, clean text stays, odd rows have defined results."""

import os

from pyspark.sql import functions as F

from outlay.llm import mixing


def test_expected_tokens_meet_targets(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = mixing.mix_documents(spark, folder)
    names = list(mixing.TARGETS)
    sums = rows.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col(f"p_{d}")).alias(d) for d in names)).first()
    for d in names:
        assert abs(sums[d] / sum(sums) - mixing.TARGETS[d]) < 1e-3
    joined = rows.join(mixing.document_domains(spark, folder), "doc_id").groupBy("domain").agg(
        F.avg("rate").alias("rate"), F.avg((F.col("copies") > 0).cast("int")).alias("kept"), F.avg("p_clean").alias("p")
    )
    by = {r["domain"]: r for r in joined.collect()}
    assert by["clean"]["kept"] > 0.95 and by["junk"]["rate"] < 0.8 and by["toxic"]["rate"] < 0.8, by
    assert "Python" not in rows._jdf.queryExecution().toString()


def test_odd_rows(spark):
    rows = [(i, "good words " + "all day " * (i % 3), None, 0.5) for i in range(20)] + [(i, "trash stuff", "x", 0.5) for i in range(20, 40)]
    rows += [(50, None, None, 1.0), (51, "", None, 1.0), (None, "good words", None, 1.0), (52, "trash " * 200_000, None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, rate double")
    labels = spark.createDataFrame([(1, "a"), (2, "a"), (25, "b"), (26, "b"), (3, None)], "doc_id bigint, domain string")
    mixed = mixing.mix(docs, labels, {"a": 0.5, "b": 0.5})
    assert mixed.columns == docs.columns and mixed.count() > 10
    assert mixing.mix(docs.limit(0), labels, {"a": 0.5, "b": 0.5}).count() == 0
    assert mixing.mixing_rates(docs, labels.limit(0), {"a": 0.5, "b": 0.5}).where("rate != 1").count() == 0


def test_unwanted_text_is_never_repeated(spark):
    # Far less junk than its target: it keeps what it has, and nothing grows.
    rows = [(i, "good words all day", 1, 1) for i in range(300)] + [(i, "trash stuff here now", 1, 1) for i in range(300, 310)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _copy int, copies int")
    labels = docs.selectExpr("doc_id", "if(doc_id < 300, 'a', 'b') AS domain")
    mixed = mixing.mix(docs, labels, {"a": 0.5, "b": 0.5}, most=1.0)
    assert mixed.columns == docs.columns and mixed.count() == 310
    assert mixing.mix(docs, labels, {"a": 0.5, "b": 0.5}).count() > 500
    thinned = mixing.mixing_rates(docs, labels, {"a": 0.99, "b": 0.01}, most=1.0).agg({"rate": "max"}).first()[0]
    assert thinned <= 1.0


def test_a_missed_target_is_reported(spark, caplog):
    # Every text belongs to both domains alike, so their weights can't be told apart.
    docs = spark.createDataFrame([(i, "same words") for i in range(10)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id < 5, 'a', 'b') AS domain")
    mixing.mixing_rates(docs, labels, {"a": 0.9, "b": 0.1}).collect()
    assert "misses a target" in caplog.text
