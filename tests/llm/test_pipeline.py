"""The whole pipeline over odd documents."""

import importlib
import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stages_keep_columns_and_documents(spark, data_root, folder):
    corpus_pipeline = importlib.import_module("corpus_pipeline")
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, path), name)
        after = docs.count()
        assert 0.4 * before < after <= before, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert docs.where("size(ids) = 0").count() == 0


def test_documents_without_any_language_stay(spark):
    corpus_pipeline = importlib.import_module("corpus_pipeline")
    texts = ["Some words", "Слова", "12 34", "", None, "été"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 5}


def test_wanted_languages_stay(spark):
    corpus_pipeline = importlib.import_module("corpus_pipeline")
    rows = [(i, "the thing with three others", "en") for i in range(9)] + [(i, "über schöne straßen", "de") for i in range(9, 18)]
    docs = spark.createDataFrame([*rows, (20, "12 34", None)], "doc_id bigint, text string, found string").withColumn("lang", F.col("found"))
    kept = lambda **options: {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "", **options).collect()}
    assert kept() == set(range(18))
    assert kept(languages=("de",)) == set(range(9, 18))
    assert kept(least=1.1) == set()
