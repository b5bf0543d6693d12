"""Language identification: held-out accuracy, backoff and odd rows."""

from pyspark.sql import functions as F

from outlay.llm import language_id
from outlay.sources import read_table


def test_held_out_accuracy(spark, sf):
    found = language_id.identify_document_languages(spark, sf)
    right = found.join(read_table(spark, sf, "documents").select("doc_id", "lang"), "doc_id").where("held_out")
    rate = right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert rate[0] > 0.97 and rate[1] > 200


def test_unseen_words_back_off_and_odd_rows(spark):
    rows = [(i, "the thing with three others", "en", 1) for i in range(5)]
    rows += [(i, "über schöne straßen", "de", 1) for i in range(5, 9)] + [(9, None, "en", 1), (10, "x", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int")
    model = language_id.learn(docs)
    assert model.languages == ["de", "en"]
    texts = ["thither", "SCHÖNER", None, "", "12 ½ _!", "日本", "the " * 200_000]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", language_id.predict(F.col("text"), model).alias("p")
    )
    got = {r["i"]: r["p"] for r in got.collect()}
    assert [got[i]["lang"] for i in range(7)] == ["en", "de", "und", "und", "und", "de", "en"]
    assert got[5]["score"] == 0.5 and got[2]["score"] == 0 and all(0 <= p["score"] <= 1 for p in got.values())


def test_without_labels_everything_is_undetermined(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    model = language_id.learn(none)
    one = spark.createDataFrame([("words",)], "text string").select(language_id.predict(F.col("text"), model).alias("p"))
    assert one.first()["p"]["lang"] == "und"


def test_a_frequent_language_leaves_room_for_a_rare_one(spark):
    many = [(i, " ".join(f"{a}{b}ton" for a in "bcdfg" for b in "aeiou"), "xx") for i in range(50)]
    docs = spark.createDataFrame([*many, (99, "mbira nyoka", "yy")], "doc_id bigint, text string, lang string")
    model = language_id.learn(docs, vocabulary=5)
    assert len(model.words) == 7
    got = docs.where("doc_id = 99").select(language_id.predict(F.col("text"), model).alias("p")).first()["p"]
    assert got["lang"] == "yy" and got["score"] > 0.9
