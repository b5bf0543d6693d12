"""Exact deduplication on small batches and against SQL over the whole table."""

import os

import pytest
from compare import assert_same_rows, duck_connection

from outlay.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, digest string"


def decide(spark, rows, index):
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.deduplicate(df, index).collect()}


def test_batches_share_an_index(spark):
    index = exact_dedup.fresh_index()
    first = [(1, "Same"), (2, "sAME"), (3, "same "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 300_000)]
    assert decide(spark, first, index) == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True),
        6: (6, 1, True), 7: (7, 1, True), 8: (8, 1, True),
    }
    assert decide(spark, [(10, "SAME"), (11, "new"), (12, "New")], index) == {
        10: (2, 1, False), 11: (12, 2, False), 12: (12, 2, True),
    }
    assert decide(spark, [], index) == {}
    assert spark.table(index).count() == 7


def test_unseen_texts_are_found_without_shuffling_the_index(spark):
    index = exact_dedup.fresh_index()
    exact_dedup.create_index(spark, index, 8)
    rows = spark.createDataFrame([(b"a", 1)], "digest binary, keep_id bigint")
    plan = rows.groupBy("digest").count().repartition(8, "digest").join(
        spark.table(index).hint("merge"), "digest", "left_anti"
    )._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan[plan.index("FileScan"):]


def test_kept_rows_have_all_columns(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "A", "y"), (None, "b", "z")], SCHEMA)
    kept = exact_dedup.keep_new(df, exact_dedup.fresh_index())
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "A", "y"), (None, "b", "z")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(
        exact_dedup.deduplicate_documents(spark, path), duck_connection(path), exact_dedup.DEDUPLICATE_DOCUMENTS_SQL
    )


def test_a_row_delivered_twice_stays_once(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "b", "y"), (3, "B", "z"), (None, "n", "u"), (None, "n", "u"), (3, "c", "v"), (4, "C", "w")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = exact_dedup.keep_new(docs, exact_dedup.fresh_index())
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a", "x"), (3, "B", "z"), (4, "C", "w"), (None, "n", "u")], key=str)


def test_a_batch_run_again_gets_the_same_decisions(spark):
    index = exact_dedup.fresh_index()
    docs = spark.createDataFrame([(1, "a", "x"), (2, "A", "y"), (3, "b", "z")], SCHEMA)
    runs = [sorted(map(tuple, exact_dedup.deduplicate(docs, index, batch="monday").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and [r[0] for r in runs[0] if r[-1]] == [2, 3]
    assert spark.table(index).count() == 2
    assert not any(r["kept"] for r in exact_dedup.deduplicate(docs, index, batch="tuesday").collect())


def test_column_names_meet_no_others(spark):
    names = ["doc_id", "text", "_rows", "_kept_id", "_digest", "digest", "rows", "id", "sum", "row", "keep_id", "size"]
    docs = spark.createDataFrame([(1, "a", *range(10)), (2, "A", *range(10))], names)
    kept = exact_dedup.keep_new(docs, exact_dedup.fresh_index())
    assert kept.columns == names and [tuple(r) for r in kept.collect()] == [(2, "A", *range(10))]
