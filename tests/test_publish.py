"""The versioned publish step: readers only ever see whole, committed versions."""

import datetime as dt
import os
import time

import pytest

from outlay.plans import publishing
from outlay.sources import (
    append,
    commit,
    committed_tags,
    current_version,
    publish,
    read_appended,
    read_published,
    stage,
    write_rows,
    write_summary,
)
from outlay.sources.workspace import FREES_SHUFFLES, written
from rows import raw_frame, raw_row


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def test_nothing_published_yet(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    assert current_version(spark, target) is None
    with pytest.raises(FileNotFoundError):
        read_published(spark, target)


def test_staged_version_is_invisible_until_committed(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    publish(frame(spark, [1, 2]), target)
    staged = stage(frame(spark, [3, 4, 5]), target)
    assert sorted(r.v for r in read_published(spark, target).collect()) == [1, 2]
    commit(spark, target, staged)
    assert sorted(r.v for r in read_published(spark, target).collect()) == [3, 4, 5]


def test_a_smaller_republish_replaces_the_larger_table(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    write_rows(frame(spark, list(range(10))), target)
    back = write_rows(frame(spark, [7]), target)
    assert [r.v for r in back.collect()] == [7]
    assert [r.v for r in read_published(spark, target).collect()] == [7]


def test_summary_is_one_sorted_file_counted_from_the_copy(spark, scratch_dir):
    n = write_summary(frame(spark, [3, 1, 2]), scratch_dir, "by_value", order_by=["v"])
    assert n == 3
    table = read_published(spark, os.path.join(scratch_dir, "by_value"))
    assert [r.v for r in table.collect()] == [1, 2, 3]


def test_append_only_parts_are_kept_per_tag(spark, scratch_dir):
    target = os.path.join(scratch_dir, "log")
    assert read_appended(spark, target, "v int").count() == 0
    append(frame(spark, [1]), target, "batch-0")
    append(frame(spark, [2, 3]), target, "batch-1")
    append(frame(spark, [2, 3]), target, "batch-1")
    assert committed_tags(spark, target) == {"batch-0", "batch-1"}
    assert sorted(r.v for r in read_appended(spark, target, "v int").collect()) == [1, 2, 3]


def test_register_view_names_the_plan_for_sql(spark, sf):
    from outlay.plans.summaries import _light
    from outlay.sources import register_view

    light = _light(spark, sf)
    view = register_view(light, "light_projects")
    by_sql = spark.sql("SELECT count(*) AS n FROM light_projects WHERE category IS NULL").first()["n"]
    assert by_sql == light.where("category IS NULL").count()
    assert view.columns == light.columns


def test_panels_are_answered_from_the_earlier_publication(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw_projects.parquet")
    first = raw_frame(spark, [raw_row("A", budget=6e6, progress=50.0, startDate=dt.date(2021, 1, 1))])
    first.write.parquet(path)
    before = publishing.drill_panels_published(spark, scratch_dir).collect()
    first.unionByName(raw_frame(spark, [raw_row("B")])).write.mode("overwrite").parquet(path)
    assert publishing.drill_panels_published(spark, scratch_dir).collect() == before
    assert before[0]["total_budget"] == 6e6


def test_shuffle_files_are_deleted_after_a_write(spark, scratch_dir):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in files.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    setting = spark.conf.get(FREES_SHUFFLES)
    before = shuffled()
    rows = spark.range(10_000).repartition(4, "id")
    written(rows, "rows")
    stage(rows, f"{scratch_dir}/rows")
    # Spark deletes them in the background.
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(FREES_SHUFFLES) == setting
