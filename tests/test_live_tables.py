"""Panels and histories that are kept current: repeats and gaps in the updates change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from outlay.functions import trim_spaces
from outlay.operators.cleaning import clean_projects
from outlay.operators.drilldown import DrillFilter, drill_panels
from outlay.operators.history import add_release, add_releases, ended_states, states_on, table_as_of
from outlay.operators.live_panels import read_panels, update_panels
from outlay.operators.upsert import upsert_batch
from outlay.sources import commits, read_published
from rows import raw_frame, raw_row


def test_panels_follow_every_batch(spark, scratch_dir):
    table, panels = f"{scratch_dir}/table", f"{scratch_dir}/panels"
    day = lambda year: dt.date(year, 1, 1)
    batches = [
        [raw_row(str(i), budget=100.0 + i, category=f"C{i}", contractor=f"F{i}") for i in range(15)],
        # The largest category loses its contract to another one, and the eleventh moves up.
        [raw_row("14", budget=1.0, category="C0", contractor="F0", completion=day(2024), progress=12.345), raw_row("0", budget=5.0, completion=day(2001))],
        [raw_row("new", budget=7.0, category="C14", infraYear=None, startDate=None, completion=None)],
        [raw_row(None), raw_row("bad", budget=0.0)],
    ]
    for k, batch in enumerate(batches):
        upsert_batch(spark, raw_frame(spark, batch), table, buckets=4)
        if k == 1:
            # An update left out is made good by the next one.
            continue
        for _ in range(2):
            update_panels(spark, table, panels)
            upsert_batch(spark, raw_frame(spark, batch), table, buckets=4)
        whole = drill_panels(clean_projects(raw_frame(spark, sum(batches[: k + 1], []))), DrillFilter())
        assert spark_rows(read_panels(spark, panels)) == spark_rows(whole)


def test_history_gives_every_release_back(spark, scratch_dir):
    a, b, c = raw_row("A"), raw_row("B"), raw_row("B", status="Terminated", latitude=None)
    releases = {2020: [a, b], 2021: [a, c], 2022: [c], 2023: [a, c, raw_row("D")], 2024: []}
    day = lambda year: dt.date(year, 1, 1)
    for year, rows in releases.items():
        for _ in range(2):
            add_release(clean_projects(raw_frame(spark, rows)), day(year), scratch_dir)
    assert commits(spark, scratch_dir).count() == 5
    for year, rows in releases.items():
        assert spark_rows(table_as_of(spark, scratch_dir, dt.date(year, 7, 1))) == spark_rows(clean_projects(raw_frame(spark, rows)))
    spans = {(r["contract_id"], r["valid_from"].year, r["valid_to"].year) for r in read_published(spark, scratch_dir).collect()}
    assert spans == {("A", 2020, 2022), ("A", 2023, 2024), ("B", 2020, 2021), ("B", 2021, 2024), ("D", 2023, 2024)}
    with pytest.raises(ValueError):
        add_release(clean_projects(raw_frame(spark, [a])), dt.date(2019, 1, 1), scratch_dir)


def test_releases_cut_from_the_same_rows_are_compared_without_a_shuffle(spark, scratch_dir):
    rows = [raw_row(f"C{i}", budget=float(year)) for i in range(40) for year in range(2020 + i % 3, 2023)]
    kept = raw_frame(spark, rows).repartition(trim_spaces("contractId")).persist()
    cut = {dt.date(year, 1, 1): clean_projects(kept.where(F.col("budget") == year)) for year in (2020, 2021, 2022)}
    add_releases([(day, cut[day]) for day in list(cut)[:2]], scratch_dir)
    # Added again from the start, as after a stop.
    add_releases(cut.items(), scratch_dir)
    assert commits(spark, scratch_dir).count() == 3
    for day, release in cut.items():
        assert spark_rows(table_as_of(spark, scratch_dir, day)) == spark_rows(release)

    first, second, third = cut
    states = cut[first].withColumn("valid_from", F.lit(first)).persist()
    now = states_on(cut[second], second, states).persist()
    assert now.count() == 27
    assert ended_states(states, now, second).count() == 14
    # Tables as small as these would be sent to all tasks.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for compared in (states_on(cut[third], third, now), ended_states(states, now, second)):
            plan = compared._jdf.queryExecution().executedPlan().toString()
            # The only shuffle is the one that dealt out the rows.
            assert "SortMergeJoin" in plan and "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan
    finally:
        spark.conf.set(limit, before)
    for table in (now, states, kept):
        table.unpersist()
