"""Streams survive a restart, the CSV reader keeps odd text, and plans keep their shape."""

import os

from outlay.operators import cleaning
from outlay.plans import drilldown as drill_plans
from outlay.sources import read_published, resolve_source, scan_csv, scan_source
from outlay.streaming.category_stream import stream_spend_by_category
from outlay.streaming.clean_stream import stream_clean_projects
from rows import D, raw_frame, raw_row


def test_clean_stream_restart_neither_loses_nor_doubles(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    first = [raw_row("A", completion=D(2021, 1, 1), description="new"), raw_row("B"), raw_row(None)]
    late = [raw_row(" A ", completion=D(2019, 1, 1), description="old and late"), raw_row("C", budget=0.0),
            raw_row("D", completion=None)]
    raw_frame(spark, first).coalesce(1).write.parquet(source)
    target, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    stream_clean_projects(spark, source, target, ckpt).awaitTermination()
    raw_frame(spark, late).coalesce(1).write.mode("append").parquet(source)
    stream_clean_projects(spark, source, target, ckpt).awaitTermination()
    stream_clean_projects(spark, source, target, ckpt).awaitTermination()
    got = sorted(read_published(spark, target).collect())
    want = sorted(cleaning.clean_projects(raw_frame(spark, first + late)).collect())
    assert got == want
    assert {r["contract_id"]: r["description"] for r in got}["A"] == "new"


def test_category_stream_counts_every_row_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    rows = [raw_row("A", category=" Roads "), raw_row("A", category=" Roads "), raw_row("B", category=None),
            raw_row("C", budget=-1.0)]
    raw_frame(spark, rows[:2]).write.parquet(source)
    target, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    stream_spend_by_category(spark, source, target, ckpt).awaitTermination()
    raw_frame(spark, rows[2:]).write.mode("append").parquet(source)
    stream_spend_by_category(spark, source, target, ckpt).awaitTermination()
    got = {r["category"]: r["project_count"] for r in read_published(spark, target).collect()}
    assert got == {"Roads": 2, "Unknown": 1}


def test_csv_reader_keeps_odd_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "DATA.CSV")
    # Made-up rows: quoted empty text, padding, a tab, a quote and a line break.
    with open(path, "w", encoding="utf-8") as out:
        out.write('contractId,description,budget,startDate\n')
        out.write('"A","",1.5,"2020-01-02"\n')
        out.write('"B",,2.0,\n')
        out.write('" C ","line one\nline two ""quoted""\t",3,"2021-05-06"\n')
    assert resolve_source(scratch_dir, path) == path
    assert resolve_source(scratch_dir, spark=spark).endswith("raw_projects.parquet")
    with open(os.path.join(scratch_dir, "raw_dataset.csv"), "w", encoding="utf-8") as out:
        out.write("contractId\nA\n")
    assert resolve_source(scratch_dir, spark=spark).endswith("raw_dataset.csv")
    df = scan_source(spark, scratch_dir, path)
    assert dict(df.dtypes) == {"contractId": "string", "description": "string", "budget": "double",
                               "startDate": "date"}
    rows = {r["contractId"]: r for r in df.collect()}
    assert rows["A"]["description"] == "" and rows["B"]["description"] is None
    assert rows[" C "]["description"] == 'line one\nline two "quoted"\t'
    with open(os.path.join(scratch_dir, "LATE.csv"), "w", encoding="utf-8") as out:
        out.write("k,v\n1,2\n2,n/a\n")
    assert dict(scan_csv(spark, os.path.join(scratch_dir, "LATE.csv")).dtypes)["v"] == "string"
    with open(os.path.join(scratch_dir, "KEYS.csv"), "w", encoding="utf-8") as out:
        out.write('contractId,infraYear,budget\n"007","2021","5"\n')
    assert tuple(scan_csv(spark, os.path.join(scratch_dir, "KEYS.csv")).first()) == ("007", "2021", 5)


def test_plans_keep_their_shape(spark, sf):
    clean_plan = drill_plans.published_rows(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in clean_plan and "BatchEvalPython" not in clean_plan
    assert clean_plan.count("Exchange") == 1
    assert "WindowGroupLimit" in clean_plan
    scan = spark.read.parquet(f"{sf}/raw_projects.parquet")
    light = cleaning.normalize_projects(scan).select("category", "budget")
    light_plan = light._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(budget), GreaterThan(budget,0.0)]" in light_plan
    assert "Exchange" not in light_plan
