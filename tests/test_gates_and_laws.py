"""Quality gates fail on bad input, and the jobs agree with each other."""

import os

import pytest
from pyspark.sql import functions as F

from outlay.operators import cleaning, drilldown, graph, profiling, quality, rejections, summaries, upsert
from outlay.operators.drilldown import DrillFilter
from outlay.sources import current_commit, current_version, read_published
from rows import D, raw_frame, raw_row


def test_profile_cases(spark):
    rows = [
        raw_row("A", location={"region": "R1", "province": "P"}),
        raw_row("A", location={"region": "R2", "province": "P"}),
        raw_row(None), raw_row(None), raw_row(None, description="  "),
    ]
    raw = raw_frame(spark, rows)
    dup = profiling.profile_duplicate_rows(raw).first()
    assert (dup["total_rows"], dup["distinct_rows"], dup["duplicate_rows"]) == (5, 3, 2)
    assert profiling.profile_duplicate_keys(raw, "contractId").first()["duplicate_key_rows"] == 3
    assert profiling.profile_duplicate_keys(raw.drop("contractId"), "contractId") is None
    miss = {r["column_name"]: r for r in profiling.profile_missingness(raw).collect()}
    assert miss["contractId"]["nulls"] == 3 and miss["contractId"]["null_pct"] == 60.0
    assert miss["description"]["blanks"] == 1


def test_every_gate_fails_on_its_bad_input(spark):
    good = cleaning.clean_projects(raw_frame(spark, [raw_row("A"), raw_row("B")]))
    with_null = good.withColumn("region", F.when(F.col("contract_id") == "A", None).otherwise(F.col("region")))
    assert [r["passed"] for r in quality.check_not_null(with_null).collect()].count(False) == 1
    zero = good.withColumn("budget", F.lit(0).cast("decimal(18,2)"))
    assert quality.check_positive(zero).first()["passed"] is False
    empty = good.where("false")
    assert quality.check_positive(empty).first()["passed"] is False
    repeated = good.unionByName(good)
    assert quality.check_unique(repeated).first()["observed"] == 2
    assert quality.check_row_bounds(raw_frame(spark, [raw_row("A")]), empty).first()["passed"] is False


def test_publish_writes_nothing_when_a_gate_fails(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    good = cleaning.clean_projects(raw_frame(spark, [raw_row("A"), raw_row("B")]))
    quality.publish_gated(good, 2, target)
    first = current_version(spark, target)
    with pytest.raises(quality.GateFailure):
        quality.publish_gated(good.unionByName(good), 4, target)
    assert current_version(spark, target) == first
    assert read_published(spark, target).count() == 2


def test_export_check_notices_a_lost_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "written")
    cleaning.clean_projects(raw_frame(spark, [raw_row("A")])).write.parquet(path)
    checks = {r["check"]: r for r in quality.check_export(spark, path, expected_rows=2).collect()}
    assert checks["row_count"]["passed"] is False


def test_summaries_add_up(spark, sf):
    light = cleaning.normalize_projects(spark.read.parquet(f"{sf}/raw_projects.parquet"))
    total = summaries.summary_totals(light).first()["total"]
    for f in (summaries.summary_by_category, summaries.summary_by_region, summaries.summary_by_status):
        assert f(light).agg(F.sum("project_count")).first()[0] == total


def test_panels_equal_the_single_panel_jobs(spark, sf):
    clean = cleaning.clean_projects(spark.read.parquet(f"{sf}/raw_projects.parquet")).cache()
    for f in (DrillFilter(region="Metro Capital Region"),
              DrillFilter(scope="local", budget_lo_m=5, budget_hi_m=30, progress_lo=25, progress_hi=75,
                          date_from=D(2018, 1, 1))):
        panels = {(r["panel"], r["label"]): r for r in drilldown.drill_panels(clean, f).collect()}
        kpi = drilldown.drill_kpis(clean, f).first()
        assert panels[("kpi", None)]["n"] == kpi["projects"]
        assert panels[("kpi", None)]["total_budget"] == pytest.approx(kpi["budget"])
        for r in drilldown.drill_top_contractors(clean, f).collect():
            assert panels[("contractor", r["contractor"])]["total_budget"] == pytest.approx(r["total_budget"])
        for r in drilldown.drill_by_status(clean, f).collect():
            assert panels[("status", r["status"])]["n"] == r["n"]
    nothing = drilldown.drill_panels(clean, DrillFilter(region="Nowhere Region")).collect()
    assert [(r["panel"], r["n"], r["total_budget"], r["avg_progress"]) for r in nothing] == [("kpi", 0, 0.0, 0.0)]
    clean.unpersist()


def test_filter_edges(spark):
    rows = [raw_row("A", budget=5_000_000.0, progress=25.0), raw_row("B", budget=30_000_000.0, progress=120.0),
            raw_row("C", budget=1e7, startDate=None),
            raw_row("D", budget=1e7, location={"region": "O'Hara", "province": "P"})]
    clean = cleaning.clean_projects(raw_frame(spark, rows))
    local = DrillFilter(scope="local", budget_lo_m=5, budget_hi_m=30, progress_lo=25, progress_hi=100)
    assert {r["contract_id"] for r in drilldown.apply_filter(clean, local).collect()} == {"A", "C", "D"}
    assert drilldown.apply_filter(clean, DrillFilter()).count() == 4
    dated = DrillFilter(scope="local", date_from=D(2000, 1, 1), progress_hi=1000)
    assert "C" not in {r["contract_id"] for r in drilldown.apply_filter(clean, dated).collect()}
    assert drilldown.filter_global(clean, "O'Hara").count() == 1
    reversed_range = DrillFilter(scope="local", budget_lo_m=30, budget_hi_m=5)
    assert drilldown.apply_filter(clean, reversed_range).count() == 0


def test_top_ten_ties_keep_first_labels(spark):
    rows = [raw_row(f"K{i}", contractor=f"FIRM {chr(75 - i)}") for i in range(11)]
    clean = cleaning.clean_projects(raw_frame(spark, rows))
    top = [r["contractor"] for r in drilldown.drill_top_contractors(clean, DrillFilter()).collect()]
    assert top == sorted(f"FIRM {chr(75 - i)}" for i in range(11))[:10]


def test_quarantine_matches_drop_reasons(spark, sf):
    raw = spark.read.parquet(f"{sf}/raw_projects.parquet")
    reasons = {r["reason"]: r["rows"] for r in rejections.drop_reasons(raw).collect()}
    tagged = {r["reason"]: r["count"] for r in rejections.tag_rejections(raw).groupBy("reason").count().collect()}
    assert tagged == {k: v for k, v in reasons.items() if k != "kept"}
    assert reasons["kept"] == cleaning.clean_projects(raw).count()
    assert sum(reasons.values()) == raw.count()


def test_upsert_equals_full_clean_in_any_order(spark, sf, scratch_dir):
    raw = spark.read.parquet(f"{sf}/raw_projects.parquet")
    length = F.length(F.coalesce("description", F.lit("")))
    batches = [raw.where(length % 3 == k) for k in range(3)]
    full = sorted(cleaning.clean_projects(raw).collect())
    for order in ([0, 1, 2], [2, 0, 1]):
        target = os.path.join(scratch_dir, "t" + "".join(map(str, order)))
        for k in order:
            upsert.upsert_batch(spark, batches[k], target)
        upsert.upsert_batch(spark, batches[order[-1]], target)
        assert sorted(read_published(spark, target).collect()) == full


def brute_force_groups(labels):
    """Union-find over firm names, for checking the distributed components."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for names in labels:
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
        find(names[0])
    return {n: find(n) for n in parent}


def test_jv_groups_match_brute_force(spark):
    labels = ["A / B (JV)", "B / C (JV)", "D", "E / A (JV)", "F / G (JV)", "UNKNOWN CONTRACTOR", "G", "H / H (JV)"]
    rows = [raw_row(f"K{i}", contractor=c) for i, c in enumerate(labels)]
    clean = cleaning.clean_projects(raw_frame(spark, rows))
    got = {r["firm"]: r for r in graph.contractor_groups(clean).collect()}
    split = [[p.strip() for p in c[: -len(" (JV)")].split(" / ")] if c.endswith(" (JV)") else [c] for c in labels]
    want = brute_force_groups(split)
    assert {f: r["group_name"] for f, r in got.items()} == want
    assert got["A"]["group_size"] == 4 and got["G"]["projects"] == 2 and got["H"]["projects"] == 1


def test_upsert_rewrites_only_touched_buckets(spark, scratch_dir):
    target = os.path.join(scratch_dir, "bucketed")
    first = raw_frame(spark, [raw_row(f"K{i}") for i in range(40)])
    upsert.upsert_batch(spark, first, target, buckets=8)
    before = {p["bucket"]: p["path"] for p in current_commit(spark, target)["parts"]}
    late = raw_frame(spark, [raw_row("K3", completion=D(2024, 1, 1), description="newer")])
    result = upsert.upsert_batch(spark, late, target, buckets=99)
    after = {p["bucket"]: p["path"] for p in current_commit(spark, target)["parts"]}
    assert result["rewritten_buckets"] == 1 and current_commit(spark, target)["buckets"] == 8
    assert sum(before[b] != after[b] for b in before) == 1
    table = {r["contract_id"]: r["description"] for r in read_published(spark, target).collect()}
    assert len(table) == 40 and table["K3"] == "newer"
    nothing = raw_frame(spark, [raw_row(None), raw_row("K9", budget=0.0)])
    assert upsert.upsert_batch(spark, nothing, target)["rewritten_buckets"] == 0
    assert {p["bucket"]: p["path"] for p in current_commit(spark, target)["parts"]} == after


def test_upsert_adds_buckets_as_the_table_grows(spark, scratch_dir):
    target = os.path.join(scratch_dir, "growing")
    batches = [[raw_row(f"K{i}", 1.0 + i) for i in range(a, b)] for a, b in [(0, 8), (6, 30), (30, 31)]]
    counts = []
    for batch in batches:
        upsert.upsert_batch(spark, raw_frame(spark, batch), target, buckets=2, bucket_rows=5)
        counts.append(current_commit(spark, target)["buckets"])
    assert counts == [2, 8, 8]
    rebuilt = cleaning.clean_projects(raw_frame(spark, sum(batches, [])))
    assert sorted(read_published(spark, target).select(*rebuilt.columns).collect()) == sorted(rebuilt.collect())


def test_quarantine_keeps_one_of_identical_copies_without_file_metadata(spark):
    raw = raw_frame(spark, [raw_row("A"), raw_row("A"), raw_row(None), raw_row("B", budget=0.0)])
    tagged = sorted([(r["contractId"], r["reason"]) for r in rejections.tag_rejections(raw).collect()], key=str)
    assert tagged == [("A", "superseded"), ("B", "bad_budget"), (None, "no_key")]


def test_local_requests_get_the_same_answers_with_or_without_broadcast(spark, sf):
    from outlay.sources import read_table

    clean = cleaning.clean_projects(spark.read.parquet(f"{sf}/raw_projects.parquet")).cache()
    reqs = drilldown._request_frame(drilldown.distinct_requests(read_table(spark, sf, "filter_requests")))
    local = reqs.where("is_local")
    broadcast = sorted(drilldown.answer_local_requests(local, clean).collect(), key=str)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        shuffled = sorted(drilldown.answer_local_requests(local, clean).collect(), key=str)
    finally:
        spark.conf.set(setting, before)
    assert broadcast == shuffled and len(broadcast) > 0
    clean.unpersist()


def test_local_requests_never_write_pairs_of_requests_and_contracts(spark, scratch_dir):
    # Made-up contracts of different firms, and filters that each match almost all of them.
    raw = raw_frame(spark, [raw_row(f"K{i}", 1e6 + i % 50, contractor=f"F{i}", progress=50.0) for i in range(400)])
    raw.write.parquet(f"{scratch_dir}/raw")
    clean = cleaning.clean_projects(spark.read.parquet(f"{scratch_dir}/raw"))
    requests = spark.range(300).selectExpr(
        "id AS request_id", "'local' AS scope", "CAST(NULL AS STRING) AS region", "CAST(NULL AS STRING) AS category",
        "id / 1e6 AS budget_min_m", "9.0D AS budget_max_m", "0.0D AS progress_min", "100.0D AS progress_max", "CAST(NULL AS DATE) AS date_from",
    )
    reqs = drilldown._request_frame(requests)
    whole = drilldown.answer_local_requests(reqs, clean)
    divided = drilldown.answer_local_requests(reqs, clean, searched=30)
    rows = sorted(whole.collect(), key=str)
    assert rows == sorted(divided.collect(), key=str)
    firms = sorted((r["position"], r["label"]) for r in rows if r["request_id"] == 0 and r["panel"] == "contractor")
    assert firms == list(enumerate(sorted(f"F{i}" for i in range(49, 400, 50)) + ["F148", "F198"], 1))
    assert "FlatMapCoGroupsInArrow" in whole._jdf.queryExecution().toString()


def test_local_requests_shuffle_every_contract_once(spark):
    # Made-up contracts of two regions and two categories, each asked for alone and together.
    raw = [raw_row(f"K{i}", 1e6 + i, category=f"C{i % 2}", location={"region": f"R{i // 2 % 2}", "province": None}) for i in range(40)]
    clean = cleaning.clean_projects(raw_frame(spark, raw))
    requests = spark.createDataFrame(
        [(3 * i + j, "local", r, c, 0.0, 9.0, 0.0, 100.0, None) for i, r in enumerate((None, "R0", "R1")) for j, c in enumerate((None, "C0", "C1"))],
        "request_id long, scope string, region string, category string, budget_min_m double, budget_max_m double, "
        "progress_min double, progress_max double, date_from date",
    )
    answers = drilldown.answer_local_requests(drilldown._request_frame(requests), clean)
    assert "inline(" not in answers._jdf.queryExecution().optimizedPlan().toString()
    assert {r["request_id"]: r["n"] for r in answers.where("panel = 'kpi'").collect()} == dict(enumerate([40, 20, 20, 20, 10, 10, 20, 10, 10]))


def test_requests_at_their_bounds_and_odd_ones(spark):
    clean = cleaning.clean_projects(raw_frame(spark, [
        raw_row("A", 5e6, progress=25.0, startDate=D(2020, 1, 1)),
        raw_row("B", 6e6, progress=75.0, startDate=D(2020, 1, 2)),
        raw_row("C", 6000000.01, progress=50.0, startDate=None),
        raw_row("D", 1.0, progress=0.0, location={"region": "Region II", "province": None}),
    ]))
    region, day = "Region I", D(2020, 1, 1)
    asked = {
        1: ("local", region, None, 5.0, 6.0, 25.0, 75.0, None), 2: ("local", region, "ROADS", 5.0, 7.0, 26.0, 75.0, None),
        3: ("local", None, None, 0.0, 100.0, 0.0, 100.0, day), 4: ("local", None, None, 6.0, 5.0, 0.0, 100.0, None),
        5: ("local", "region i", None, 0.0, 100.0, 0.0, 100.0, None), 6: ("Local", region, None, 6.0, 5.0, 0.0, 0.0, day),
        7: ("local", None, None, 0.0, 100.0, 0.0, 100.0, None), 8: (None, None, "ROADS", 0.0, 0.0, 0.0, 0.0, None),
        9: ("local", None, None, 0.0, 100.0, 75.0, 25.0, None),
    }
    requests = spark.createDataFrame(
        [(k, *v) for k, v in asked.items()],
        "request_id long, scope string, region string, category string, budget_min_m double, budget_max_m double, "
        "progress_min double, progress_max double, date_from date",
    )
    kpis = {r["request_id"]: (r["n"], r["total_budget"]) for r in drilldown.answer_requests(requests, clean).collect()
            if r["panel"] == "kpi"}
    assert kpis == {1: (2, 11e6), 2: (2, 12000000.01), 3: (2, 11e6), 4: (0, 0.0), 5: (0, 0.0), 6: (3, 17000000.01),
                    7: (4, 17000001.01), 8: (4, 17000001.01), 9: (0, 0.0)}
    # Global requests need no rows once the cube is there.
    everywhere = requests.where("coalesce(scope, '') <> 'local'")
    from_cube = drilldown.answer_requests(everywhere, clean.where("false"), cube=drilldown.drill_cube(clean))
    assert sorted(from_cube.collect(), key=str) == sorted(drilldown.answer_requests(everywhere, clean).collect(), key=str)


def test_top_ten_category_ties_keep_first_labels(spark):
    labels = [f"CAT {chr(65 + i)}" for i in range(11)]
    rows = [raw_row(f"K{i}", category=label) for i, label in enumerate(reversed(labels))]
    clean = cleaning.clean_projects(raw_frame(spark, rows))
    top = [r["category"] for r in drilldown.drill_top_categories(clean, DrillFilter()).collect()]
    assert top == labels[:10]
    panel = sorted((r["position"], r["label"]) for r in drilldown.drill_panels(clean, DrillFilter()).collect()
                   if r["panel"] == "category")
    assert [label for _, label in panel] == labels[:10]


def test_dashboard_options_on_an_empty_table(spark):
    from outlay.operators import panels

    empty = cleaning.clean_projects(raw_frame(spark, [raw_row("A", budget=0.0)]))
    rows = panels.dashboard_options(empty).collect()
    assert [(r["kind"], r["value"]) for r in rows if r["kind"] != "column"] == [("budget_ceiling", "1000")]
    assert len([r for r in rows if r["kind"] == "column"]) == 17
