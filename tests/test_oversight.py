"""Auditing jobs against results worked out by hand."""

import math
import os

import pytest

from outlay.operators import cleaning, oversight, summaries
from outlay.plans import publishing
from outlay.plans.summaries import summary_by_program
from rows import D, raw_frame, raw_row


def strict(spark, *rows):
    return cleaning.clean_projects(raw_frame(spark, list(rows)))


def test_paid_share_is_that_of_the_group(spark):
    rows = oversight.paid_vs_budget(strict(
        spark,
        raw_row("A", 100.0, amountPaid=50.0), raw_row("B", 300.0, amountPaid=None),
        raw_row("C", 10.0, category="bridges", amountPaid=20.0),
    )).collect()
    assert sorted((r["category"], r["projects"], r["total_paid"], r["paid_share"]) for r in rows) == [
        ("BRIDGES", 1, 20, 2.0), ("ROADS", 2, 50, 0.125),
    ]


def test_scorecard_counts_late_and_simultaneous_contracts(spark):
    table = strict(
        spark,
        raw_row("A", 1.0, D(2020, 1, 10), startDate=D(2020, 1, 1)),
        raw_row("B", 2.0, D(2020, 2, 1), startDate=D(2020, 1, 10), status="On-Going"),
        raw_row("C", 4.0, D(2020, 1, 1), startDate=D(2020, 3, 1), status="Terminated"),
        raw_row("D", 8.0, None, contractor="ELSEWHERE", status="On-Going"),
    )
    got = {r["contractor"]: tuple(r)[1:] for r in oversight.contractor_scorecard(table, D(2026, 1, 1)).collect()}
    assert got == {
        "ACME BUILDERS": (3, 7.0, 1, 1, 2.0, 2, D(2020, 1, 10)),
        "ELSEWHERE": (1, 8.0, 0, 0, 0.0, 0, None),
    }


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 1.0, 1.0], [1.0, 1.001, 1.002, 9.0, -4.0], [2.0] * 6])
def test_exact_median(spark, values):
    from statistics import median

    df = spark.createDataFrame([("k", v) for v in values] + [("other", 7.0)], "k string, v double")
    got = {r["k"]: (r["median"], r["rows"]) for r in oversight.exact_median(df, "k", "v").collect()}
    assert got == {"k": (median(values), len(values)), "other": (7.0, 1)}


def test_outliers_need_a_spread(spark):
    usual = [raw_row(f"U{i}", 100.0 + i) for i in range(9)]
    flat = [raw_row(f"F{i}", 50.0, category="flat") for i in range(4)] + [raw_row("F9", 9e6, category="flat")]
    rows = oversight.budget_outliers(strict(spark, *usual, *flat, raw_row("DEAR", 1e6), raw_row("CHEAP", 1.0))).collect()
    assert {r["contract_id"]: r["score"] > 0 for r in rows} == {"DEAR": True, "CHEAP": False}
    assert {r["peers"] for r in rows} == {11}
    assert math.isclose(rows[0]["typical_budget"], 104.0)


def test_releases_differ_by_added_removed_and_changed_contracts(spark):
    old = strict(spark, raw_row("SAME"), raw_row("GONE", 5.0), raw_row("PAID", 7.0, description=None))
    new = strict(spark, raw_row("SAME"), raw_row("NEW", 6.0), raw_row("PAID", 8.0, description=None, status="Closed"))
    got = {r["contract_id"]: (r["change"], r["changed_columns"]) for r in oversight.compare_releases(old, new).collect()}
    assert got == {"GONE": ("removed", None), "NEW": ("added", None), "PAID": ("changed", "status,budget")}
    assert oversight.compare_releases(old, old).count() == 0


def test_map_features_cover_regions_and_the_longest_province(spark):
    table = strict(
        spark,
        *[raw_row(k, 10.0, location={"region": "R", "province": p})
          for k, p in [("A", "Alpha"), ("B", "Alpha 1st"), ("C", "Alpha East 2nd"), ("D", "Alphabet"), ("E", None)]],
    )
    shapes = spark.createDataFrame(
        [("R", None, 1), ("R", "Alpha", 2), ("R", "Alpha East", 3), ("Q", None, 4), ("R", "alpha", 5)],
        "region string, prov string, psgc long",
    )
    got = {r["psgc"]: (r["projects"], r["total_budget"], r["avg_progress"]) for r in
           oversight.map_spending(shapes, table).collect()}
    nothing = (0, 0.0, 0.0)
    assert got == {1: (5, 50.0, 100.0), 2: (2, 20.0, 100.0), 3: (1, 10.0, 100.0), 4: nothing, 5: nothing}


def test_search_ignores_case_order_and_repetition(spark):
    table = strict(
        spark,
        raw_row("A", description="Flood control, FLOOD wall"), raw_row("B", description="river wall"),
        raw_row("C", description="school"), raw_row("D", description="?!"), raw_row("E", 900.0, description="river wall"),
    )

    def search(query, k=10):
        return oversight.best_matches(oversight.word_counts(table, oversight.query_words(query)), k).collect()

    assert [(r["rank"], r["contract_id"]) for r in search("River flood")] == [(1, "A"), (2, "E"), (3, "B")]
    assert search("flood RIVER river!") == search("River flood")
    # Four texts have words, 2.25 on average; one of them has "school".
    weight = math.log(1 + 3.5 / 1.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 2.25))
    assert search("school")[0]["score"] == round(weight, 6)
    assert search("...") == search("nowhere") == []


def test_split_contracts_match_the_brute_force(spark):
    places = [(10.0, 120.0), (10.005, 120.0), (10.0089, 120.0), (10.0, 120.0095), (0.0, 0.0), (None, 120.0),
              (50.0, 179.9999), (50.0, -179.9999), (10.0, 120.0)]
    starts = [D(2019, 1, 1), D(2019, 12, 31), D(2020, 1, 1), D(2020, 1, 2)]
    sites = [(f"{i}-{j}", p, s) for i, p in enumerate(places) for j, s in enumerate(starts)]
    table = strict(spark, *[raw_row(k, startDate=s, latitude=p[0], longitude=p[1]) for k, p, s in sites],
                   raw_row("X", contractor="OTHER"), raw_row("Y", contractor=None), raw_row("Z", contractor=None))

    def metres(p, q):
        a, b, c, d = map(math.radians, (*p, *q))
        h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    there = [s for s in sites if s[1][0]]
    expected = {
        (a[0], b[0], round(metres(a[1], b[1])), abs((a[2] - b[2]).days))
        for a in there for b in there
        if a[0] < b[0] and metres(a[1], b[1]) <= 1000 and abs((a[2] - b[2]).days) <= 365
    }
    rows = oversight.split_contract_pairs(table).collect()
    assert len(rows) == len(expected)
    assert {(r["contract_a"], r["contract_b"], r["distance_m"], r["days_apart"]) for r in rows} == expected


def test_programs_are_ranked_and_written(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "data")
    rows = [raw_row("A", 5.0), raw_row("B", 5.0, programName="roads program"), raw_row("C", 7.25, programName=" "),
            raw_row("A", 900.0, D(2000, 1, 1))]
    raw_frame(spark, rows).write.parquet(f"{folder}/raw_projects.parquet")
    got = [(r["program_name"], r["project_count"], r["total_budget"]) for r in
           summary_by_program(spark, folder, scratch_dir).collect()]
    assert got == [("Unknown", 1, 7.25), ("Roads Program", 1, 5.0), ("roads program", 1, 5.0)]
    assert summaries.summary_by_program(strict(spark)).count() == 0


def test_published_panels_do_not_follow_the_raw_table(spark, scratch_dir):
    folder, target = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "published")
    raw = f"{folder}/raw_projects.parquet"
    row = raw_row("A", 6e6, progress=50.0, startDate=D(2021, 1, 1))
    raw_frame(spark, [row]).write.parquet(raw)
    first = publishing.drill_panels_published(spark, folder, target).collect()
    assert {r["panel"]: r["n"] for r in first} == dict.fromkeys(["kpi", "category", "year", "status", "contractor"], 1)
    raw_frame(spark, [raw_row("B", 7e6, progress=50.0, startDate=D(2021, 1, 1))]).write.mode("append").parquet(raw)
    assert publishing.drill_panels_published(spark, folder, target).collect() == first
