"""Labels, series, tiles and summaries against plain Python on small made-up tables."""

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

from outlay.operators import clustering, labels, spending
from outlay.operators.cleaning import clean_projects
from outlay.operators.drilldown import DrillFilter, filter_local
from outlay.plans.drilldown import SAMPLE_LOCAL, published_rows
from outlay.sources.workspace import written
from rows import raw_frame, raw_row


def one_edit(a, b):
    """Whether inserting, deleting or replacing one character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_merged_labels_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    counts = {}
    while len(counts) < 400:
        counts[rng.choice("ab"), "".join(rng.choices("xyñ \t", k=rng.randrange(6)))] = 10 ** rng.randrange(5) * rng.randrange(1, 4)
    want = {}
    for kind, label in counts:
        at = label
        while True:
            better = [(-n, b) for (k, b), n in counts.items() if k == kind and n >= 10 * counts[kind, at] and one_edit(at, b)]
            if not better:
                break
            at = min(better)[1]
        want[kind, label] = at
    rows = spark.createDataFrame([(*k, n, 1.0) for k, n in counts.items()], "kind string, label string, projects bigint, total_budget double")
    merged = labels.merge_label_variants(rows)
    assert {(r["kind"], r["label"]): r["merged_label"] for r in merged.collect()} == want
    assert labels.merge_label_variants(rows.limit(0)).count() == 0


def test_stretches_equal_an_exhaustive_search():
    rng = random.Random(1)
    share = Fraction("0.05")

    def cost(series, cuts):
        edges = [0, *cuts, len(series)]
        spread = lambda part: sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)
        return sum(spread(series[a:b]) for a, b in zip(edges, edges[1:])) + len(cuts) * share * spread(series)

    cases = [[0] * 9, [5] * 9, [0, 0, 0, 9, 9, 9, 0, 0, 0]] + [[rng.choice([0, 1, 7]) for _ in range(rng.randrange(2, 12))] for _ in range(60)]
    for series in cases:
        ways = [c for k in range(6) for c in combinations(range(2, len(series) - 1), k) if all(b - a >= 2 for a, b in zip(c, c[1:]))]
        best = min(ways, key=lambda c: (cost(series, c), len(c), c))
        assert spending.best_stretches(series, 2, share) == [0, *best]


def test_stretches_cover_all_months(spark):
    rows = [raw_row(str(i), budget=100.0 if i < 24 else 900.0, startDate=dt.date(2020 + i // 12, i % 12 + 1, 5)) for i in range(48)]
    found = spending.spending_breaks(clean_projects(raw_frame(spark, rows)), dt.date(2020, 1, 1), dt.date(2023, 12, 31))
    assert sorted(map(tuple, found.collect())) == [
        ("Region I", dt.date(2020, 1, 1), dt.date(2021, 12, 1), 100.0), ("Region I", dt.date(2022, 1, 1), dt.date(2023, 12, 1), 900.0),
    ]


def test_tiles_add_up(spark):
    rng = random.Random(3)
    rows = [raw_row(str(i), latitude=rng.choice([-60.0, 14.5]) + rng.random() / 50, longitude=121 + rng.random() / 50) for i in range(300)]
    rows += [raw_row("x", latitude=0.0, longitude=0.0), raw_row("y", latitude=None), raw_row("z", latitude=89.0)]
    tiles = spending.map_tiles(clean_projects(raw_frame(spark, rows)), crowded=20).collect()
    assert sum(t["projects"] for t in tiles if not t["is_split"]) == 300
    assert all(t["projects"] <= 20 for t in tiles if not t["is_split"])
    for t in tiles:
        if t["is_split"]:
            parts = [p for p in tiles if p["level"] == t["level"] + 1 and (p["x"] // 2, p["y"] // 2) == (t["x"], t["y"])]
            assert sum(p["projects"] for p in parts) == t["projects"]


def test_contractor_summaries_grow_and_stay_close(spark, scratch_dir):
    rows = spark.range(60_000).selectExpr("concat('F', id % 40000) AS contractor", "concat('R', id % 3) AS region")
    for part in (0, 1, 1):
        spending.add_contractors(rows.where(f"abs(hash(contractor)) % 2 = {part}"), scratch_dir)
    works = [{i % 40000 for i in range(k, 60_000, 3)} for k in range(3)]
    for r in spending.shared_contractors(spark, scratch_dir).collect():
        a, b = works[int(r["region_a"][1])], works[int(r["region_b"][1])]
        assert abs(r["shared"] - len(a & b)) <= 0.05 * len(a | b) and abs(r["either"] - len(a | b)) <= 0.05 * len(a | b)


def test_range_filters_read_few_files(spark, data_root, scratch_dir):
    table = written(published_rows(spark, f"{data_root}/sf0.1"), "strict-table")
    clustering.publish_clustered(table, scratch_dir)
    whole = clustering.read_clustered(spark, scratch_dir, {})
    assert whole.files == whole.files_read >= 128
    assert whole.rows.exceptAll(table).isEmpty() and whole.rows.count() == table.count()
    found = clustering.filter_clustered(spark, scratch_dir, SAMPLE_LOCAL)
    assert found.files_read < found.files / 5
    for f in (SAMPLE_LOCAL, DrillFilter(scope="local", budget_lo_m=100), DrillFilter(scope="local", progress_lo=99.5, region="Region I")):
        got, want = clustering.filter_clustered(spark, scratch_dir, f).rows, filter_local(table, f)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_clustering_odd_tables(spark, scratch_dir):
    rows = clean_projects(raw_frame(spark, [raw_row(str(i), startDate=None) for i in range(2000)]))
    clustering.publish_clustered(rows, f"{scratch_dir}/a", file_rows=100)
    f = DrillFilter(scope="local", date_from=dt.date(2020, 1, 1))
    assert clustering.filter_clustered(spark, f"{scratch_dir}/a", f).rows.count() == 0
    assert clustering.filter_clustered(spark, f"{scratch_dir}/a", DrillFilter(scope="local")).rows.count() == 2000
    clustering.publish_clustered(rows.limit(0), f"{scratch_dir}/b")
    assert clustering.filter_clustered(spark, f"{scratch_dir}/b", f).rows.count() == 0
