"""The cleaning rules on hand-written rows, odd values included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from outlay.functions import canonical_label, parse_year, round_scaled, strip_suffix, trim_spaces, upper_label
from outlay.operators import cleaning
from rows import D, raw_frame, raw_row


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("value, expected", [
    ("  roads  ", "roads"), (" roads　", "roads"), ("\troads\t", "\troads\t"), ("   ", ""), (None, None),
])
def test_trim_strips_unicode_spaces_but_not_tabs(spark, value, expected):
    assert one(spark, trim_spaces, value) == expected


def test_upper_keeps_length(spark):
    assert one(spark, upper_label, "straße ñ") == "STRAẞE Ñ"


@pytest.mark.parametrize("value, expected", [
    (" roads ", "ROADS"), ("", "UNKNOWN"), (None, "UNKNOWN"), (" Roads", "ROADS"),
])
def test_canonical_label(spark, value, expected):
    assert one(spark, lambda c: canonical_label(c, "UNKNOWN"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("X DEO", "X"), ("X DEO ", "X DEO "), ("DEO", ""), ("RODEO", "RO"), ("X deo", "X deo"),
    ("X 2nd DEO", "X 2nd"), ("X\nDEO", "X"), ("X DEO\n", "X DEO\n"),
])
def test_suffix_is_literal_and_at_the_very_end(spark, value, expected):
    assert one(spark, lambda c: strip_suffix(c, "DEO"), value) == expected


@pytest.mark.parametrize("value, expected", [(1.005, 1.0), (0.125, 0.13), (120.0, 120.0), (-0.125, -0.13)])
def test_scaled_rounding(spark, value, expected):
    assert one(spark, lambda c: round_scaled(c, 2), value, "double") == expected


@pytest.mark.parametrize("value, expected", [
    (" 2021 ", 2021), ("2021.0", 2021), ("2020.5", 2021), ("n/a", None), ("", None), ("CY 2021", None),
    (None, None), ("99999999999", None), ("-3", -3),
    ("\t\u00a0 2021\u00a0\r\n", 2021), ("2020.4999999", 2020), ("-2020.5", -2021), (".5", 1), ("2021.", 2021), ("20 21", None),
])
def test_year_parse(spark, value, expected):
    assert one(spark, parse_year, value) == expected


def test_strict_and_light_cleaning_cases(spark):
    rows = [
        raw_row("K1", contractId=None),
        raw_row("  "),
        raw_row("K2", budget=None),
        raw_row("K3", budget=0.0),
        raw_row("K4", budget=-5.0),
        raw_row("K5", budget=0.004),
        raw_row("A", completion=D(2020, 1, 1), description="old"),
        raw_row(" A ", completion=D(2021, 1, 1), description="new"),
        raw_row("B", completion=D(2020, 1, 1), description="kept"),
        raw_row("B", completion=D(2022, 1, 1), budget=0.0, description="newer but unusable"),
        raw_row("C", completion=None, description="undated"),
        raw_row("C", completion=D(2019, 1, 1), description="dated"),
        raw_row("a", description="lower"),
        raw_row("E", category=" roads ", status="", contractor="   ", location=None, amountPaid=2.5,
                progress=None, infraYear="n/a", startDate=D(2019, 5, 5)),
        raw_row("F", category=None, location={"region": "", "province": "DEO"}, amountPaid=3.5, progress=1.005,
                infraYear=None, startDate=None, completionDate=D(2022, 2, 2)),
        raw_row("G", location={"region": "Region I", "province": "X DEO "}, amountPaid=2.7, progress=0.125,
                infraYear=" 2021 "),
    ]
    raw = raw_frame(spark, rows)
    strict = {r["contract_id"]: r for r in cleaning.clean_projects(raw).collect()}
    assert set(strict) == {"K5", "A", "B", "C", "a", "E", "F", "G"}
    assert strict["K5"]["budget"] == Decimal("0.00")
    assert strict["A"]["description"] == "new"
    assert strict["B"]["description"] == "kept"
    assert strict["C"]["description"] == "dated"
    e, f, g = strict["E"], strict["F"], strict["G"]
    assert (e["category"], e["status"], e["contractor"]) == ("ROADS", "UNKNOWN", "UNKNOWN CONTRACTOR")
    assert (e["region"], e["province"], e["amount_paid"], e["progress"], e["infra_year"]) == (
        "Unknown", "Unknown", 2, 0.0, 2019)
    assert (f["region"], f["province"], f["amount_paid"], f["progress"], f["infra_year"]) == (
        "Unknown", "Unknown", 4, 1.0, 2022)
    assert (g["province"], g["amount_paid"], g["progress"], g["infra_year"]) == ("X DEO", 3, 0.13, 2021)

    light = cleaning.normalize_projects(raw).collect()
    assert len(light) == 12
    by_key = {r["contractId"]: r for r in light}
    assert by_key["E"]["category"] == "roads" and by_key["E"]["contractor"] is None
    assert by_key["E"]["region"] is None and by_key["E"]["progress"] is None
    assert by_key["F"]["region"] == "" and by_key["F"]["infra_year"] is None
    assert None in by_key and by_key["  "]["contractId"] == "  "


def test_non_finite_budget_is_an_error(spark):
    raw = raw_frame(spark, [raw_row("N", budget=float("nan"))])
    with pytest.raises(Exception):
        cleaning.clean_projects(raw).collect()


def test_clean_is_stable_under_repartitioning(spark, sf):
    raw = spark.read.parquet(f"{sf}/raw_projects.parquet")
    a = sorted(cleaning.clean_projects(raw).collect())
    b = sorted(cleaning.clean_projects(raw.repartition(13)).collect())
    assert a == b
    assert len({r["contract_id"] for r in a}) == len(a)

