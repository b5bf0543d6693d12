"""Expression helpers agree with plain-Python versions on random input batches."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outlay.functions import SPACE_CHARS, parse_year, round_scaled, strip_suffix, trim_spaces

PIECES = st.sampled_from(["", " ", " ", "\t", "\n", "　", "DEO", "deo", "X", "ñ", "ß", "2021", ".5", "-"])
TEXTS = st.lists(PIECES, max_size=6).map("".join)
SETTINGS = settings(max_examples=5, deadline=None)


def spark_column(spark, values, dtype, expr):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = frame.select("i", expr(F.col("v")).alias("out")).collect()
    return [r["out"] for r in sorted(rows)]


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXTS), min_size=1, max_size=200))
def test_trim_matches_python_strip(spark, values):
    want = [None if v is None else v.strip(SPACE_CHARS) for v in values]
    assert spark_column(spark, values, "string", trim_spaces) == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXTS), min_size=1, max_size=200))
def test_suffix_matches_python_regex(spark, values):
    want = [None if v is None else re.sub(r"[ \t\n\f\r]*DEO\Z", "", v) for v in values]
    assert spark_column(spark, values, "string", lambda c: strip_suffix(c, "DEO")) == want


def python_year(text):
    if text is None:
        return None
    t = text.strip(SPACE_CHARS).strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    try:
        value = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None
    return value if -(2**31) <= value < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXTS, st.integers(-3000, 3000).map(str),
                          st.decimals(-3000, 3000, places=3).map(str)), min_size=1, max_size=200))
def test_year_parse_matches_python(spark, values):
    assert spark_column(spark, values, "string", parse_year) == [python_year(v) for v in values]


def python_round2(x):
    if x is None:
        return None
    scaled = Decimal(repr(x * 100.0)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(scaled) / 100.0


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False),
                          st.integers(-100000, 100000).map(lambda n: n / 1000)), min_size=1, max_size=200))
def test_scaled_rounding_matches_python(spark, values):
    got = spark_column(spark, values, "double", lambda c: round_scaled(c, 2))
    want = [python_round2(v) for v in values]
    assert all((a is None and b is None) or math.isclose(a, b, rel_tol=0, abs_tol=1e-9) for a, b in zip(got, want))
