"""Numeric expressions: rounding rules, strict casts and lenient year parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.functions.text import SPACE_CHARS, _col

# A plain decimal number: optional sign, digits and an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same up to the first digit of the fraction, which alone decides the rounding.
TENTHS = r"^[+-]?[0-9]*(\.[0-9]?)?"
# White space that is no space character: tabs, line ends and separators.
OTHER_WHITE = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\u2028\u2029"


def round_scaled(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling in double precision.

    ``x * 10**places`` is rounded half away from zero and divided back, so
    1.005 gives 1.0 (its double product is 100.49999...) and 0.125 gives 0.13.
    """
    factor = float(10**places)
    return F.round(_col(c) * F.lit(factor), 0) / F.lit(factor)


def to_money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Double money amount as ``decimal(precision, scale)``, rounded like ``round_scaled``.

    The scaled value is rounded in double precision and then divided in exact
    decimal arithmetic, so no binary fraction leaks into the stored amount.
    A NaN or infinite amount raises an error instead of becoming null.
    """
    x = _col(c)
    factor = 10**scale
    scaled = F.round(x * F.lit(float(factor)), 0).cast(f"decimal({precision + 2},0)")
    money = (scaled / F.lit(factor)).cast(f"decimal({precision},{scale})")
    bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.raise_error(F.lit("non-finite money amount"))).otherwise(money)


def to_whole_even(c: str | Column) -> Column:
    """Nearest integer with halves to even (2.5 -> 2, 3.5 -> 4), as bigint."""
    return F.rint(_col(c)).cast("bigint")


def parse_year(c: str | Column) -> Column:
    """Year from free text: a plain decimal number rounded half away from zero.

    Surrounding white space of any kind is ignored.  Anything else ('', 'n/a', 'CY 2021') and
    numbers outside the int range give null.
    """
    text = F.btrim(_col(c), F.lit(SPACE_CHARS + OTHER_WHITE))
    number = F.regexp_extract(text, TENTHS, 0).try_cast("decimal(38,1)")
    year = F.round(number, 0).try_cast("int")
    return F.when(text.rlike(PLAIN_NUMBER), year)


def exact_sum(c: str | Column, scale: int = 6) -> Column:
    """Sum of a double column in decimal arithmetic, independent of row order."""
    return F.sum(_col(c).cast(f"decimal(38,{scale})"))


def exact_mean(total: Column, count: Column) -> Column:
    """Decimal mean with 20 fractional digits from an exact sum and a count; null when the count is 0."""
    return F.when(count > 0, total.cast("decimal(24,6)") / count.cast("decimal(20,0)"))


def mean_from_sum(total: Column, count: Column) -> Column:
    """Mean as double from an exact decimal sum and a count; null when the count is 0.

    The division runs in decimal with 20 fractional digits and is converted
    to double once, so the result is the double nearest the exact mean (an
    average of doubles, or a decimal average cut to fewer digits, can be off
    in the last places).  Sums up to 10**18 are supported.
    """
    return exact_mean(total, count).cast("double")
