"""Text expressions: trimming, blank detection and label casing.

Spark's ``trim`` removes only U+0020.  Raw labels also carry no-break and other
Unicode spaces, so every trim in the library strips the set below.  Tabs and
line breaks are deliberately *not* in it: a value of only tabs is not blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped at both ends by ``trim_spaces``: U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000.
SPACE_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip the space characters of ``SPACE_CHARS`` from both ends."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for a non-null value that is empty after trimming."""
    return _col(c).isNotNull() & (F.length(trim_spaces(c)) == 0)


def upper_label(c: str | Column) -> Column:
    """Upper case that keeps the length: sharp s becomes capital sharp s.

    Java's upper case turns ß into "SS"; mapping it to ẞ first keeps labels
    such as street names one-to-one with their lower-case spelling.
    """
    return F.upper(F.translate(_col(c), "ß", "ẞ"))


def label_or_default(c: str | Column, default: str) -> Column:
    """Trimmed label with case kept; null or blank becomes ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def canonical_label(c: str | Column, default: str) -> Column:
    """Trimmed, upper-cased label; null or blank becomes ``default``."""
    return F.coalesce(upper_label(blank_to_null(c)), F.lit(default))


def strip_suffix(c: str | Column, suffix: str) -> Column:
    """Remove a case-sensitive ``suffix`` at the very end of the text.

    ASCII whitespace directly before the suffix goes with it.  ``\\z`` anchors
    at the end of input (``$`` would also match before a final newline).
    """
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in suffix)
    return F.regexp_replace(_col(c), F.lit("[ \\t\\n\\f\\r]*" + escaped + "\\z"), F.lit(""))
