"""Cleaning operators: projections, filters and the deduplication window.

Two relations come out of the raw contract table:

* the *strict* relation (``clean_projects``): usable rows only, labels
  canonicalised and imputed, measures cast to strict types, and one row per
  trimmed contract key (the most recently completed);
* the *light* relation (``normalize_projects``): every row with a positive
  budget, text trimmed to null, measures kept as doubles, no deduplication.
  Spending summaries read this one, so their totals differ from the strict
  table's by design.

Every function takes and returns a DataFrame and composes with
``DataFrame.transform``.  Only ``keep_latest`` shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions import (
    blank_to_null,
    canonical_label,
    label_or_default,
    parse_year,
    round_scaled,
    strip_suffix,
    to_money,
    to_whole_even,
    trim_spaces,
)
from outlay.schema import (
    CLEAN_COLUMNS,
    CLEAN_SOURCES,
    UNKNOWN,
    UNKNOWN_CONTRACTOR,
    UNKNOWN_UPPER,
)


def flatten_columns(df: DataFrame, mapping: Mapping[str, str] = CLEAN_SOURCES) -> DataFrame:
    """Select and rename columns, lifting struct fields to the top level.

    ``mapping`` goes from output name to source column; a dotted source such
    as ``location.region`` reads a struct field, which is null when the struct
    itself is null.
    """
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def blanks_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim text columns; values that are blank after trimming become null."""
    return df.withColumns({c: blank_to_null(c) for c in cols})


def impute_labels(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Trim label columns, keep their case and fill null or blank with a default."""
    return df.withColumns({c: label_or_default(c, d) for c, d in defaults.items()})


def canonicalize_labels(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Trim and upper-case labels so case variants group together; fill defaults."""
    return df.withColumns({c: canonical_label(c, d) for c, d in defaults.items()})


def strip_label_suffix(df: DataFrame, col: str, suffix: str = "DEO", default: str = UNKNOWN,
                       source: str | None = None) -> DataFrame:
    """Remove a trailing office suffix, then trim and impute like ``impute_labels``.

    The suffix is matched case-sensitively at the very end of the text, so a
    trailing space after it keeps it; trimming comes second.
    """
    src = F.col(source) if source else F.col(col)
    return df.withColumn(col, label_or_default(strip_suffix(src, suffix), default))


def coerce_measures(df: DataFrame, money: Sequence[str] = ("budget",),
                    whole_or_zero: Sequence[str] = ("amount_paid",),
                    percent_or_zero: Sequence[str] = ("progress",)) -> DataFrame:
    """Cast measures to their strict types.

    * ``money``: ``decimal(18,2)``, rounded in double precision half away from
      zero; null stays null; a NaN or infinite amount is an error.
    * ``whole_or_zero``: null becomes 0, then nearest integer with halves to
      even, as bigint.
    * ``percent_or_zero``: rounded to 2 places like money, null becomes 0, double.
    """
    exprs: dict[str, Column] = {}
    for c in money:
        exprs[c] = to_money(c)
    for c in whole_or_zero:
        exprs[c] = to_whole_even(F.coalesce(F.col(c), F.lit(0.0)))
    for c in percent_or_zero:
        exprs[c] = F.coalesce(round_scaled(c, 2), F.lit(0.0)).cast("double")
    return df.withColumns(exprs)


def derive_year(df: DataFrame, col: str, fallback_dates: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """Year from text, falling back on each date's year in turn.

    The text is read as a plain decimal number and rounded half away from
    zero; anything else is null, and then the first non-null date year wins.
    """
    year = F.coalesce(parse_year(col), *[F.year(d) for d in fallback_dates]) if fallback_dates else parse_year(col)
    return df.withColumn(out or col, year)


def usable_condition(budget: str = "budget", key: str | None = "contractId") -> Column:
    """Rows worth keeping: a positive budget and, when given, a non-blank key."""
    cond = F.col(budget).isNotNull() & (F.col(budget) > 0)
    if key is not None:
        cond = cond & F.col(key).isNotNull() & (F.length(trim_spaces(key)) > 0)
    return cond


def drop_unusable(df: DataFrame, budget: str = "budget", key: str | None = "contractId") -> DataFrame:
    """Keep rows with a positive budget and, when ``key`` is given, a non-blank key."""
    return df.where(usable_condition(budget, key))


def latest_first(date_col: str, tie_break: Sequence[str] = ()) -> list[Column]:
    """Ordering that ranks the latest date first, nulls last, then ``tie_break`` ascending."""
    return [F.col(date_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def keep_latest(df: DataFrame, key: str | Column, order_by: Sequence[Column], key_name: str | None = None,
                within: Sequence[str] = ()) -> DataFrame:
    """Keep the first row of each key under ``order_by``.

    ``within`` names columns that the key determines.  Rows that are partitioned by
    them already are not shuffled again.

    ``row_number() = 1`` lets Spark run a per-partition top-1 before the
    shuffle (a window group limit), so a key that repeats in a large share of
    the rows still sends at most one row per input partition across the
    network.
    """
    if isinstance(key, str) and key_name is None:
        part = F.col(key)
    else:
        name = key_name or "_key"
        df = df.withColumn(name, key)
        part = F.col(name)
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*within, part).orderBy(*order_by)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


# Labels upper-cased so case variants group together, and their defaults.
CANONICAL_DEFAULTS = {"category": UNKNOWN_UPPER, "status": UNKNOWN_UPPER, "contractor": UNKNOWN_CONTRACTOR}
# Labels imputed with case kept.
IMPUTED_DEFAULTS = {"region": UNKNOWN, "program_name": UNKNOWN, "source_of_funds": UNKNOWN}
# Free text trimmed to null in the light relation.
LIGHT_TEXT = ["category", "status", "contractor", "program_name", "source_of_funds"]


def strict_columns(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per-row part of the strict clean: the 17 cleaned columns, no filter.

    ``carry`` names extra input columns passed through unchanged after them.
    """
    return (
        raw.transform(flatten_columns, {**CLEAN_SOURCES, **{c: c for c in carry}})
        .withColumn("contract_id", trim_spaces("contract_id"))
        .transform(blanks_to_null, ["description"])
        .transform(canonicalize_labels, CANONICAL_DEFAULTS)
        .transform(impute_labels, IMPUTED_DEFAULTS)
        .transform(strip_label_suffix, "province")
        .transform(coerce_measures)
        .transform(derive_year, "infra_year", ["start_date", "completion_date"])
        .select(*CLEAN_COLUMNS, *carry)
    )


def strict_order() -> list[Column]:
    """Winner order of the strict clean: latest completion, then every column ascending."""
    return latest_first("completion_date", CLEAN_COLUMNS)


def clean_projects(raw: DataFrame) -> DataFrame:
    """The strict relation: usable rows, clean labels and types, one row per key.

    Unusable rows are dropped *before* deduplicating, so an invalid newer row
    never hides a valid older one.  Ties on the completion date are broken on
    the cleaned columns in order, so reruns and retries pick the same row.
    """
    return keep_latest(drop_unusable(raw).transform(strict_columns), "contract_id", strict_order())


def normalize_projects(raw: DataFrame) -> DataFrame:
    """The light relation behind the summaries; no shuffle.

    Rows need only a positive budget; the key keeps its raw name and value,
    region and province are passed through untrimmed, other labels are
    trimmed to null with case kept, measures stay doubles with nulls, and the
    year has no date fallback.
    """
    return (
        drop_unusable(raw, key=None)
        .transform(flatten_columns, {**CLEAN_SOURCES, "contract_id": "contractId"})
        .withColumnRenamed("contract_id", "contractId")
        .transform(blanks_to_null, LIGHT_TEXT)
        .withColumns({c: F.col(c).cast("double") for c in ("budget", "amount_paid", "progress")})
        .transform(derive_year, "infra_year")
    )
