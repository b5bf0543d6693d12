"""Building blocks of the reference SQL that tests run on DuckDB.

The reference SQL states what each job returns in plain SQL so tests can
compare the Spark result against an independent engine.  DuckDB string
literals take no escapes, so the space set is spliced in as characters.
"""

from __future__ import annotations

from outlay.functions.numeric import OTHER_WHITE
from outlay.functions.text import SPACE_CHARS

SPACES = "'" + SPACE_CHARS + "'"


def trim(expr: str) -> str:
    """DuckDB trim over the library's space set."""
    return f"trim({expr}, {SPACES})"


def blank_null(expr: str) -> str:
    """DuckDB form of trimming to null."""
    return f"nullif({trim(expr)}, '')"


def year_text(expr: str) -> str:
    """DuckDB form of the lenient year parse."""
    t = f"trim({expr}, '{SPACE_CHARS + OTHER_WHITE}')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,20))) AS INTEGER) END"
    )


def money(expr: str) -> str:
    """DuckDB form of the money cast."""
    return f"CAST(CAST(round({expr} * 100) AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2))"


def province(expr: str) -> str:
    """DuckDB form of the province clean."""
    stripped = f"regexp_replace({expr}, '[ \\t\\n\\f\\r]*DEO$', '')"
    return f"coalesce({blank_null(stripped)}, 'Unknown')"


# Columns of the strict table and their Spark type strings.
CLEAN_TYPES = [
    ("contract_id", "string"), ("description", "string"), ("category", "string"), ("status", "string"),
    ("budget", "decimal(18,2)"), ("amount_paid", "bigint"), ("progress", "double"), ("region", "string"),
    ("province", "string"), ("contractor", "string"), ("start_date", "date"), ("completion_date", "date"),
    ("infra_year", "int"), ("program_name", "string"), ("source_of_funds", "string"), ("latitude", "double"),
    ("longitude", "double"),
]

USABLE = (
    "budget IS NOT NULL AND budget > 0 AND contractId IS NOT NULL "
    f"AND length({trim('contractId')}) > 0"
)

# Per-row part of the strict clean over raw_projects.
STRICT_ROWS = f"""
SELECT
  {trim('contractId')} AS contract_id,
  {blank_null('description')} AS description,
  coalesce(upper({blank_null('category')}), 'UNKNOWN') AS category,
  coalesce(upper({blank_null('status')}), 'UNKNOWN') AS status,
  {money('budget')} AS budget,
  CAST(coalesce(amountPaid, 0) AS BIGINT) AS amount_paid,
  CAST(coalesce(round(progress * 100) / 100, 0) AS DOUBLE) AS progress,
  coalesce({blank_null('location.region')}, 'Unknown') AS region,
  {province('location.province')} AS province,
  coalesce(upper({blank_null('contractor')}), 'UNKNOWN CONTRACTOR') AS contractor,
  startDate AS start_date,
  completionDate AS completion_date,
  coalesce({year_text('infraYear')}, year(startDate)::INTEGER, year(completionDate)::INTEGER) AS infra_year,
  coalesce({blank_null('programName')}, 'Unknown') AS program_name,
  coalesce({blank_null('sourceOfFunds')}, 'Unknown') AS source_of_funds,
  latitude,
  longitude
FROM raw_projects
"""

STRICT_ORDER = (
    "completion_date DESC NULLS LAST, description, category, status, budget, amount_paid, "
    "progress, region, province, contractor, start_date, completion_date, infra_year, "
    "program_name, source_of_funds, latitude, longitude"
)
STRICT_ORDER_SQL = ", ".join(
    part if "DESC" in part else f"{part.strip()} ASC NULLS LAST" for part in STRICT_ORDER.split(", ")
)

# The strict relation as a derived table.
CLEAN = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY {STRICT_ORDER_SQL}) AS rn
  FROM ({STRICT_ROWS} WHERE {USABLE})
) WHERE rn = 1
"""

# The light relation as a derived table.
LIGHT = f"""
SELECT
  contractId,
  description,
  {blank_null('category')} AS category,
  {blank_null('status')} AS status,
  CAST(budget AS DOUBLE) AS budget,
  CAST(amountPaid AS DOUBLE) AS amount_paid,
  CAST(progress AS DOUBLE) AS progress,
  location.region AS region,
  location.province AS province,
  {blank_null('contractor')} AS contractor,
  startDate AS start_date,
  completionDate AS completion_date,
  {year_text('infraYear')} AS infra_year,
  {blank_null('programName')} AS program_name,
  {blank_null('sourceOfFunds')} AS source_of_funds,
  latitude,
  longitude
FROM raw_projects
WHERE budget IS NOT NULL AND budget > 0
"""
