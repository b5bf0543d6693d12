"""Profiling jobs: the raw audit and its parts, and audits of other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import profiling
from outlay.plans import sqlparts as q
from outlay.plans.drilldown import published_rows
from outlay.sources import read_table, scan_source

RAW_KEY = "contractId"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_projects")


def audit_raw_projects(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Audit the raw contract input, chosen and read by its extension."""
    raw = scan_source(spark, folder, path)
    return profiling.audit(raw, RAW_KEY)


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw table with their Spark types."""
    return profiling.profile_schema(_raw(spark, folder))


def profile_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the raw table."""
    return profiling.profile_row_count(_raw(spark, folder))


def profile_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and blanks of the raw columns that have any."""
    return profiling.profile_missingness(_raw(spark, folder))


def profile_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full-row duplicates of the raw table over its scalar columns."""
    return profiling.profile_duplicate_rows(_raw(spark, folder))


def profile_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per raw contract key."""
    return profiling.profile_duplicate_keys(_raw(spark, folder), RAW_KEY)


def profile_published_table(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the strict table with its business key ``contract_id``."""
    return profiling.audit(published_rows(spark, folder), "contract_id")


def profile_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the shared ``lineitem`` table, keyed on its first column."""
    table = read_table(spark, folder, "lineitem")
    return profiling.audit(table, table.columns[0])


def _missing_sql(table: str, columns: list[tuple[str, str]], key: str | None) -> str:
    parts = []
    for i, (name, kind) in enumerate(columns):
        col = f'"{name}"'
        blanks = f"count_if({col} IS NOT NULL AND length({q.trim(col)}) = 0)" if kind == "string" else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, '{kind}' AS column_type, {i + 1} AS position, "
            f"count_if({col} IS NULL) AS nulls, {blanks} AS blanks FROM {table}"
        )
    scalars = ", ".join(f'"{n}"' for n, k in columns if not k.startswith("struct"))
    dup_key = (
        f"(SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM {table} GROUP BY \"{key}\" HAVING count(*) > 1))"
        if key else "NULL"
    )
    return f"""
WITH s AS ({' UNION ALL '.join(parts)}),
     t AS (SELECT count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {scalars} FROM {table})) AS duplicate_rows,
                  {dup_key} AS duplicate_key_rows FROM {table})
SELECT column_name, column_type, position, nulls, blanks,
       round(CAST(nulls AS DECIMAL(38,6)) * 100 / row_count, 1)::DOUBLE AS null_pct,
       row_count, duplicate_rows, duplicate_key_rows
FROM s, t
"""


RAW_TYPES = [
    ("contractId", "string"), ("description", "string"), ("category", "string"), ("status", "string"),
    ("budget", "double"), ("amountPaid", "double"), ("progress", "double"),
    ("location", "struct<region:string,province:string>"), ("contractor", "string"), ("startDate", "date"),
    ("completionDate", "date"), ("infraYear", "string"), ("programName", "string"), ("sourceOfFunds", "string"),
    ("latitude", "double"), ("longitude", "double"),
]

AUDIT_RAW_PROJECTS_SQL = _missing_sql("raw_projects", RAW_TYPES, RAW_KEY)

PROFILE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, '{k}' AS column_type, {i + 1} AS position" for i, (n, k) in enumerate(RAW_TYPES)
)

PROFILE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM raw_projects"

PROFILE_MISSINGNESS_SQL = f"""
SELECT column_name, nulls, blanks, null_pct FROM ({AUDIT_RAW_PROJECTS_SQL}) WHERE nulls > 0 OR blanks > 0
"""

PROFILE_DUPLICATE_ROWS_SQL = f"""
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (location) FROM raw_projects)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (location) FROM raw_projects)) AS duplicate_rows
FROM raw_projects
"""

PROFILE_DUPLICATE_KEYS_SQL = """
SELECT coalesce(sum(c - 1), 0) AS duplicate_key_rows
FROM (SELECT count(*) AS c FROM raw_projects GROUP BY contractId HAVING count(*) > 1)
"""


PROFILE_PUBLISHED_TABLE_SQL = _missing_sql(f"({q.CLEAN})", q.CLEAN_TYPES, "contract_id")

# Columns of the shared lineitem table and their Spark type strings.
LINEITEM_TYPES = [
    ("l_orderkey", "bigint"), ("l_partkey", "bigint"), ("l_suppkey", "bigint"), ("l_linenumber", "int"),
    ("l_quantity", "double"), ("l_extendedprice", "double"), ("l_discount", "double"), ("l_tax", "double"),
    ("l_returnflag", "string"), ("l_linestatus", "string"), ("l_shipdate", "timestamp_ntz"),
]

PROFILE_LINEITEM_SQL = _missing_sql("lineitem", LINEITEM_TYPES, "l_orderkey")
