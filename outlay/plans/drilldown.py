"""Drill-down jobs over the strict table cleaned from ``raw_projects``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.operators import cleaning, drilldown, panels
from outlay.operators.drilldown import DrillFilter
from outlay.plans import sqlparts as q
from outlay.sources import read_table
from outlay.sources.workspace import written

# Region the single-filter panels open on.
DEFAULT_REGION = "Metro Capital Region"
DEFAULT_FILTER = DrillFilter(region=DEFAULT_REGION)
# Local filter used by the local-filter job when none is given.
SAMPLE_LOCAL = DrillFilter(scope="local", budget_lo_m=5, budget_hi_m=30, progress_lo=25, progress_hi=75,
                           date_from=dt.date(2020, 1, 1))


def published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The strict table the dashboard reads, cleaned from the folder's raw table."""
    return cleaning.clean_projects(read_table(spark, folder, "raw_projects"))


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct regions and categories for the filter pickers."""
    return drilldown.facet_values(published_rows(spark, folder))


def budget_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """The budget slider's upper bound in millions."""
    return drilldown.budget_ceiling(published_rows(spark, folder))


def filter_global(spark: SparkSession, folder: str, region: str | None = DEFAULT_REGION,
                  category: str | None = None) -> DataFrame:
    """Strict rows of one region (and optionally one category)."""
    return drilldown.filter_global(published_rows(spark, folder), region, category)


def filter_local(spark: SparkSession, folder: str, f: DrillFilter = SAMPLE_LOCAL) -> DataFrame:
    """Strict rows inside a local filter's ranges and date bound."""
    return drilldown.filter_local(published_rows(spark, folder), f)


def drill_kpis(spark: SparkSession, folder: str, f: DrillFilter = DEFAULT_FILTER) -> DataFrame:
    """The KPI row (count, budget, mean progress) under a filter."""
    return drilldown.drill_kpis(published_rows(spark, folder), f)


def drill_top_categories(spark: SparkSession, folder: str, f: DrillFilter = DEFAULT_FILTER) -> DataFrame:
    """The ten categories with the largest budget under a filter."""
    return drilldown.drill_top_categories(published_rows(spark, folder), f)


def drill_by_year(spark: SparkSession, folder: str, f: DrillFilter = DEFAULT_FILTER) -> DataFrame:
    """Budget per year under a filter, oldest first."""
    return drilldown.drill_by_year(published_rows(spark, folder), f)


def drill_by_status(spark: SparkSession, folder: str, f: DrillFilter = DEFAULT_FILTER) -> DataFrame:
    """Row count per status under a filter, most frequent first."""
    return drilldown.drill_by_status(published_rows(spark, folder), f)


def drill_top_contractors(spark: SparkSession, folder: str, f: DrillFilter = DEFAULT_FILTER) -> DataFrame:
    """The ten contractors with the largest budget under a filter."""
    return drilldown.drill_top_contractors(published_rows(spark, folder), f)


def dashboard_drilldown(spark: SparkSession, folder: str, f: DrillFilter = DrillFilter()) -> DataFrame:
    """KPI row and the four breakdowns for one filter state, in long form."""
    return drilldown.drill_panels(published_rows(spark, folder), f)


def dashboard_options(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, pickers and budget ceiling the dashboard loads first."""
    return panels.dashboard_options(published_rows(spark, folder))


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each map feature flagged by whether its region has contracts."""
    return panels.region_coverage(read_table(spark, folder, "region_shapes"), published_rows(spark, folder))


def global_filter_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows for every region, category, pair and all."""
    return panels.global_filter_kpis(published_rows(spark, folder))


def spend_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and budget per region and year, for every region filter at once."""
    return panels.spend_by_region_year(published_rows(spark, folder))


def top_categories_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest categories by budget within each region."""
    return panels.top_per_region(published_rows(spark, folder), "category")


def top_contractors_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest contractors by budget within each region."""
    return panels.top_per_region(published_rows(spark, folder), "contractor")


def _request_table(spark: SparkSession, folder: str) -> DataFrame:
    """The columns that answers need, cleaned once and written to the shared folder."""
    return written(published_rows(spark, folder).select(
        "region", "category", "infra_year", "status", "contractor", "budget", "progress", "start_date"
    ), "strict-table")


def drill_filter_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged filter request; redelivered copies are one request."""
    requests = drilldown.distinct_requests(read_table(spark, folder, "filter_requests"))
    return drilldown.answer_requests(requests, _request_table(spark, folder))


def drill_local_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer only the logged requests of local scope."""
    requests = read_table(spark, folder, "filter_requests").where(F.col("scope") == "local")
    return drilldown.answer_requests(drilldown.distinct_requests(requests), _request_table(spark, folder))


_CLEAN = f"({q.CLEAN})"
_DEFAULT_WHERE = f"region = '{DEFAULT_REGION}'"

FACET_VALUES_SQL = f"""
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM (
  SELECT DISTINCT 'region' AS facet, region AS value FROM {_CLEAN}
  UNION ALL SELECT DISTINCT 'category', category FROM {_CLEAN})
"""

BUDGET_CEILING_SQL = f"SELECT coalesce(CAST(ceil(max(budget) / 1000000) AS INTEGER), 1000) AS m FROM {_CLEAN}"

FILTER_GLOBAL_SQL = f"SELECT * FROM {_CLEAN} WHERE {_DEFAULT_WHERE}"

_LOCAL_WHERE = (
    "budget BETWEEN 5000000 AND 30000000 AND progress BETWEEN 25 AND 75 AND start_date >= DATE '2020-01-01'"
)
FILTER_LOCAL_SQL = f"SELECT * FROM {_CLEAN} WHERE {_LOCAL_WHERE}"

DRILL_KPIS_SQL = f"""
SELECT count(*) AS projects, coalesce(sum(budget), 0)::DOUBLE AS budget,
       coalesce(avg(CAST(progress AS DECIMAL(38,6))), 0)::DOUBLE AS progress
FROM {_CLEAN} WHERE {_DEFAULT_WHERE}
"""

DRILL_TOP_CATEGORIES_SQL = f"""
SELECT category, sum(budget)::DOUBLE AS total_budget, count(*) AS n FROM {_CLEAN} WHERE {_DEFAULT_WHERE}
GROUP BY category ORDER BY sum(budget) DESC, category LIMIT 10
"""

DRILL_BY_YEAR_SQL = f"""
SELECT infra_year AS year, sum(budget)::DOUBLE AS total_budget FROM {_CLEAN}
WHERE {_DEFAULT_WHERE} AND infra_year IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DRILL_BY_STATUS_SQL = f"""
SELECT status, count(*) AS n FROM {_CLEAN} WHERE {_DEFAULT_WHERE} GROUP BY 1 ORDER BY n DESC, status
"""

DRILL_TOP_CONTRACTORS_SQL = f"""
SELECT contractor, sum(budget)::DOUBLE AS total_budget FROM {_CLEAN} WHERE {_DEFAULT_WHERE}
GROUP BY 1 ORDER BY sum(budget) DESC, contractor LIMIT 10
"""

DASHBOARD_OPTIONS_SQL = " UNION ALL ".join(
    [f"SELECT 'column' AS kind, '{n}' AS value, '{t}' AS detail, {i + 1} AS position"
     for i, (n, t) in enumerate(q.CLEAN_TYPES)]
    + [f"SELECT facet, value, NULL, position FROM ({FACET_VALUES_SQL})",
       f"SELECT 'budget_ceiling', CAST(m AS VARCHAR), NULL, 1 FROM ({BUDGET_CEILING_SQL})"]
)

REGION_COVERAGE_SQL = f"""
SELECT s.region, s.prov, s.psgc, s.region IN (SELECT region FROM {_CLEAN}) AS has_data FROM region_shapes s
"""


def panels_sql(source: str, keys: str = "", where: str = "TRUE") -> str:
    """DuckDB SQL of the long-form panels of ``source`` grouped by ``keys``."""
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return f"""
WITH m AS (SELECT * FROM {source} WHERE {where})
SELECT {k}'kpi' AS panel, NULL::VARCHAR AS label, 1 AS position, count(*) AS n,
       sum(budget)::DOUBLE AS total_budget, avg(CAST(progress AS DECIMAL(38,6)))::DOUBLE AS avg_progress FROM m {'GROUP BY ' + keys if keys else ''}
UNION ALL
SELECT * FROM (
  SELECT {k}'category', category, row_number() OVER ({part} ORDER BY sum(budget) DESC, category) AS position,
         count(*), sum(budget)::DOUBLE, NULL::DOUBLE FROM m GROUP BY {k}category) WHERE position <= 10
UNION ALL
SELECT {k}'year', CAST(infra_year AS VARCHAR), row_number() OVER ({part} ORDER BY infra_year),
       count(*), sum(budget)::DOUBLE, NULL FROM m WHERE infra_year IS NOT NULL GROUP BY {k}infra_year
UNION ALL
SELECT {k}'status', status, row_number() OVER ({part} ORDER BY count(*) DESC, status),
       count(*), sum(budget)::DOUBLE, NULL FROM m GROUP BY {k}status
UNION ALL
SELECT * FROM (
  SELECT {k}'contractor', contractor, row_number() OVER ({part} ORDER BY sum(budget) DESC, contractor) AS position,
         count(*), sum(budget)::DOUBLE, NULL::DOUBLE FROM m GROUP BY {k}contractor) WHERE position <= 10
"""


DASHBOARD_DRILLDOWN_SQL = panels_sql(_CLEAN)

GLOBAL_FILTER_KPIS_SQL = f"""
SELECT region, category, count(*) AS projects, sum(budget)::DOUBLE AS budget, avg(CAST(progress AS DECIMAL(38,6)))::DOUBLE AS progress
FROM {_CLEAN} GROUP BY CUBE (region, category)
"""

SPEND_BY_REGION_YEAR_SQL = f"""
SELECT region, infra_year, count(*) AS n, sum(budget)::DOUBLE AS total_budget FROM {_CLEAN}
WHERE infra_year IS NOT NULL GROUP BY 1, 2
"""


def _top_per_region_sql(col: str) -> str:
    return f"""
SELECT * FROM (
  SELECT region, {col}, CAST(row_number() OVER (PARTITION BY region ORDER BY sum(budget) DESC, {col}) AS INTEGER) AS rank,
         count(*) AS n, sum(budget)::DOUBLE AS total_budget
  FROM {_CLEAN} GROUP BY region, {col}) WHERE rank <= 10
"""


TOP_CATEGORIES_PER_REGION_SQL = _top_per_region_sql("category")
TOP_CONTRACTORS_PER_REGION_SQL = _top_per_region_sql("contractor")

# Every request joined to the rows its filter selects, then the panels per request.
_REQUEST_ROWS = f"""
(SELECT r.request_id, c.* FROM
  (SELECT DISTINCT ON (request_id) * FROM filter_requests) r
  JOIN {_CLEAN} c
    ON (r.region IS NULL OR c.region = r.region) AND (r.category IS NULL OR c.category = r.category)
   AND (coalesce(r.scope, '') <> 'local' OR (
        c.budget BETWEEN CAST(r.budget_min_m AS DECIMAL(24,6)) * 1000000 AND CAST(r.budget_max_m AS DECIMAL(24,6)) * 1000000
        AND c.progress BETWEEN r.progress_min AND r.progress_max
        AND (r.date_from IS NULL OR c.start_date >= r.date_from))))
"""

DRILL_FILTER_REQUESTS_SQL = f"""
WITH p AS ({panels_sql(_REQUEST_ROWS, 'request_id')})
SELECT r.request_id, 'kpi' AS panel, NULL AS label, 1 AS position, coalesce(k.n, 0) AS n,
       coalesce(k.total_budget, 0) AS total_budget, coalesce(k.avg_progress, 0) AS avg_progress
FROM (SELECT DISTINCT request_id FROM filter_requests) r LEFT JOIN (SELECT * FROM p WHERE panel = 'kpi') k USING (request_id)
UNION ALL
SELECT * FROM p WHERE panel <> 'kpi'
"""

DRILL_LOCAL_REQUESTS_SQL = f"""
SELECT * FROM ({DRILL_FILTER_REQUESTS_SQL})
WHERE request_id IN (SELECT request_id FROM filter_requests WHERE scope = 'local')
"""
