"""Estimate jobs and contractor groups over the raw and strict tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import estimates, graph
from outlay.plans import sqlparts as q
from outlay.plans.drilldown import published_rows
from outlay.sources import read_table


def approx_distinct_contractors_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct contractors per region of the strict table."""
    return estimates.approx_distinct_by(published_rows(spark, folder), "region", "contractor")


def approx_budget_percentiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile budget per category."""
    return estimates.approx_percentiles_by(
        published_rows(spark, folder), "category", "budget", {"p50": 0.5, "p90": 0.9}
    )


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nulls and estimated distinct values of every raw column."""
    return estimates.approx_distinct_per_column(read_table(spark, folder, "raw_projects"))


def contractor_jv_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Firms grouped through joint-venture labels, with group size and projects."""
    return graph.contractor_groups(published_rows(spark, folder))


_CLEAN = f"({q.CLEAN})"

# Exact values the estimates approximate; tests allow the documented error.
EXACT_DISTINCT_CONTRACTORS_BY_REGION_SQL = f"""
SELECT region, count(*) AS projects, count(DISTINCT contractor) AS contractors_approx FROM {_CLEAN} GROUP BY region
"""

EXACT_BUDGET_PERCENTILES_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n,
       CAST(quantile_disc(budget, 0.5) AS DOUBLE) AS p50, CAST(quantile_disc(budget, 0.9) AS DOUBLE) AS p90
FROM {_CLEAN} GROUP BY category
"""

EXACT_DISTINCT_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_approx FROM raw_projects"
    for c in [
        "contractId", "description", "category", "status", "budget", "amountPaid", "progress", "location",
        "contractor", "startDate", "completionDate", "infraYear", "programName", "sourceOfFunds", "latitude",
        "longitude",
    ]
)

# Firm names per strict contractor label, then every name each firm reaches
# through joint labels; a group is named by the smallest reachable name.
CONTRACTOR_JV_GROUPS_SQL = f"""
WITH RECURSIVE
labels AS (
  SELECT CASE WHEN contractor LIKE '% (JV)'
              THEN list_distinct(list_transform(string_split(left(contractor, length(contractor) - 5), ' / '),
                                                lambda x: {q.trim('x')}))
              ELSE [contractor] END AS names
  FROM {_CLEAN}),
firms AS (SELECT unnest(names) AS name FROM labels),
joint AS (SELECT names FROM labels WHERE len(names) > 1),
links AS (
  SELECT DISTINCT a.x AS src, b.y AS dst
  FROM joint, unnest(joint.names) AS a(x), unnest(joint.names) AS b(y)
  WHERE a.x <> b.y),
reach(name, seen) AS (
  SELECT DISTINCT name, name FROM firms
  UNION
  SELECT l.dst, r.seen FROM reach r JOIN links l ON r.name = l.src),
groups AS (SELECT name, min(seen) AS group_name FROM reach GROUP BY name),
sizes AS (SELECT group_name, count(*) AS group_size FROM groups GROUP BY group_name),
projects AS (SELECT name, count(*) AS projects FROM firms GROUP BY name)
SELECT g.name AS firm, g.group_name, s.group_size, p.projects
FROM groups g JOIN sizes s USING (group_name) JOIN projects p USING (name)
"""
