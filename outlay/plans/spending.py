"""Where the money goes: labels put right, works rolled up, trends, markets and durations.

All jobs read the strict table cleaned from ``raw_projects``; those that pass over
it more than once write the columns they need to the shared folder first.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import clustering, labels, spending
from outlay.operators.drilldown import DrillFilter
from outlay.plans import sqlparts as q
from outlay.plans.drilldown import FILTER_LOCAL_SQL, SAMPLE_LOCAL, published_rows
from outlay.schema import UNKNOWN_CONTRACTOR, UNKNOWN_UPPER
from outlay.sources import new_run_dir
from outlay.sources.workspace import written

log = logging.getLogger(__name__)

AS_OF = dt.date(2026, 1, 1)
#: Label columns whose variants are merged, with their placeholders for missing values.
LABELS = {"category": UNKNOWN_UPPER, "contractor": UNKNOWN_CONTRACTOR}


def merge_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of every category and contractor label."""
    return labels.merge_label_variants(labels.label_counts(published_rows(spark, folder), LABELS))


def clustered_publish(spark: SparkSession, folder: str, out: str | None = None, f: DrillFilter = SAMPLE_LOCAL) -> DataFrame:
    """Publish the strict table arranged for range filters, and answer one filter from it."""
    target = out or new_run_dir(spark, "clustered")
    clustering.publish_clustered(written(published_rows(spark, folder), "strict-table"), target)
    found = clustering.filter_clustered(spark, target, f)
    log.info("the filter read %d of %d files", found.files_read, found.files)
    return found.rows


def works_group_spending(spark: SparkSession, folder: str) -> DataFrame:
    """What each region spends on roads, bridges, flood control, buildings and other works."""
    return spending.works_group_spending(published_rows(spark, folder))


def category_trend(spark: SparkSession, folder: str, last_year: int = 2025, years: int = 5) -> DataFrame:
    """Yearly spending on the ten largest categories, all others gathered under 'Other'."""
    return spending.category_trend(published_rows(spark, folder), last_year, years)


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated each region's spending per category is among contractors."""
    return spending.market_concentration(published_rows(spark, folder))


def completion_times(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days until a quarter, half and three quarters of a category's works are complete."""
    return spending.completion_times(published_rows(spark, folder), as_of)


def spending_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of months between which a region's spending changed its level."""
    return spending.spending_breaks(published_rows(spark, folder), dt.date(2013, 1, 1), dt.date(2025, 12, 31))


def map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts and budget per map tile, finer where contracts are dense."""
    return spending.map_tiles(published_rows(spark, folder))


def shared_contractors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Estimated number of contractors that work in both of two regions, for all pairs."""
    target = out or new_run_dir(spark, "contractor-summaries")
    spending.add_contractors(published_rows(spark, folder), target)
    return spending.shared_contractors(spark, target)


_CLEAN = f"({q.CLEAN})"


def merged_labels_sql(rows: str) -> str:
    """DuckDB SQL that compares all pairs of labels of ``rows`` by edit distance."""
    kinds = " UNION ALL ".join(
        f"SELECT '{c}' AS kind, {c} AS label, budget FROM rows WHERE {c} <> '{missing}'" for c, missing in LABELS.items()
    )
    # DuckDB measures in bytes, so letters of two bytes are replaced by signs of one.
    characters = lambda label: f"translate({label}, 'ÑñÉéÜü', '~^|<>;')"
    return f"""
WITH RECURSIVE rows AS MATERIALIZED (SELECT category, contractor, budget FROM {rows}),
labels AS MATERIALIZED (
  SELECT kind, label, count(*) AS projects, sum(budget)::DOUBLE AS total_budget FROM ({kinds}) GROUP BY kind, label),
better AS MATERIALIZED (
  SELECT a.kind, a.label, first(b.label ORDER BY b.projects DESC, b.label) AS better
  FROM labels a JOIN labels b ON a.kind = b.kind AND b.projects >= 10 * a.projects
       AND abs(length(a.label) - length(b.label)) <= 1 AND levenshtein({characters('a.label')}, {characters('b.label')}) = 1
  GROUP BY a.kind, a.label),
ways AS (
  SELECT kind, label, label AS at FROM labels
  UNION ALL SELECT w.kind, w.label, b.better FROM ways w JOIN better b ON b.kind = w.kind AND b.label = w.at)
SELECT l.kind, l.label, w.at AS merged_label, l.projects, l.total_budget
FROM labels l JOIN ways w ON w.kind = l.kind AND w.label = l.label
WHERE NOT EXISTS (SELECT 1 FROM better b WHERE b.kind = w.kind AND b.label = w.at)
"""


MERGE_LABEL_VARIANTS_SQL = merged_labels_sql(_CLEAN)

CLUSTERED_PUBLISH_SQL = FILTER_LOCAL_SQL

WORKS_GROUP_SPENDING_SQL = f"""
SELECT region, works_group, count(DISTINCT category) AS categories, count(*) AS projects, sum(budget)::DOUBLE AS total_budget,
       avg(CAST(progress AS DECIMAL(38,6)))::DOUBLE AS avg_progress,
       sum(budget)::DOUBLE / sum(sum(budget)) OVER (PARTITION BY region)::DOUBLE AS region_share
FROM (SELECT *, CASE WHEN contains(category, 'ROAD') THEN 'Roads' WHEN contains(category, 'BRIDGE') THEN 'Bridges'
                     WHEN contains(category, 'FLOOD') THEN 'Flood Control' WHEN contains(category, 'BUILDING') THEN 'Buildings'
                     ELSE 'Other' END AS works_group FROM {_CLEAN})
GROUP BY region, works_group
"""

CATEGORY_TREND_SQL = f"""
WITH c AS (SELECT category, infra_year, budget FROM {_CLEAN} WHERE infra_year BETWEEN 2021 AND 2025),
top AS (SELECT category, row_number() OVER (ORDER BY sum(budget) DESC, category) AS position FROM c GROUP BY category),
labels AS (SELECT category, position FROM top WHERE position <= 10 UNION ALL SELECT 'Other', 11)
SELECT l.category, y.y::INTEGER AS infra_year, l.position::INTEGER AS position, count(c.budget) AS projects,
       coalesce(sum(c.budget), 0)::DOUBLE AS total_budget
FROM labels l CROSS JOIN range(2021, 2026) y(y)
LEFT JOIN (SELECT c.*, least(t.position, 11) AS position FROM c JOIN top t USING (category)) c
       ON c.position = l.position AND c.infra_year = y.y
GROUP BY ALL
"""

MARKET_CONCENTRATION_SQL = f"""
WITH c AS (SELECT region, category, contractor, count(*) AS n, sum(budget) AS b FROM {_CLEAN}
           WHERE contractor <> 'UNKNOWN CONTRACTOR' GROUP BY ALL),
m AS (SELECT *, sum(b) OVER (PARTITION BY region, category)::DOUBLE AS total FROM c)
SELECT region, category, sum(n)::BIGINT AS projects, count(*) AS contractors, any_value(total) AS total_budget,
       first(contractor ORDER BY b DESC, contractor) AS top_contractor, max(b)::DOUBLE / any_value(total) AS top_share,
       sum((b::DOUBLE / total) * (b::DOUBLE / total)) AS concentration
FROM m GROUP BY region, category
"""

COMPLETION_TIMES_SQL = f"""
WITH c AS (
  SELECT category, status = 'COMPLETED' AND completion_date < DATE '2026-01-01' AS finished,
         CASE WHEN status = 'COMPLETED' AND completion_date < DATE '2026-01-01' THEN completion_date ELSE DATE '2026-01-01' END - start_date AS days
  FROM {_CLEAN}
  WHERE start_date < DATE '2026-01-01' AND status <> 'TERMINATED'
    AND (status <> 'COMPLETED' OR completion_date >= start_date)),
d AS (SELECT category, days, count(*) AS n, count_if(finished) AS f FROM c GROUP BY category, days),
r AS (SELECT *, sum(n) OVER (PARTITION BY category ORDER BY days DESC) AS at_risk FROM d),
s AS (SELECT *, round(product(1 - f / at_risk) OVER (PARTITION BY category ORDER BY days), 9) AS still_open FROM r)
SELECT category, sum(n)::BIGINT AS projects, sum(f)::BIGINT AS finished,
       min(days) FILTER (still_open <= 0.75)::INTEGER AS days_25, min(days) FILTER (still_open <= 0.5)::INTEGER AS days_50,
       min(days) FILTER (still_open <= 0.25)::INTEGER AS days_75
FROM s GROUP BY category
"""

_SITES = f"""
(SELECT budget, longitude AS lon, latitude AS lat FROM {_CLEAN}
 WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180 AND NOT (latitude = 0 AND longitude = 0))
"""
MAP_TILES_SQL = f"""
WITH t AS (
  SELECT level::INTEGER AS level, floor((lon + 180) / 360 * pow(2, level))::BIGINT AS x,
         floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * pow(2, level))::BIGINT AS y,
         count(*) AS projects, sum(budget)::DOUBLE AS total_budget
  FROM {_SITES} CROSS JOIN range(19) l(level) GROUP BY ALL)
SELECT t.*, t.projects > 500 AND t.level < 18 AS is_split FROM t LEFT JOIN t p ON p.level = t.level - 1 AND p.x = t.x // 2 AND p.y = t.y // 2
WHERE t.level = 0 OR p.projects > 500
"""

# Exact numbers, which the estimates come close to.
SHARED_CONTRACTORS_SQL = f"""
WITH c AS (SELECT DISTINCT region, contractor FROM {_CLEAN} WHERE contractor <> 'UNKNOWN CONTRACTOR'),
n AS (SELECT region, count(*) AS n FROM c GROUP BY region),
b AS (SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared FROM c a JOIN c b USING (contractor) GROUP BY ALL)
SELECT a.region AS region_a, b.region AS region_b, coalesce(shared, 0) AS shared, a.n + b.n - coalesce(shared, 0) AS either
FROM n a JOIN n b ON a.region < b.region LEFT JOIN b s ON s.region_a = a.region AND s.region_b = b.region
"""
