"""Spending summary jobs over the light relation of ``raw_projects``."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlay.operators import cleaning, summaries
from outlay.plans import sqlparts as q
from outlay.sources import new_run_dir, read_table, write_summary
from outlay.sources.writers import write_summary_version

log = logging.getLogger(__name__)


def _light(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_projects(read_table(spark, folder, "raw_projects"))


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and budget total of the light relation."""
    return summaries.summary_totals(_light(spark, folder))


def summary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per raw category, largest budget first."""
    return summaries.summary_by_category(_light(spark, folder))


def summary_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per raw region label, largest budget first."""
    return summaries.summary_by_region(_light(spark, folder))


def summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per year, oldest first."""
    return summaries.summary_by_year(_light(spark, folder))


def summary_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per status, most frequent first."""
    return summaries.summary_by_status(_light(spark, folder))


def summary_top_contractors(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 contractors with the largest budget."""
    return summaries.summary_top_contractors(_light(spark, folder))


# Column layout of each published summary table (rows are written in rank order).
SUMMARY_LAYOUT = {
    "by_category": ["label AS category", "project_count", "total_budget", "avg_progress"],
    "by_region": ["label AS region", "project_count", "total_budget"],
    "by_year": ["year", "project_count", "total_budget"],
    "by_status": ["label AS status", "project_count", "total_budget"],
    "top_contractors": ["label AS contractor", "project_count", "total_budget"],
}


def publish_summaries(light: DataFrame, out: str, top_n: int = 50) -> tuple[DataFrame, dict[str, int]]:
    """Publish the five summaries under ``out`` and return them with their row counts.

    The grouping-set aggregate is computed once and kept (it holds one row
    per label, far fewer than the input rows) while the five tables are
    written.  Each count comes from reopening the written table.  The totals
    row is logged.
    """
    ranked = summaries.spending_summaries(light, top_n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = ranked.where(F.col("summary") == "totals").first()
        if totals is not None:
            log.info("light view: %s rows, budget %s", totals["project_count"], totals["total_budget"])
        def write_one(name: str) -> tuple[str, int]:
            # One sorted file per summary; the projection after the sort keeps its order.
            table = ranked.where(F.col("summary") == name).coalesce(1).sortWithinPartitions("position")
            return write_summary_version(table.selectExpr(*SUMMARY_LAYOUT[name]), out, name)

        # The five writes are independent small jobs; submitting them together
        # overlaps their scheduling latency.
        with ThreadPoolExecutor(max_workers=len(SUMMARY_LAYOUT)) as pool:
            written = dict(zip(SUMMARY_LAYOUT, pool.map(write_one, SUMMARY_LAYOUT)))
        versions = {name: v for name, (v, _) in written.items()}
        counts = {name: n for name, (_, n) in written.items()}
    finally:
        ranked.unpersist()
    spark = light.sparkSession
    parts = [_long_form(spark.read.parquet(versions[name]), name) for name in SUMMARY_LAYOUT]
    written = parts[0]
    for p in parts[1:]:
        written = written.unionByName(p)
    totals_row = spark.createDataFrame(
        [("totals", None, None, totals["project_count"] if totals else 0,
          totals["total_budget"] if totals else None, None, 1)],
        "summary string, label string, year int, project_count bigint, total_budget double, "
        "avg_progress double, position int",
    )
    return written.unionByName(totals_row), counts


def _long_form(table: DataFrame, name: str) -> DataFrame:
    """A published summary read back in the combined long layout."""
    label = {"by_category": "category", "by_region": "region", "by_status": "status",
             "top_contractors": "contractor"}.get(name)
    order = {
        "by_year": [F.col("year").asc()],
        "by_status": [F.col("project_count").desc(), F.col("status").asc()],
    }.get(name, [F.col("total_budget").desc(), F.col(label).asc() if label else F.lit(1)])
    return table.select(
        F.lit(name).alias("summary"),
        (F.col(label) if label else F.lit(None).cast("string")).alias("label"),
        (F.col("year") if name == "by_year" else F.lit(None).cast("int")).alias("year"),
        "project_count",
        "total_budget",
        (F.col("avg_progress") if name == "by_category" else F.lit(None).cast("double")).alias("avg_progress"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
    )


def build_spending_summaries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Light-clean the raw table, publish five ZSTD summaries and return them with totals."""
    target = out or new_run_dir(spark, "summaries")
    result, counts = publish_summaries(_light(spark, folder), target)
    for name, rows in counts.items():
        log.info("summary %s: %d rows", name, rows)
    return result


def write_summary_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the category summary and report the row count of the reopened copy."""
    target = out or new_run_dir(spark, "summary")
    table = summaries.summary_by_category(_light(spark, folder))
    n = write_summary(table, target, "by_category", [F.desc("total_budget"), F.asc("category")])
    return spark.createDataFrame([("by_category", n)], "name string, row_count bigint")


def summary_by_program(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish spending per funding program and source of funds; return the written copy."""
    strict = cleaning.clean_projects(read_table(spark, folder, "raw_projects"))
    target = out or new_run_dir(spark, "summary")
    version, rows = write_summary_version(
        summaries.summary_by_program(strict), target, "by_program", summaries.program_order()
    )
    log.info("summary by_program: %d rows", rows)
    return spark.read.parquet(version).orderBy(*summaries.program_order())


_LIGHT = f"({q.LIGHT})"

SUMMARY_TOTALS_SQL = f"SELECT count(*) AS total, sum(CAST(budget AS DECIMAL(38,6)))::DOUBLE AS budget FROM {_LIGHT}"

SUMMARY_BY_CATEGORY_SQL = f"""
SELECT coalesce(category, 'Unknown') AS category, count(*) AS project_count,
       round(sum(CAST(budget AS DECIMAL(38,6))), 2)::DOUBLE AS total_budget,
       round(avg(CAST(progress AS DECIMAL(38,6))), 1)::DOUBLE AS avg_progress
FROM {_LIGHT} GROUP BY 1 ORDER BY total_budget DESC, category
"""

SUMMARY_BY_REGION_SQL = f"""
SELECT coalesce(region, 'Unknown') AS region, count(*) AS project_count,
       round(sum(CAST(budget AS DECIMAL(38,6))), 2)::DOUBLE AS total_budget
FROM {_LIGHT} GROUP BY 1 ORDER BY total_budget DESC, region
"""

SUMMARY_BY_YEAR_SQL = f"""
SELECT infra_year AS year, count(*) AS project_count,
       round(sum(CAST(budget AS DECIMAL(38,6))), 2)::DOUBLE AS total_budget
FROM {_LIGHT} WHERE infra_year IS NOT NULL GROUP BY 1 ORDER BY year
"""

SUMMARY_BY_STATUS_SQL = f"""
SELECT coalesce(status, 'Unknown') AS status, count(*) AS project_count,
       round(sum(CAST(budget AS DECIMAL(38,6))), 2)::DOUBLE AS total_budget
FROM {_LIGHT} GROUP BY 1 ORDER BY project_count DESC, status
"""

SUMMARY_TOP_CONTRACTORS_SQL = f"""
SELECT contractor, count(*) AS project_count,
       round(sum(CAST(budget AS DECIMAL(38,6))), 2)::DOUBLE AS total_budget
FROM {_LIGHT} WHERE contractor IS NOT NULL GROUP BY 1 ORDER BY total_budget DESC, contractor LIMIT 50
"""

BUILD_SPENDING_SUMMARIES_SQL = f"""
WITH c AS ({SUMMARY_BY_CATEGORY_SQL}), r AS ({SUMMARY_BY_REGION_SQL}), y AS ({SUMMARY_BY_YEAR_SQL}),
     s AS ({SUMMARY_BY_STATUS_SQL}), t AS ({SUMMARY_TOP_CONTRACTORS_SQL}), tot AS ({SUMMARY_TOTALS_SQL})
SELECT 'by_category' AS summary, category AS label, NULL::INTEGER AS year, project_count, total_budget,
       avg_progress, CAST(row_number() OVER (ORDER BY total_budget DESC, category) AS INTEGER) AS position FROM c
UNION ALL
SELECT 'by_region', region, NULL, project_count, total_budget, NULL,
       row_number() OVER (ORDER BY total_budget DESC, region) FROM r
UNION ALL
SELECT 'by_year', NULL, year, project_count, total_budget, NULL, row_number() OVER (ORDER BY year) FROM y
UNION ALL
SELECT 'by_status', status, NULL, project_count, total_budget, NULL,
       row_number() OVER (ORDER BY project_count DESC, status) FROM s
UNION ALL
SELECT 'top_contractors', contractor, NULL, project_count, total_budget, NULL,
       row_number() OVER (ORDER BY total_budget DESC, contractor) FROM t
UNION ALL
SELECT 'totals', NULL, NULL, total, budget, NULL, 1 FROM tot
"""

WRITE_SUMMARY_SQL = f"SELECT 'by_category' AS name, count(*) AS row_count FROM ({SUMMARY_BY_CATEGORY_SQL})"
