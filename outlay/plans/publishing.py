"""Gated publishing of the strict table, its row-loss reports and the full refresh."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outlay.operators import cleaning, quality, rejections
from outlay.operators.drilldown import DrillFilter, drill_panels
from outlay.plans import sqlparts as q
from outlay.plans.drilldown import SAMPLE_LOCAL, published_rows
from outlay.plans.summaries import (
    SUMMARY_BY_CATEGORY_SQL,
    SUMMARY_BY_REGION_SQL,
    SUMMARY_BY_STATUS_SQL,
    SUMMARY_BY_YEAR_SQL,
    SUMMARY_TOP_CONTRACTORS_SQL,
    publish_summaries,
)
from outlay.sources import (
    conform_raw,
    current_version,
    new_run_dir,
    publish,
    read_published,
    read_table,
    scan_source,
    shared_dir,
    write_rows,
)

log = logging.getLogger(__name__)

CLEANED_TABLE = "cleaned_dataset"


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null gate on the nine core columns of the strict table."""
    return quality.check_not_null(published_rows(spark, folder))


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Gate on the smallest strict budget."""
    return quality.check_positive(published_rows(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness gate on the strict contract key."""
    return quality.check_unique(published_rows(spark, folder))


def check_row_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, clean and dropped counts with the 0 < clean <= raw gate."""
    raw = read_table(spark, folder, "raw_projects")
    return quality.check_row_bounds(raw, cleaning.clean_projects(raw))


def check_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the strict table, then run the post-write checks on the written copy."""
    sent = Observation("sent")
    target = out or new_run_dir(spark, "export")
    write_rows(published_rows(spark, folder).observe(sent, F.count(F.lit(1)).alias("rows")), target)
    return quality.check_export(spark, current_version(spark, target), sent.get["rows"])


def publish_clean(spark: SparkSession, raw: DataFrame, target: str) -> quality.PublishResult:
    """Clean ``raw`` strictly, gate it and publish it at ``target``."""
    raw = conform_raw(raw)
    result = quality.publish_validated(raw, cleaning.clean_projects(raw), target)
    log.info("raw rows %d, clean rows %d, dropped %d", result.raw_rows, result.clean_rows, result.dropped_rows)
    return result


def clean_validate_publish(spark: SparkSession, folder: str, out: str | None = None,
                           path: str | None = None) -> DataFrame:
    """Strict clean, twelve gates, publish, re-check; returns the published table.

    The raw input is chosen as the audit chooses it: an explicit ``path``,
    else the folder's CSV export, else its Parquet table.
    """
    target = out or f"{new_run_dir(spark, 'publish')}/{CLEANED_TABLE}"
    raw = scan_source(spark, folder, path)
    publish_clean(spark, raw, target)
    return read_published(spark, target)


def drill_panels_published(spark: SparkSession, folder: str, published: str | None = None,
                           f: DrillFilter = SAMPLE_LOCAL) -> DataFrame:
    """KPI row and the four breakdowns for one filter state, from the ``published`` strict table.

    The raw table is read only if nothing has been published there yet.  By
    default the table is kept in the session's shared folder, one for each data
    folder, so only the first filter of a session publishes it.
    """
    place = uuid.uuid5(uuid.NAMESPACE_URL, folder.rstrip("/")).hex
    target = published or f"{shared_dir(spark).rstrip('/')}/published-{place}/{CLEANED_TABLE}"
    if current_version(spark, target) is None:
        publish_clean(spark, scan_source(spark, folder), target)
    return drill_panels(read_published(spark, target), f)


def refresh_all(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the strict table, then the five summaries; report each table's rows.

    A failing gate raises before the summaries run, so nothing downstream is
    published from a rejected table.
    """
    root = out or new_run_dir(spark, "refresh")
    raw = scan_source(spark, folder)
    result = publish_clean(spark, raw, f"{root}/{CLEANED_TABLE}")
    light = cleaning.normalize_projects(conform_raw(raw))
    _, counts = publish_summaries(light, root)
    rows = [(CLEANED_TABLE, result.clean_rows)] + list(counts.items())
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def write_rows_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the strict table as Snappy Parquet and return the written copy."""
    return write_rows(published_rows(spark, folder), out or new_run_dir(spark, "rows"))


def drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows and budget per reason the strict clean drops or keeps them."""
    return rejections.drop_reasons(read_table(spark, folder, "raw_projects"))


def quarantine_rejected_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every rejected raw row with its reason; return the written table."""
    target = out or new_run_dir(spark, "quarantine")
    publish(rejections.tag_rejections(read_table(spark, folder, "raw_projects")), target)
    return read_published(spark, target)


_CLEAN = f"({q.CLEAN})"

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT 'not_null:{c}' AS check, count_if({c} IS NULL) AS observed, count_if({c} IS NULL) = 0 AS passed FROM {_CLEAN}"
    for c in ["contract_id", "category", "status", "region", "province", "contractor", "budget", "amount_paid",
              "progress"]
)

CHECK_POSITIVE_SQL = f"SELECT 'positive:budget' AS check, min(budget) AS observed, coalesce(min(budget) > 0, false) AS passed FROM {_CLEAN}"

CHECK_UNIQUE_SQL = f"""
SELECT 'unique:contract_id' AS check, count(*) - count(DISTINCT contract_id) AS observed,
       count(*) - count(DISTINCT contract_id) = 0 AS passed FROM {_CLEAN}
"""

CHECK_ROW_BOUNDS_SQL = f"""
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS dropped_rows, c.n > 0 AND c.n <= r.n AS passed
FROM (SELECT count(*) AS n FROM raw_projects) r, (SELECT count(*) AS n FROM {_CLEAN}) c
"""

CHECK_EXPORT_SQL = CHECK_NOT_NULL_SQL + f" UNION ALL SELECT 'row_count', count(*), true FROM {_CLEAN}"

CLEAN_VALIDATE_PUBLISH_SQL = q.CLEAN
WRITE_ROWS_SQL = q.CLEAN

_REASONED = f"""
(SELECT budget, CASE WHEN contractId IS NULL OR length({q.trim('contractId')}) = 0 THEN 'no_key'
                     WHEN budget IS NULL OR budget <= 0 THEN 'bad_budget' ELSE 'usable' END AS reason
 FROM raw_projects)
"""

_KEPT = f"""
(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY {q.STRICT_ORDER_SQL}) AS rn
  FROM ({q.STRICT_ROWS.replace("FROM raw_projects", ", budget AS raw_budget FROM raw_projects")} WHERE {q.USABLE})
) WHERE rn = 1)
"""

DROP_REASONS_SQL = f"""
WITH e AS (SELECT reason, count(*) AS rows, sum(CAST(budget AS DECIMAL(38,6))) AS budget_sum FROM {_REASONED} GROUP BY 1),
     k AS (SELECT count(*) AS rows, sum(CAST(raw_budget AS DECIMAL(38,6))) AS budget_sum FROM {_KEPT})
SELECT reason, rows, budget_sum::DOUBLE AS budget_sum FROM e WHERE reason <> 'usable' AND rows > 0
UNION ALL SELECT 'kept', k.rows, k.budget_sum::DOUBLE FROM k WHERE k.rows > 0
UNION ALL SELECT 'superseded', e.rows - k.rows, (e.budget_sum - k.budget_sum)::DOUBLE FROM e, k
          WHERE e.reason = 'usable' AND e.rows - k.rows > 0
"""

REFRESH_ALL_SQL = f"""
SELECT 'cleaned_dataset' AS table_name, count(*) AS row_count FROM {_CLEAN}
UNION ALL SELECT 'by_category', count(*) FROM ({SUMMARY_BY_CATEGORY_SQL})
UNION ALL SELECT 'by_region', count(*) FROM ({SUMMARY_BY_REGION_SQL})
UNION ALL SELECT 'by_year', count(*) FROM ({SUMMARY_BY_YEAR_SQL})
UNION ALL SELECT 'by_status', count(*) FROM ({SUMMARY_BY_STATUS_SQL})
UNION ALL SELECT 'top_contractors', count(*) FROM ({SUMMARY_TOP_CONTRACTORS_SQL})
"""
