"""Cleaning jobs over a data folder holding ``raw_projects``.

Each job reads the raw table, applies one cleaning step (or the whole strict
or light clean) and returns the result; the matching ``*_SQL`` constant states
the same result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions import parse_year, trim_spaces
from outlay.operators import cleaning as ops
from outlay.plans import sqlparts as q
from outlay.schema import RAW_COLUMNS, UNKNOWN
from outlay.sources import read_table, scan_parquet, scan_source, table_path


def raw_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The raw contract table of a data folder."""
    return read_table(spark, folder, "raw_projects")


def flatten_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows in the cleaned layout, region and province lifted out of ``location``."""
    return ops.flatten_columns(raw_projects(spark, folder))


def blanks_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text columns trimmed, blank values as null, case kept."""
    cols = ["description", "category", "status", "contractor", "programName", "sourceOfFunds"]
    return raw_projects(spark, folder).select("contractId", *cols).transform(ops.blanks_to_null, cols)


def impute_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Region, program and fund labels trimmed, case kept, missing as 'Unknown'."""
    raw = raw_projects(spark, folder).select(
        "contractId",
        F.col("location.region").alias("region"),
        F.col("programName").alias("program_name"),
        F.col("sourceOfFunds").alias("source_of_funds"),
    )
    return raw.transform(ops.impute_labels, ops.IMPUTED_DEFAULTS)


def canonicalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Category, status and contractor upper-cased and imputed."""
    raw = raw_projects(spark, folder).select("contractId", "category", "status", "contractor")
    return raw.transform(ops.canonicalize_labels, ops.CANONICAL_DEFAULTS)


def strip_label_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Province labels without the district-office suffix, imputed."""
    raw = raw_projects(spark, folder).select("contractId", F.col("location.province").alias("province_raw"))
    return raw.transform(ops.strip_label_suffix, "province", "DEO", UNKNOWN, source="province_raw")


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Budget as decimal(18,2), amount paid as bigint, progress as rounded double."""
    raw = raw_projects(spark, folder).select(
        "contractId", "budget", F.col("amountPaid").alias("amount_paid"), "progress"
    )
    return raw.transform(ops.coerce_measures)


def derive_year(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed text year and the year with start and completion date fallbacks."""
    raw = raw_projects(spark, folder).select("contractId", "infraYear", "startDate", "completionDate")
    return (
        raw.withColumn("year_parsed", parse_year("infraYear"))
        .transform(ops.derive_year, "infraYear", ["startDate", "completionDate"], out="infra_year")
        .select("contractId", "infraYear", "year_parsed", "infra_year")
    )


def drop_unusable(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a positive budget and a non-blank key."""
    return ops.drop_unusable(raw_projects(spark, folder))


def keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One usable raw row per trimmed key: the latest completion date."""
    usable = ops.drop_unusable(raw_projects(spark, folder))
    order = ops.latest_first("completionDate", RAW_COLUMNS)
    return ops.keep_latest(usable, trim_spaces("contractId"), order, key_name="contract_id").select(
        "contract_id", *RAW_COLUMNS
    )


def clean_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The strict cleaned relation of the raw table."""
    return ops.clean_projects(raw_projects(spark, folder))


def normalize_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The light cleaned relation of the raw table."""
    return ops.normalize_projects(raw_projects(spark, folder))


FLATTEN_COLUMNS_SQL = """
SELECT contractId AS contract_id, description, category, status, budget, amountPaid AS amount_paid,
       progress, location.region AS region, location.province AS province, contractor,
       startDate AS start_date, completionDate AS completion_date, infraYear AS infra_year,
       programName AS program_name, sourceOfFunds AS source_of_funds, latitude, longitude
FROM raw_projects
"""

BLANKS_TO_NULL_SQL = f"""
SELECT contractId, {q.blank_null('description')} AS description, {q.blank_null('category')} AS category,
       {q.blank_null('status')} AS status, {q.blank_null('contractor')} AS contractor,
       {q.blank_null('programName')} AS programName, {q.blank_null('sourceOfFunds')} AS sourceOfFunds
FROM raw_projects
"""

IMPUTE_LABELS_SQL = f"""
SELECT contractId,
       coalesce({q.blank_null('location.region')}, 'Unknown') AS region,
       coalesce({q.blank_null('programName')}, 'Unknown') AS program_name,
       coalesce({q.blank_null('sourceOfFunds')}, 'Unknown') AS source_of_funds
FROM raw_projects
"""

CANONICALIZE_LABELS_SQL = f"""
SELECT contractId,
       coalesce(upper({q.blank_null('category')}), 'UNKNOWN') AS category,
       coalesce(upper({q.blank_null('status')}), 'UNKNOWN') AS status,
       coalesce(upper({q.blank_null('contractor')}), 'UNKNOWN CONTRACTOR') AS contractor
FROM raw_projects
"""

STRIP_LABEL_SUFFIX_SQL = f"""
SELECT contractId, location.province AS province_raw, {q.province('location.province')} AS province
FROM raw_projects
"""

COERCE_MEASURES_SQL = f"""
SELECT contractId, {q.money('budget')} AS budget,
       CAST(coalesce(amountPaid, 0) AS BIGINT) AS amount_paid,
       CAST(coalesce(round(progress * 100) / 100, 0) AS DOUBLE) AS progress
FROM raw_projects
"""

DERIVE_YEAR_SQL = f"""
SELECT contractId, infraYear, {q.year_text('infraYear')} AS year_parsed,
       coalesce({q.year_text('infraYear')}, year(startDate)::INTEGER, year(completionDate)::INTEGER) AS infra_year
FROM raw_projects
"""

DROP_UNUSABLE_SQL = f"SELECT * FROM raw_projects WHERE {q.USABLE}"

CLEAN_PROJECTS_SQL = q.CLEAN

NORMALIZE_PROJECTS_SQL = q.LIGHT


def scan_raw_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as stored: same columns, types and rows, nothing cast or trimmed."""
    return scan_parquet(spark, table_path(folder, "raw_projects"))


def scan_raw_source(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The raw input chosen from the folder (or ``path``) and read by its extension."""
    return scan_source(spark, folder, path)


SCAN_PARQUET_SQL = "SELECT * FROM raw_projects"
SCAN_SOURCE_SQL = SCAN_PARQUET_SQL
