"""Publishing tables so that readers always see one complete version.

A published table is a folder.  Each run writes its rows into a new version
folder and, only once they are written and re-checked, adds a small commit
record naming that version.  Readers follow the newest commit.  A run that
stops half-way leaves an uncommitted version nobody reads, so a rerun always
yields one complete table, never a partial or mixed one, and nothing is
renamed (renames are not atomic on object stores).

A table kept in key buckets (see ``outlay.operators.upsert``) commits a list
of parts instead: the current folder and row count of every bucket, so a
batch that rewrites a few buckets commits without copying the others.

Append-only tables (answers of a stream) commit one part per tag and are
read as the union of their parts.

Old versions are left in place; they are not removed by the library, since
they were made by earlier runs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.sources.workspace import freeing_shuffles

COMMITS = "_commits"
VERSIONS = "versions"
COMMIT_SCHEMA = (
    "version string, committed_ns long, tag string, "
    "parts array<struct<bucket:int,path:string,rows:long>>, buckets int"
)


def stamp() -> str:
    """A name part that sorts by creation time and is unique across runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, target: str, compression: str = "snappy") -> str:
    """Write ``df`` as a new, not yet visible version of ``target``."""
    version = f"{target.rstrip('/')}/{VERSIONS}/v-{stamp()}"
    with freeing_shuffles(df.sparkSession):
        df.write.mode("errorifexists").option("compression", compression).parquet(version)
    return version


def commit(spark: SparkSession, target: str, version: str, tag: str | None = None,
           parts: list[tuple[int, str, int]] | None = None, buckets: int | None = None) -> None:
    """Make a staged version the current one with a one-row commit record.

    ``tag`` labels the commit, for example with a stream batch id, so a job
    can tell later which of its steps already committed.  ``parts`` lists
    (bucket, folder, rows) for a table kept in key buckets whose current
    folders may come from different versions; readers then read exactly
    those folders.  ``buckets`` records how many key buckets such a table
    has; a commit that changes it must list newly written parts only.
    """
    record = spark.createDataFrame([(version, time.time_ns(), tag, parts, buckets)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{target.rstrip('/')}/{COMMITS}/c-{stamp()}")


def commits(spark: SparkSession, target: str) -> DataFrame | None:
    """All commit records of ``target`` (version, committed_ns, tag), or None."""
    try:
        records = spark.read.schema(COMMIT_SCHEMA).json(f"{target.rstrip('/')}/{COMMITS}/c-*/part-*")
        records.schema  # resolves the path now
    except AnalysisException:
        return None
    return records


def current_commit(spark: SparkSession, target: str):
    """The newest commit record (a Row), or None before the first commit."""
    records = commits(spark, target)
    if records is None:
        return None
    try:
        return records.orderBy(F.col("committed_ns").desc(), F.col("version").desc()).first()
    except AnalysisException:
        return None


def current_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed version, or None before the first commit."""
    newest = current_commit(spark, target)
    return None if newest is None else newest["version"]


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Read the current version of a published table."""
    newest = current_commit(spark, target)
    if newest is None:
        raise FileNotFoundError(f"nothing has been published at {target}")
    if newest["parts"]:
        return spark.read.parquet(*[p["path"] for p in newest["parts"]])
    return spark.read.parquet(newest["version"])


def publish(df: DataFrame, target: str, compression: str = "snappy") -> str:
    """Stage and commit in one step; returns the committed version path."""
    version = stage(df, target, compression)
    commit(df.sparkSession, target, version)
    return version


def append(df: DataFrame, target: str, tag: str, compression: str = "snappy") -> str:
    """Add ``df`` to an append-only table as one committed part labelled ``tag``."""
    version = stage(df, target, compression)
    commit(df.sparkSession, target, version, tag)
    return version


def committed_tags(spark: SparkSession, target: str) -> set[str]:
    """Tags of every part committed to an append-only table."""
    records = commits(spark, target)
    if records is None:
        return set()
    return {r["tag"] for r in records.select("tag").distinct().collect() if r["tag"] is not None}


def read_appended(spark: SparkSession, target: str, schema: str, not_from: str | None = None) -> DataFrame:
    """Every committed part of an append-only table (the newest part per tag).

    ``not_from`` leaves out the parts whose tag starts with it.
    """
    records = commits(spark, target)
    paths = []
    if records is not None:
        if not_from is not None:
            records = records.where(~F.coalesce(F.col("tag"), F.lit("")).startswith(not_from))
        latest = records.groupBy("tag").agg(F.max_by("version", "committed_ns").alias("version"))
        paths = [r["version"] for r in latest.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
