"""Quality gates on the strict table and the publish step they guard.

Each gate returns ``check, observed, passed`` rows.  All gates are evaluated
before anything is written, and every failure is reported together rather
than stopping at the first one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.operators.common import side_by_side
from outlay.schema import CORE_COLUMNS
from outlay.sources.publish import commit, stage


class GateFailure(RuntimeError):
    """Raised when a quality gate fails; carries the failing checks."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        super().__init__("quality gates failed: " + ", ".join(f"{c}={o}" for c, o, _ in failed))


def _checks(df: DataFrame, checks: list[tuple[str, Column, Column]], observed_type: str) -> DataFrame:
    """One aggregation evaluating every (name, observed, passed) check, in order."""
    structs = [
        F.struct(F.lit(name).alias("check"), obs.cast(observed_type).alias("observed"), ok.alias("passed"))
        for name, obs, ok in checks
    ]
    return df.agg(F.array(*structs).alias("_c")).select(F.inline("_c"))


def null_checks(cols: list[str] = CORE_COLUMNS) -> list[tuple[str, Column, Column]]:
    """A (name, null count, passed) check per column."""
    out = []
    for c in cols:
        n = F.count_if(F.col(c).isNull())
        out.append((f"not_null:{c}", n, n == 0))
    return out


def check_not_null(df: DataFrame, cols: list[str] = CORE_COLUMNS) -> DataFrame:
    """Zero nulls in each column; every column is reported."""
    return _checks(df, null_checks(cols), "bigint")


def check_positive(df: DataFrame, col: str = "budget") -> DataFrame:
    """The smallest value must be above zero; a null minimum (no rows) fails."""
    low = F.min(col)
    observed_type = df.schema[col].dataType.simpleString()
    return _checks(df, [(f"positive:{col}", low, F.coalesce(low > 0, F.lit(False)))], observed_type)


def check_unique(df: DataFrame, key: str = "contract_id") -> DataFrame:
    """Rows minus distinct non-null keys must be 0, so a null key also fails."""
    dup = F.count(F.lit(1)) - F.count_distinct(F.col(key))
    return _checks(df, [(f"unique:{key}", dup, dup == 0)], "bigint")


def check_row_bounds(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw, clean and dropped counts; passes when 0 < clean <= raw."""
    both = side_by_side(raw.agg(F.count(F.lit(1)).alias("raw_rows")),
                        clean.agg(F.count(F.lit(1)).alias("clean_rows")))
    return both.select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
        ((F.col("clean_rows") > 0) & (F.col("clean_rows") <= F.col("raw_rows"))).alias("passed"),
    )


def check_export(spark: SparkSession, path: str | list[str], expected_rows: int,
                 cols: list[str] = CORE_COLUMNS) -> DataFrame:
    """Reopen a written table (one folder or several): repeat the null checks and compare its row count."""
    written = spark.read.parquet(*([path] if isinstance(path, str) else path))
    n = F.count(F.lit(1))
    return _checks(written, null_checks(cols) + [("row_count", n, n == F.lit(expected_rows))], "bigint")


def pre_write_gates(raw_rows: int, clean: DataFrame, key: str = "contract_id", money: str = "budget",
                    cols: list[str] = CORE_COLUMNS) -> DataFrame:
    """The twelve gates before publishing, fused into one aggregation of the table.

    Columns: check, observed (as text, since the checks mix counts and money), passed.
    """
    n = F.count(F.lit(1))
    low = F.min(money)
    dup = n - F.count_distinct(F.col(key))
    checks = null_checks(cols) + [
        (f"positive:{money}", low, F.coalesce(low > 0, F.lit(False))),
        (f"unique:{key}", dup, dup == 0),
        ("row_bounds", n, (n > 0) & (n <= F.lit(raw_rows))),
    ]
    return _checks(clean, checks, "string")


@dataclass
class PublishResult:
    """Outcome of a gated publish."""

    version: str
    report: DataFrame
    raw_rows: int
    clean_rows: int

    @property
    def dropped_rows(self) -> int:
        return self.raw_rows - self.clean_rows


def publish_validated(raw: DataFrame, clean: DataFrame, target: str, compression: str = "snappy") -> PublishResult:
    """Gate, publish and re-check the strict table cleaned from ``raw``.

    See ``publish_gated``; the raw row count bounds the clean one.
    """
    return publish_gated(clean, raw.count(), target, compression)


def publish_gated(clean: DataFrame, raw_rows: int, target: str, compression: str = "snappy") -> PublishResult:
    """Gate, publish and re-check a strict table.

    1. Evaluate all twelve gates in one pass over the kept clean table; if
       any fails, raise ``GateFailure`` and write nothing.
    2. Stage the rows as a new version of ``target`` (Snappy Parquet).
    3. Reopen the staged copy, repeat the null checks and compare its row
       count; only if they pass is the version committed, replacing the
       earlier table for every reader.
    A stop at any point leaves the earlier table current.
    """
    spark = clean.sparkSession
    kept = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gates = pre_write_gates(raw_rows, kept).collect()
        failed = [(r["check"], r["observed"], r["passed"]) for r in gates if not r["passed"]]
        if failed:
            raise GateFailure(failed)
        clean_rows = int(next(r["observed"] for r in gates if r["check"] == "row_bounds"))
        version = stage(kept, target, compression)
    finally:
        kept.unpersist()
    post = check_export(spark, version, clean_rows).collect()
    failed = [(r["check"], r["observed"], r["passed"]) for r in post if not r["passed"]]
    if failed:
        raise GateFailure(failed)
    commit(spark, target, version)
    rows = [(r["check"], r["observed"], r["passed"], "before_write") for r in gates] + [
        (r["check"], str(r["observed"]), r["passed"], "after_write") for r in post
    ]
    report = spark.createDataFrame(rows, "check string, observed string, passed boolean, stage string")
    return PublishResult(version=version, report=report, raw_rows=raw_rows, clean_rows=clean_rows)
