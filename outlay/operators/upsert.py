"""Keeping the strict table current by merging raw batches by contract key.

The strict clean picks, for each key, the first row under a total order
(latest completion date, then every cleaned column).  Choosing the first row
of a union is the same as choosing it from the first rows of its parts, so
merging a cleaned batch into the stored table with the same choice gives
exactly the table a full rebuild would give, in any batch order, and
applying a batch twice changes nothing.

The table is stored in key buckets (a hash of the contract key), and a batch
rewrites only the buckets its keys fall in: the stored rows of those buckets
are read with partition pruning, merged with the batch and written as new
bucket folders, while every other bucket keeps its folder.  The commit record
lists the current folder and row count of each bucket, so a batch costs in
proportion to the buckets it touches, not to the whole table.  When buckets grow
too large for one writing task, a batch rewrites the table into twice as many.  A key never
leaves its bucket, so uniqueness and the null checks need only look at the
rewritten buckets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions import trim_spaces
from outlay.operators.cleaning import clean_projects, keep_latest, strict_order, usable_condition
from outlay.operators.quality import GateFailure, pre_write_gates
from outlay.schema import CLEAN_COLUMNS, CORE_COLUMNS
from outlay.sources import commit, conform_raw, current_commit, stamp

# Key buckets of a new incrementally maintained table, and the average number of
# rows (roughly 1 GB) beyond which their count doubles.
DEFAULT_BUCKETS = 32
BUCKET_ROWS = 5_000_000


def key_bucket(key: str | Column, buckets: int) -> Column:
    """Stable bucket of a key: a 64-bit hash modulo the bucket count."""
    col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def merge_clean(current: DataFrame | None, incoming: DataFrame, buckets: int) -> DataFrame:
    """Merge two strict tables by key; the row that wins the strict order stays.

    Rows are shuffled once, to their ``bucket``, where they are merged and written.
    """
    both = incoming if current is None else current.unionByName(incoming)
    placed = both.withColumn("bucket", key_bucket("contract_id", buckets)).repartition("bucket")
    return keep_latest(placed, "contract_id", strict_order(), within=["bucket"])


def upsert_batch(spark: SparkSession, batch_raw: DataFrame, target: str, buckets: int = DEFAULT_BUCKETS,
                 bucket_rows: int = BUCKET_ROWS) -> dict:
    """Clean a raw batch, merge it into the bucketed table at ``target`` and commit.

    Unusable rows are dropped by the clean before the merge, so they never
    replace or hide a stored row.  Before committing, the rewritten buckets
    pass the twelve gates (the row bound compares the new table size with the
    stored rows plus the batch rows) and the written folders are reopened
    and re-checked; otherwise nothing changes for readers.

    ``buckets`` is the bucket count of a new table.  It doubles whenever the
    buckets would hold more than ``bucket_rows`` rows on average.

    Returns the counts: raw_rows (stored plus batch), clean_rows (table
    size after the merge) and rewritten_buckets.
    """
    batch = conform_raw(batch_raw)
    newest = current_commit(spark, target)
    stored = {p["bucket"]: (p["path"], p["rows"]) for p in (newest["parts"] or [])} if newest else {}
    if newest is not None and newest["buckets"]:
        buckets = newest["buckets"]
    stored_rows = sum(rows for _, rows in stored.values())
    # One pass over the batch: its size and the buckets its usable keys fall in.
    usable_bucket = F.when(usable_condition(), key_bucket(trim_spaces("contractId"), buckets))
    seen = batch.agg(F.count(F.lit(1)).alias("rows"), F.collect_set(usable_bucket).alias("buckets")).first()
    batch_rows, touched = seen["rows"], sorted(seen["buckets"])
    if not touched:
        # Nothing usable arrived: the stored table stays as it is.
        return {"raw_rows": stored_rows + batch_rows, "clean_rows": stored_rows, "rewritten_buckets": 0}
    enough = buckets
    while stored_rows + batch_rows > enough * bucket_rows:
        enough *= 2
    if enough > buckets:
        buckets, touched = enough, sorted(stored)
    old_paths = [stored[b][0] for b in touched if b in stored]
    current = spark.read.parquet(*old_paths).select(*CLEAN_COLUMNS) if old_paths else None
    merged = merge_clean(current, clean_projects(batch), buckets)
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gates = pre_write_gates(stored_rows + batch_rows, merged.drop("bucket")).collect()
        failed = [(r["check"], r["observed"], r["passed"]) for r in gates if not r["passed"]]
        if failed:
            raise GateFailure(failed)
        merged_rows = int(next(r["observed"] for r in gates if r["check"] == "row_bounds"))
        version = f"{target.rstrip('/')}/versions/v-{stamp()}"
        merged.write.mode("errorifexists").partitionBy("bucket").parquet(version)
    finally:
        merged.unpersist()
    # Reopen the written buckets: per-bucket row counts and the null checks in one pass.
    reopened = spark.read.parquet(version).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in CORE_COLUMNS]
    ).collect()
    per_bucket = {r["bucket"]: r["rows"] for r in reopened}
    nulls = {c: sum(r[c] for r in reopened) for c in CORE_COLUMNS}
    failed = [(f"not_null:{c}", n, False) for c, n in nulls.items() if n]
    if sum(per_bucket.values()) != merged_rows:
        failed.append(("row_count", sum(per_bucket.values()), False))
    if failed:
        raise GateFailure(failed)
    new_parts = {b: (f"{version}/bucket={b}", n) for b, n in per_bucket.items()}
    parts = {**{b: v for b, v in stored.items() if b not in set(touched)}, **new_parts}
    commit(spark, target, version, parts=[(b, p, n) for b, (p, n) in sorted(parts.items())], buckets=buckets)
    return {"raw_rows": stored_rows + batch_rows, "clean_rows": sum(n for _, n in parts.values()),
            "rewritten_buckets": len(new_parts)}
