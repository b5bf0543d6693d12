"""Why the strict clean loses rows, and the rejected rows themselves.

Every raw row gets one reason, the first that applies: ``no_key`` (key null
or blank), ``bad_budget`` (budget null or not positive), ``superseded``
(usable, but another row wins its key) or ``kept``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions import exact_sum, trim_spaces
from outlay.operators.cleaning import keep_latest, strict_columns, strict_order
from outlay.operators.common import side_by_side
from outlay.schema import RAW_COLUMNS
from outlay.sources.workspace import shared_dir

REASONS = ["no_key", "bad_budget", "superseded", "kept"]


def early_reason() -> Column:
    """``no_key`` or ``bad_budget`` for rows dropped before deduplication, else null."""
    key = F.col("contractId")
    budget = F.col("budget")
    return (
        F.when(key.isNull() | (F.length(trim_spaces(key)) == 0), F.lit("no_key"))
        .when(budget.isNull() | (budget <= 0), F.lit("bad_budget"))
    )


def drop_reasons(raw: DataFrame) -> DataFrame:
    """Rows and raw budget sum per reason, from aggregates only.

    Kept rows are the winners of the strict clean (one per key, found with a
    map-side limited window); superseded rows are the usable rows minus the
    kept ones, so no per-row comparison with the winners is needed.

    Columns: reason, rows, budget_sum.
    """
    by_early = raw.groupBy(F.coalesce(early_reason(), F.lit("usable")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("budget").alias("budget_sum")
    )
    usable = raw.where(early_reason().isNull()).withColumn("raw_budget", F.col("budget"))
    winners = keep_latest(strict_columns(usable, carry=["raw_budget"]), "contract_id", strict_order())
    kept = winners.agg(F.count(F.lit(1)).alias("kept_rows"), exact_sum("raw_budget").alias("kept_budget"))
    usable = by_early.where(F.col("reason") == "usable").select(
        F.col("rows").alias("usable_rows"), F.col("budget_sum").alias("usable_budget")
    )
    split = side_by_side(kept, usable).select(
        F.array(
            F.struct(F.lit("kept").alias("reason"), F.col("kept_rows").alias("rows"),
                     F.col("kept_budget").alias("budget_sum")),
            F.struct(F.lit("superseded").alias("reason"),
                     (F.coalesce(F.col("usable_rows"), F.lit(0)) - F.col("kept_rows")).alias("rows"),
                     (F.col("usable_budget") - F.coalesce(F.col("kept_budget"), F.lit(0))).alias("budget_sum")),
        ).alias("_r")
    ).select(F.inline("_r"))
    out = by_early.where(F.col("reason") != "usable").unionByName(split)
    return out.where(F.col("rows") > 0).select(
        "reason", F.col("rows").cast("bigint"), F.col("budget_sum").cast("double").alias("budget_sum")
    )


def with_row_ids(raw: DataFrame) -> DataFrame:
    """Add a stable row identity: source file and row position within it.

    Parquet scans expose both as hidden metadata, so the identity is the same
    however often a task is retried.  Other sources get a generated id, and
    the tagged rows are checkpointed to the shared folder so that recomputing
    a lost partition cannot renumber them.
    """
    try:
        return raw.withColumn("_row_file", F.col("_metadata.file_path")).withColumn(
            "_row_index", F.col("_metadata.row_index")
        )
    except AnalysisException:
        shared_dir(raw.sparkSession)
        return (
            raw.withColumn("_row_file", F.lit(""))
            .withColumn("_row_index", F.monotonically_increasing_id())
            .checkpoint()
        )


def tag_rejections(raw: DataFrame) -> DataFrame:
    """Raw rows the strict clean rejects, with their reason.

    The winner of each key is chosen exactly as the strict clean does, with
    the row identity as the last tie-break so only one of several identical
    copies is kept.  Rejected rows are then found with an anti-join on the
    row identity, which spreads evenly over the cluster however skewed the
    keys are.

    Columns: the raw columns, then reason.
    """
    ided = with_row_ids(raw)
    usable = ided.where(early_reason().isNull())
    order = strict_order() + [F.col("_row_file").asc(), F.col("_row_index").asc()]
    winners = keep_latest(strict_columns(usable, carry=["_row_file", "_row_index"]), "contract_id", order).select(
        "_row_file", "_row_index"
    )
    rejected = ided.join(winners, ["_row_file", "_row_index"], "left_anti")
    return rejected.select(*RAW_COLUMNS, F.coalesce(early_reason(), F.lit("superseded")).alias("reason"))
