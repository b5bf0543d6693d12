"""Running spending by raw category over raw contract files arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions import exact_mean
from outlay.operators.cleaning import normalize_projects
from outlay.schema import RAW_SCHEMA, UNKNOWN
from outlay.sources import publish


def category_totals(light: DataFrame) -> DataFrame:
    """Running sums per category; their final form is computed per batch."""
    return light.groupBy(F.coalesce("category", F.lit(UNKNOWN)).alias("category")).agg(
        F.count(F.lit(1)).alias("project_count"),
        F.sum(F.col("budget").cast("decimal(38,6)")).alias("budget_sum"),
        F.sum(F.col("progress").cast("decimal(38,6)")).alias("progress_sum"),
        F.count("progress").alias("progress_n"),
    )


def finish_category_totals(totals: DataFrame) -> DataFrame:
    """category, project_count, total_budget (2 places), avg_progress (1 place)."""
    return totals.select(
        "category",
        "project_count",
        F.round("budget_sum", 2).cast("double").alias("total_budget"),
        F.round(exact_mean(F.col("progress_sum"), F.col("progress_n")), 1).cast("double").alias("avg_progress"),
    )


def stream_spend_by_category(spark: SparkSession, source: str, target: str, checkpoint: str,
                             files_per_batch: int = 1, once: bool = True):
    """Aggregate arriving raw files by category and publish the totals after each batch.

    The light clean is a per-row projection, so it runs on the stream
    directly; every row counts, repeats included.  Running sums live in the
    stream's state store (one row per category) and are checkpointed with the
    progress, so a restart neither loses nor doubles rows.  Each batch
    publishes the complete, small result table as a new version of ``target``.
    """
    rows = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    totals = category_totals(normalize_projects(rows))

    def publish_totals(batch: DataFrame, batch_id: int) -> None:
        publish(finish_category_totals(batch), target)

    writer = (
        totals.writeStream.outputMode("complete").foreachBatch(publish_totals).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
