"""Spending summaries over the light relation.

Budgets are summed in decimal arithmetic, so a total does not depend on how
rows are split across partitions, and then rounded half up to 2 places.  Each
grouping aggregates partially on the map side before its shuffle, so a label
that covers a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions import exact_mean, exact_sum
from outlay.schema import UNKNOWN


def _total_budget() -> Column:
    return F.round(exact_sum("budget"), 2).cast("double").alias("total_budget")


def _avg_progress() -> Column:
    """Mean of non-null progress, rounded half up to 1 place; null when none."""
    mean = exact_mean(exact_sum("progress"), F.count("progress"))
    return F.round(mean, 1).cast("double").alias("avg_progress")


def summary_totals(light: DataFrame) -> DataFrame:
    """Row count and unrounded budget sum (null on empty input)."""
    return light.agg(
        F.count(F.lit(1)).alias("total"),
        exact_sum("budget").cast("double").alias("budget"),
    )


def summary_by_category(light: DataFrame) -> DataFrame:
    """Count, rounded budget and mean progress per category, largest budget first."""
    return (
        light.groupBy(F.coalesce("category", F.lit(UNKNOWN)).alias("category"))
        .agg(F.count(F.lit(1)).alias("project_count"), _total_budget(), _avg_progress())
        .orderBy(F.desc("total_budget"), F.asc("category"))
    )


def summary_by_region(light: DataFrame) -> DataFrame:
    """Count and rounded budget per raw region label, largest budget first."""
    return (
        light.groupBy(F.coalesce("region", F.lit(UNKNOWN)).alias("region"))
        .agg(F.count(F.lit(1)).alias("project_count"), _total_budget())
        .orderBy(F.desc("total_budget"), F.asc("region"))
    )


def summary_by_year(light: DataFrame) -> DataFrame:
    """Count and rounded budget per non-null year, oldest first; gaps stay gaps."""
    return (
        light.where(F.col("infra_year").isNotNull())
        .groupBy(F.col("infra_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("project_count"), _total_budget())
        .orderBy("year")
    )


def summary_by_status(light: DataFrame) -> DataFrame:
    """Count and rounded budget per status, most frequent first."""
    return (
        light.groupBy(F.coalesce("status", F.lit(UNKNOWN)).alias("status"))
        .agg(F.count(F.lit(1)).alias("project_count"), _total_budget())
        .orderBy(F.desc("project_count"), F.asc("status"))
    )


def summary_top_contractors(light: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` contractors with the largest rounded budget; null contractors left out.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a
    merge of those few rows, so the contractor count never meets one task.
    """
    return (
        light.where(F.col("contractor").isNotNull())
        .groupBy("contractor")
        .agg(F.count(F.lit(1)).alias("project_count"), _total_budget())
        .orderBy(F.desc("total_budget"), F.asc("contractor"))
        .limit(n)
    )


def program_order() -> list[Column]:
    return [F.desc("total_budget"), F.asc("program_name"), F.asc("source_of_funds")]


def summary_by_program(strict: DataFrame) -> DataFrame:
    """Count and budget of the strict table per funding program and source of funds, largest first."""
    return (
        strict.groupBy("program_name", "source_of_funds")
        .agg(F.count(F.lit(1)).alias("project_count"), F.sum("budget").cast("double").alias("total_budget"))
        .orderBy(*program_order())
    )


# Summary names, in the order they are published.
SUMMARY_NAMES = ["by_category", "by_region", "by_year", "by_status", "top_contractors"]


def summary_groups(light: DataFrame) -> DataFrame:
    """Every summary grouping of the light relation from one scan and one shuffle.

    Grouping sets aggregate all five groupings and the grand total in the same
    pass.  ``summary`` names the grouping; ``position`` is not assigned yet.

    Columns: summary, label, year, project_count, total_budget, avg_progress.
    """
    keyed = light.select(
        F.coalesce("category", F.lit(UNKNOWN)).alias("g_category"),
        F.coalesce("region", F.lit(UNKNOWN)).alias("g_region"),
        F.col("infra_year").alias("g_year"),
        F.coalesce("status", F.lit(UNKNOWN)).alias("g_status"),
        F.col("contractor").alias("g_contractor"),
        "budget",
        "progress",
    )
    keys = ["g_category", "g_region", "g_year", "g_status", "g_contractor"]
    sets = [[F.col(k)] for k in keys] + [[]]
    grouped = keyed.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("project_count"),
        exact_sum("budget").alias("budget_sum"),
        exact_mean(exact_sum("progress"), F.count("progress")).alias("progress_avg"),
    )
    # grouping_id sets one bit per grouping column left out, first column highest.
    gid = {name: 31 ^ (1 << (4 - i)) for i, name in enumerate(SUMMARY_NAMES)}
    summary = F.lit("totals")
    for name, value in gid.items():
        summary = F.when(F.col("gid") == value, F.lit(name)).otherwise(summary)
    labelled = grouped.select(
        summary.alias("summary"),
        F.coalesce("g_category", "g_region", "g_status", "g_contractor").alias("label"),
        F.col("g_year").alias("year"),
        "project_count",
        F.when(F.col("gid") == 31, F.col("budget_sum").cast("double"))
        .otherwise(F.round("budget_sum", 2).cast("double"))
        .alias("total_budget"),
        F.when(F.col("gid") == gid["by_category"], F.round("progress_avg", 1).cast("double")).alias("avg_progress"),
    )
    return labelled.where(
        ~((F.col("summary") == "by_year") & F.col("year").isNull())
        & ~((F.col("summary") == "top_contractors") & F.col("label").isNull())
    )


def _rank_order() -> list[Column]:
    by_budget = F.col("summary").isin("by_category", "by_region", "top_contractors")
    return [
        F.when(by_budget, F.col("total_budget")).desc_nulls_last(),
        F.when(F.col("summary") == "by_status", F.col("project_count")).desc_nulls_last(),
        F.when(F.col("summary") == "by_year", F.col("year")).asc_nulls_last(),
        F.col("label").asc_nulls_last(),
    ]


def rank_summaries(groups: DataFrame, top_n: int = 50) -> DataFrame:
    """Assign ``position`` within each summary and keep the top ``top_n`` contractors.

    Label sets of the small summaries are ranked with a window per summary.
    Contractors are cut with a distributed top-n first, so only ``top_n`` rows
    ever reach the window that numbers them.
    """
    order = _rank_order()
    small = groups.where(F.col("summary") != "top_contractors")
    small = small.withColumn("position", F.row_number().over(Window.partitionBy("summary").orderBy(*order)))
    top = groups.where(F.col("summary") == "top_contractors").orderBy(*order).limit(top_n)
    top = top.withColumn("position", F.row_number().over(Window.partitionBy("summary").orderBy(*order)))
    return small.unionByName(top).withColumn("position", F.col("position").cast("int"))


def spending_summaries(light: DataFrame, top_n: int = 50) -> DataFrame:
    """All five ranked summaries and the totals row of the light relation.

    Columns: summary, label, year, project_count, total_budget, avg_progress, position.
    """
    return rank_summaries(summary_groups(light), top_n)
