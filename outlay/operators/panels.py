"""Dashboard panels precomputed for every region or filter at once.

Instead of answering one filter at a time, these jobs compute the panel for
all values of the filter in one aggregation, so a dashboard can serve any
selection by lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions import mean_from_sum
from outlay.operators.drilldown import MILLION


def global_filter_kpis(df: DataFrame) -> DataFrame:
    """KPI row for each region, category, pair, and all (null means all).

    ``cube`` aggregates every combination in one pass; clean labels are never
    null, so a null in the output always means "all".
    """
    return df.cube("region", "category").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("budget").cast("double").alias("budget"),
        mean_from_sum(F.sum(F.col("progress").cast("decimal(38,6)")), F.count("progress")).alias("progress"),
    )


def spend_by_region_year(df: DataFrame) -> DataFrame:
    """Rows and budget per (region, year); null years left out."""
    return (
        df.where(F.col("infra_year").isNotNull())
        .groupBy("region", "infra_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("budget").cast("double").alias("total_budget"))
    )


def top_per_region(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The ``n`` labels of ``col`` with the largest budget within each region.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per region on the
    map side, so a region dominated by one contractor stays cheap.

    Columns: region, <col>, rank, n, total_budget.
    """
    grouped = df.groupBy("region", col).agg(
        F.count(F.lit(1)).alias("n"), F.sum("budget").alias("budget_sum")
    )
    w = Window.partitionBy("region").orderBy(F.desc("budget_sum"), F.asc(col))
    return (
        grouped.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("region", col, F.col("rank").cast("int"), "n", F.col("budget_sum").cast("double").alias("total_budget"))
    )


def region_coverage(dim: DataFrame, df: DataFrame, key: str = "region", max_dim_rows: int = 100_000) -> DataFrame:
    """Flag each dimension row by whether its exact key occurs in ``df``.

    The dimension (map features) is the small side: after checking its row
    count it is broadcast into a semi-join with the table, so the table is
    scanned once without a shuffle and only matching keys come back.
    Beyond ``max_dim_rows`` both sides shuffle on the key instead.
    """
    keys = dim.select(key).distinct()
    small = keys.count() <= max_dim_rows
    side = F.broadcast(keys) if small else keys
    present = df.select(key).join(side, key, "left_semi").distinct().withColumn("has_data", F.lit(True))
    present = F.broadcast(present) if small else present
    return dim.join(present, key, "left").withColumn("has_data", F.coalesce("has_data", F.lit(False))).select(
        *dim.columns, "has_data"
    )


def dashboard_options(df: DataFrame) -> DataFrame:
    """What the dashboard loads before any filter, as (kind, value, detail, position).

    Kinds: ``column`` (name, Spark type, order), ``region`` and ``category``
    (distinct labels ranked in code-point order) and ``budget_ceiling`` (the
    largest budget in millions rounded up; 1000 on an empty table).  The two
    label lists and the ceiling come from one grouping-set aggregation, so
    the table is scanned once.
    """
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [("column", f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)],
        "kind string, value string, detail string, position int",
    )
    grouped = df.groupingSets([["region"], ["category"], []], "region", "category").agg(
        F.grouping_id().alias("gid"), F.max("budget").alias("top")
    )
    labels = grouped.where(F.col("gid") != 3).select(
        F.when(F.col("gid") == 1, F.lit("region")).otherwise(F.lit("category")).alias("kind"),
        F.coalesce("region", "category").alias("value"),
    )
    ranked = labels.select(
        "kind", "value", F.lit(None).cast("string").alias("detail"),
        F.row_number().over(Window.partitionBy("kind").orderBy("value")).cast("int").alias("position"),
    )
    # The grand-total set is missing on an empty table; the default applies then.
    ceiling = grouped.where(F.col("gid") == 3).select(F.col("top")).unionByName(
        spark.range(1).select(F.lit(None).cast(df.schema["budget"].dataType).alias("top"))
    ).agg(
        F.coalesce(F.ceil(F.max("top") / F.lit(MILLION)).cast("int"), F.lit(1000)).cast("string").alias("value")
    ).select(
        F.lit("budget_ceiling").alias("kind"), "value", F.lit(None).cast("string").alias("detail"),
        F.lit(1).alias("position"),
    )
    return columns.unionByName(ranked).unionByName(ceiling)
