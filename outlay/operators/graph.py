"""Contractor groups linked through joint-venture labels.

A joint-venture label such as ``A / B (JV)`` names several firms.  Firms named
in the same label are linked, and a group is a connected component of those
links (see ``components``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions import trim_spaces
from outlay.operators.components import connected_components
from outlay.sources.workspace import written

JV_SUFFIX = " (JV)"
JV_SEPARATOR = " / "


def firm_names(label: Column) -> Column:
    """Firm names in a contractor label, without repeats.

    A label ending in `` (JV)`` loses that ending and is split on `` / ``;
    each part is trimmed.  Any other label is a single name.
    """
    body = F.when(label.endswith(JV_SUFFIX), F.substring(label, F.lit(1), F.length(label) - len(JV_SUFFIX)))
    parts = F.split(body, JV_SEPARATOR, -1)
    trimmed = F.transform(parts, lambda p: trim_spaces(p))
    return F.when(label.endswith(JV_SUFFIX), F.array_distinct(trimmed)).otherwise(F.array(label))


def contractor_groups(df: DataFrame, col: str = "contractor") -> DataFrame:
    """One row per firm: its group name, group size and the projects naming it.

    The table is first reduced to its distinct contractor labels with their
    row counts (partial aggregation, so a label on a large share of the rows
    costs nothing extra) and that small table is written once; firms, links
    and project counts all come from it.  A joint project counts once for
    each partner.

    Columns: firm, group_name, group_size, projects.
    """
    labels = written(
        df.groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
        .select(firm_names(F.col("label")).alias("names"), "rows"),
        "contractor-labels",
    )
    projects = labels.select(F.explode("names").alias("name"), "rows").groupBy("name").agg(
        F.sum("rows").alias("projects")
    )
    joint = labels.where(F.size("names") > 1).select("names").distinct()
    edges = joint.select(F.col("names")[0].alias("src"), F.explode("names").alias("dst"))
    linked = connected_components(edges).withColumnsRenamed({"node": "name", "component": "group_name"})
    groups = written(
        projects.join(linked, "name", "left").withColumn("group_name", F.coalesce("group_name", "name")),
        "contractor-groups",
    )
    sizes = groups.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        groups.join(sizes, "group_name")
        .select(F.col("name").alias("firm"), "group_name", F.col("group_size").cast("bigint"),
                F.col("projects").cast("bigint"))
    )
