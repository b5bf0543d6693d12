"""Mapping misspelt labels to the usual spelling.

Two labels are one edit apart if one becomes the other by inserting, deleting or
replacing a single character.  Such labels share a text once a character is
deleted, so labels meet by these shorter texts and are never compared pair by
pair: within each meeting only the most frequent label matters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.sources.workspace import written

#: A label corrects another if it has at least this many times as many rows.
TIMES = 10


def label_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Rows and budget of every distinct label: ``kind`` (the column), ``label``, ``projects``, ``total_budget``.

    ``columns`` maps each label column to its placeholder for missing values,
    which is left out.
    """
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("label")) for c in columns]))
    placeholder = F.lit(False)
    for column, missing in columns.items():
        placeholder = placeholder | ((F.col("kind") == column) & (F.col("label") == missing))
    return (
        df.select("budget", labels.alias("l")).select("l.kind", "l.label", "budget")
        .where(F.col("label").isNotNull() & ~placeholder)
        .groupBy("kind", "label").agg(F.count(F.lit(1)).alias("projects"), F.sum("budget").alias("budget_sum"))
        .select("kind", "label", "projects", F.col("budget_sum").cast("double").alias("total_budget"))
    )


def meetings(label: Column) -> Column:
    """The texts under which a label meets all labels one edit apart.

    ``place`` 0 is for labels of different length: the shorter one is ``whole``
    there.  Other places are for labels that differ in that character only.
    """
    without = lambda i: F.concat(F.substring(label, F.lit(1), i - 1), F.substring(label, i + 1, F.length(label)))
    places = F.when(F.length(label) > 0, F.sequence(F.lit(1), F.length(label))).otherwise(F.array().cast("array<int>"))
    entry = lambda text, place, whole: F.struct(text.alias("text"), place.cast("int").alias("place"), F.lit(whole).alias("whole"))
    return F.concat(
        F.array(entry(label, F.lit(0), True)),
        F.array_distinct(F.transform(places, lambda i: entry(without(i), F.lit(0), False))),
        F.transform(places, lambda i: entry(without(i), i, False)),
    )


def corrections(labels: DataFrame, times: int = TIMES) -> DataFrame:
    """``kind``, ``label`` and ``better``: the most frequent label that corrects it, then the smallest.

    Labels that none corrects are absent.
    """
    met = labels.select("kind", "label", "projects", F.explode(meetings(F.col("label"))).alias("m"))
    # Labels are distinct, so only so many meet under one text as there are characters to insert.
    group = Window.partitionBy("kind", "m.text", "m.place")
    rank = F.struct((-F.col("projects")).alias("rarity"), F.col("label"))
    best = lambda whole: F.min(F.when(F.col("m.whole") == whole, rank)).over(group)
    other = F.when((F.col("m.place") == 0) & ~F.col("m.whole"), best(True)).otherwise(best(False))
    found = met.withColumn("other", other).where(-F.col("other.rarity") >= times * F.col("projects"))
    return found.groupBy("kind", "label").agg(F.min("other")["label"].alias("better"))


def merge_label_variants(labels: DataFrame, times: int = TIMES) -> DataFrame:
    """Add ``merged_label`` to the distinct labels of ``label_counts``.

    From each label the way goes to the one that corrects it, and on until none
    does.  Every step multiplies the number of rows by ``times`` or more, so ways
    are short; each round here doubles the steps taken.
    """
    labels = written(labels, "labels")
    ways = written(corrections(labels, times), "corrections")
    while True:
        further = ways.select("kind", F.col("label").alias("better"), F.col("better").alias("best"))
        longer = written(ways.join(further, ["kind", "better"], "left").select(
            "kind", "label", F.coalesce("best", "better").alias("better"), F.col("best").isNotNull().alias("moved")
        ), "corrections")
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return labels.join(ways, ["kind", "label"], "left").select(
        "kind", "label", F.coalesce("better", "label").alias("merged_label"), "projects", "total_budget"
    )
