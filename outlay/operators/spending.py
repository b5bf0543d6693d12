"""Spending seen from several sides: kinds of works, years, markets, durations and places.

Every function takes the strict table.  Money is summed exactly as decimal and
returned as double.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlay.functions import exact_sum, mean_from_sum
from outlay.schema import UNKNOWN_CONTRACTOR
from outlay.sources import publish, read_published
from outlay.sources.workspace import written

#: Works by a word of their category; the first that fits counts.
WORKS = {"ROAD": "Roads", "BRIDGE": "Bridges", "FLOOD": "Flood Control", "BUILDING": "Buildings"}
OTHER = "Other"
#: Deepest level of the map, and contracts from which a tile is split.
DEEPEST, CROWDED = 18, 500
#: Log2 of the entries of a contractor summary: exact below that many contractors, about 1% off above.
ENTRIES = 14


def budget_total() -> Column:
    return F.sum("budget").cast("double").alias("total_budget")


def works_group(category: Column) -> Column:
    """The kind of works a category label belongs to."""
    words = iter(WORKS.items())
    word, name = next(words)
    group = F.when(F.contains(category, F.lit(word)), name)
    for word, name in words:
        group = group.when(F.contains(category, F.lit(word)), name)
    return group.otherwise(OTHER)


def works_group_spending(df: DataFrame) -> DataFrame:
    """Spending per region and kind of works, with its share of the region's budget."""
    groups = df.groupBy("region", works_group(F.col("category")).alias("works_group")).agg(
        F.count_distinct("category").alias("categories"), F.count(F.lit(1)).alias("projects"), budget_total(),
        mean_from_sum(exact_sum("progress"), F.count("progress")).alias("avg_progress"), F.sum("budget").alias("b"),
    )
    region = F.sum("b").over(Window.partitionBy("region")).cast("double")
    return groups.withColumn("region_share", F.when(region != 0, F.col("total_budget") / region)).drop("b")


def category_trend(df: DataFrame, last_year: int, years: int, top: int = 10) -> DataFrame:
    """Spending per year on the ``top`` largest categories of these years, and on all others together."""
    first_year = last_year - years + 1
    cells = written(
        df.where(F.col("infra_year").between(first_year, last_year)).groupBy("category", "infra_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("budget").alias("b")), "category-years",
    )
    largest = cells.groupBy("category").agg(F.sum("b").alias("b")).orderBy(F.desc("b"), "category").limit(top)
    ranks = largest.select("category", F.row_number().over(Window.orderBy(F.desc("b"), "category")).alias("position"))
    ranks = written(ranks, "largest-categories")
    shown = ranks.unionByName(df.sparkSession.createDataFrame([(OTHER, top + 1)], ranks.schema))
    every = shown.withColumn("infra_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    found = cells.join(ranks, "category", "left").groupBy(F.coalesce("position", F.lit(top + 1)).alias("position"), "infra_year").agg(
        F.sum("n").alias("n"), F.sum("b").alias("b")
    )
    return every.join(found, ["position", "infra_year"], "left").select(
        "category", "infra_year", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce(F.col("b").cast("double"), F.lit(0.0)).alias("total_budget"),
    )


def market_concentration(df: DataFrame) -> DataFrame:
    """Contractors' shares of each market, a region and a category, and the sum of their squares."""
    shares = df.where(F.col("contractor") != UNKNOWN_CONTRACTOR).groupBy("region", "category", "contractor").agg(
        F.count(F.lit(1)).alias("n"), F.sum("budget").alias("b")
    )
    first = F.min(F.struct((-F.col("b")).alias("b"), "contractor"))
    markets = shares.groupBy("region", "category").agg(
        F.sum("n").alias("projects"), F.count(F.lit(1)).alias("contractors"), F.sum("b").cast("double").alias("total_budget"),
        first.alias("first"), F.sum(F.col("b").cast("double") * F.col("b").cast("double")).alias("squares"),
    )
    total = F.nullif("total_budget", F.lit(0.0))
    return markets.select(
        "region", "category", "projects", "contractors", "total_budget", F.col("first.contractor").alias("top_contractor"),
        (-F.col("first.b").cast("double") / total).alias("top_share"), (F.col("squares") / total / total).alias("concentration"),
    )


def completion_times(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Days after which a quarter, half and three quarters of each category's works are complete.

    Works under way count for as long as they have lasted by ``as_of`` (the
    Kaplan-Meier estimate).  Terminated works and impossible dates are left out.
    """
    done, day = F.col("status") == "COMPLETED", F.lit(as_of)
    valid = (F.col("start_date") < day) & (F.col("status") != "TERMINATED") & (~done | (F.col("completion_date") >= F.col("start_date")))
    finished = done & (F.col("completion_date") < day)
    days = df.where(valid).groupBy("category", F.datediff(F.when(finished, F.col("completion_date")).otherwise(day), "start_date").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(finished).alias("f")
    )
    # One row per category and day, so a window holds as many rows as works can last days.
    longest_first = Window.partitionBy("category").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("category").orderBy("days")
    still_open = days.withColumn("at_risk", F.sum("n").over(longest_first)).withColumn(
        "still_open", F.round(F.product(1 - F.col("f") / F.col("at_risk")).over(shortest_first), 9)
    )
    reached = [F.min(F.when(F.col("still_open") <= 1 - p / 100, F.col("days"))).alias(f"days_{p}") for p in (25, 50, 75)]
    return still_open.groupBy("category").agg(F.sum("n").alias("projects"), F.sum("f").alias("finished"), *reached)


def best_stretches(series: list[int], least: int, share: Fraction) -> list[int]:
    """Starts of the stretches that cut a series at the lowest cost.

    The cost is the sum of squared differences from each stretch's mean, plus
    ``share`` of the same sum for the uncut series for every cut.  Of equal
    costs the one with fewer cuts counts, then the one that cuts earlier.
    """
    size = len(series)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    spread = lambda i, j: squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i)
    penalty = share * spread(0, size)
    best: list[tuple | None] = [(0, 0, ())] + [None] * size
    for end in range(least, size + 1):
        ways = (
            (best[i][0] + spread(i, end) + (penalty if i else 0), best[i][1] + 1, (*best[i][2], i))
            for i in range(end - least + 1) if best[i]
        )
        best[end] = min(ways, default=None)
    return list(best[size][2]) if best[size] else [0]


def spending_breaks(df: DataFrame, first_day: dt.date, last_day: dt.date, least: int = 12, share: str = "0.05") -> DataFrame:
    """Stretches of at least ``least`` months with a level of spending of their own, per region.

    A region's series has one number per month, so a group is as small as the
    calendar.  Costs are compared exactly.
    """
    months = (last_day.year - first_day.year) * 12 + last_day.month - first_day.month + 1
    month = (F.year("start_date") - first_day.year) * 12 + F.month("start_date") - first_day.month
    sums = df.where(F.col("start_date").between(first_day, last_day)).groupBy("region", month.alias("month")).agg(
        (F.sum("budget") * 100).cast("decimal(38,0)").alias("cents")
    )

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        series = [0] * months
        for at, cents in zip(rows["month"], rows["cents"]):
            series[at] = int(cents)
        starts = best_stretches(series, least, Fraction(share))
        day = lambda at: dt.date(first_day.year + (first_day.month - 1 + at) // 12, (first_day.month - 1 + at) % 12 + 1, 1)
        return pd.DataFrame([
            (rows["region"].iloc[0], day(a), day(b - 1), float(Fraction(sum(series[a:b]), 100 * (b - a))))
            for a, b in zip(starts, [*starts[1:], months])
        ], columns=["region", "from_month", "to_month", "monthly_budget"])

    return sums.groupBy("region").applyInPandas(cut, "region string, from_month date, to_month date, monthly_budget double")


def map_tiles(df: DataFrame, deepest: int = DEEPEST, crowded: int = CROWDED) -> DataFrame:
    """Contracts and budget per tile of a web map; tiles with more than ``crowded`` contracts are split.

    Contracts are first summed up per tile of the deepest level.  Every tile of a
    higher level is made of these, so no level reads the contracts again.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    sites = df.where(lat.between(-85, 85) & (lon >= -180) & (lon < 180) & ~((lat == 0) & (lon == 0)))
    # The formula loses digits below zero, and the map is symmetrical.
    north = F.asinh(F.tan(F.radians(F.abs(lat)))) * F.signum(lat)
    place = lambda share: F.floor(share * 2**deepest).cast("bigint")
    fine = sites.groupBy(place((lon + 180) / 360).alias("x"), place((1 - north / F.pi()) / 2).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("budget").alias("b")
    )
    up = lambda c: F.expr(f"shiftright({c}, {deepest} - level)").alias(c)
    levels = fine.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).select("level", up("x"), up("y"), "n", "b")
    tiles = written(levels.groupBy("level", "x", "y").agg(F.sum("n").alias("projects"), F.sum("b").cast("double").alias("total_budget")), "tiles")
    split = tiles.withColumn("is_split", (F.col("projects") > crowded) & (F.col("level") < deepest))
    parents = split.where("is_split").select((F.col("level") + 1).alias("level"), F.col("x").alias("px"), F.col("y").alias("py"))
    parts = split.withColumns({"px": F.shiftright("x", 1), "py": F.shiftright("y", 1)}).join(parents, ["level", "px", "py"], "left_semi")
    return split.where("level = 0").unionByName(parts.drop("px", "py"))


def add_contractors(df: DataFrame, target: str) -> None:
    """Take the contractors of ``df`` into the stored summary of each region at ``target``.

    A summary is a theta sketch of bounded size.  Contractors that are in it already
    change nothing, so contracts can be added again.
    """
    new = df.where(F.col("contractor") != UNKNOWN_CONTRACTOR).groupBy("region").agg(F.theta_sketch_agg("contractor", ENTRIES).alias("contractors"))
    try:
        stored = read_published(df.sparkSession, target)
    except FileNotFoundError:
        stored = new.limit(0)
    both = stored.unionByName(new).groupBy("region").agg(F.theta_union_agg("contractors", ENTRIES).alias("contractors"))
    publish(both, target)


def shared_contractors(spark: SparkSession, target: str) -> DataFrame:
    """How many contractors work in both, and in either, of any two regions, from the stored summaries alone."""
    a = read_published(spark, target).toDF("region_a", "a")
    b = read_published(spark, target).toDF("region_b", "b")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    pairs = a.join(b, F.col("region_a") < F.col("region_b")).select(
        "region_a", "region_b", size(F.theta_intersection("a", "b")).alias("shared"), size(F.theta_union("a", "b", ENTRIES)).alias("either")
    )
    return pairs.withColumn("shared", F.least("shared", "either"))
