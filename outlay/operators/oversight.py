"""Questions an auditor asks of the strict table.

How much of the budget was paid out, who finishes their contracts, which
budgets are out of line, what changed between two releases, which contracts
look like one project split up, and which ones mention given words.
"""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions import mean_from_sum
from outlay.schema import UNKNOWN_CONTRACTOR

EARTH_RADIUS_M = 6_371_000.0


def paid_vs_budget(df: DataFrame) -> DataFrame:
    """Contracts, budget, payments and the share paid per region and category.

    The share is that of the whole group, null when its budget is 0.
    """
    budget, paid = F.sum("budget").cast("double"), F.sum("amount_paid")
    return df.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("projects"),
        budget.alias("total_budget"),
        paid.alias("total_paid"),
        F.when(budget != 0, paid.cast("double") / budget).alias("paid_share"),
    )


def contractor_scorecard(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts won, completed and overdue per contractor, and the most under way at once.

    A contract is under way from its start to its completion date, both
    included.  Starts and ends are first counted per contractor and day, so the
    running count of even the largest contractor is no longer than the calendar.
    """
    late = (F.col("completion_date") < F.lit(as_of)) & ~F.col("status").isin("COMPLETED", "TERMINATED")
    totals = df.groupBy("contractor").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("budget").cast("double").alias("total_budget"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed"),
        F.count_if(late).alias("overdue"),
        F.coalesce(F.sum(F.when(late, F.col("budget"))).cast("double"), F.lit(0.0)).alias("overdue_budget"),
    )
    turns = F.array(
        F.struct(F.unix_date("start_date").alias("day"), F.lit(1).alias("change")),
        F.struct((F.unix_date("completion_date") + 1).alias("day"), F.lit(-1).alias("change")),
    )
    days = (
        df.where(F.col("start_date") <= F.col("completion_date"))
        .select("contractor", F.inline(turns))
        .groupBy("contractor", "day")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("contractor").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (
        days.select("contractor", "day", F.sum("change").over(so_far).alias("running"))
        .groupBy("contractor")
        .agg(F.max(F.struct("running", (-F.col("day")).alias("earliest"))).alias("peak"))
    )
    return totals.join(peaks, "contractor", "left").select(
        *totals.columns,
        F.coalesce("peak.running", F.lit(0)).cast("bigint").alias("peak_projects"),
        F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_date"),
    )


def exact_median(df: DataFrame, key: str, value: str, slots_per_unit: int = 64) -> DataFrame:
    """Exact median of a double column per key; the mean of the two middle values if even.

    Values are counted in narrow slots first.  The counts tell which slots hold
    the middle ranks, and only the distinct values of those slots are sorted, so
    a key with most of the rows is never sorted as a whole.

    Columns: key, median, rows.
    """
    counted = df.groupBy(key, F.floor(F.col(value) * slots_per_unit).alias("slot"), value).agg(
        F.count(F.lit(1)).alias("n")
    )
    of_key = Window.partitionBy(key)
    up_to_slot = of_key.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    lower, upper = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    middle = (
        counted.groupBy(key, "slot")
        .agg(F.sum("n").alias("in_slot"))
        .select(key, "slot", "in_slot", F.sum("in_slot").over(up_to_slot).alias("reached"),
                F.sum("in_slot").over(of_key).alias("rows"))
        .where((F.col("reached") >= lower) & (F.col("reached") - F.col("in_slot") < upper))
        .select(key, "slot", "rows", (F.col("reached") - F.col("in_slot")).alias("before"))
    )
    up_to_value = Window.partitionBy(key, "slot").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.join(middle, [key, "slot"]).withColumn("last", F.col("before") + F.sum("n").over(up_to_value))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("last") >= rank) & (F.col("last") - F.col("n") < rank), F.col(value)))

    return ranked.groupBy(key).agg(((at(lower) + at(upper)) / 2).alias("median"), F.max("rows").alias("rows"))


def budget_outliers(df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Contracts whose budget is far from what their category usually costs.

    The score is the robust z-score of the log budget: its distance from the
    category's median in units of the median absolute deviation.  Categories
    without any deviation have no outliers.
    """
    logs = df.where(F.col("budget") > 0).select(
        "contract_id", "category", "contractor", "region", "budget", F.log(F.col("budget").cast("double")).alias("x")
    )
    usual = exact_median(logs, "category", "x").select("category", F.col("median").alias("med"), F.col("rows").alias("peers"))
    apart = logs.join(usual, "category").withColumn("apart", F.abs(F.col("x") - F.col("med")))
    spread = exact_median(apart, "category", "apart").where(F.col("median") > 0)
    scored = apart.join(spread.select("category", F.col("median").alias("mad")), "category").withColumn(
        "score", F.lit(0.6745) * (F.col("x") - F.col("med")) / F.col("mad")
    )
    return scored.where(F.abs("score") > threshold).select(
        "contract_id", "category", "contractor", "region", "budget", "peers",
        F.exp("med").alias("typical_budget"), "score",
    )


def compare_releases(old: DataFrame, new: DataFrame, key: str = "contract_id") -> DataFrame:
    """Contracts added, removed or changed between two releases of the strict table.

    ``changed_columns`` names the differing columns of a changed contract in
    table order; two nulls are equal.
    """
    o, n = old.alias("o"), new.alias("n")
    values = [c for c in new.columns if c != key]
    differing = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in values]),
        lambda name: name.isNotNull(),
    )
    change = (
        F.when(F.col(f"o.{key}").isNull(), "added").when(F.col(f"n.{key}").isNull(), "removed").otherwise("changed")
    )
    both = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer").select(
        F.coalesce(f"o.{key}", f"n.{key}").alias(key),
        change.alias("change"),
        F.concat_ws(",", differing).alias("names"),
        F.col("o.budget").alias("old_budget"),
        F.col("n.budget").alias("new_budget"),
        F.col("o.status").alias("old_status"),
        F.col("n.status").alias("new_status"),
    )
    return both.where((F.col("change") != "changed") | (F.col("names") != "")).select(
        key, "change", F.when(F.col("change") == "changed", F.col("names")).alias("changed_columns"),
        "old_budget", "new_budget", "old_status", "new_status",
    )


def map_spending(shapes: DataFrame, df: DataFrame) -> DataFrame:
    """Contracts, budget and mean progress for every region and province feature of the map.

    A feature without a province covers its region.  A province feature covers
    the contracts of its region whose province is its name, or its name, a space
    and more (district offices); the longest fitting name wins.  Contracts are
    summed per province label first, and a label offers each of its beginnings
    to an equality join.
    """
    sums = [F.sum(c).alias(c) for c in ("projects", "budget", "progress")]
    labels = df.groupBy("region", "province").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("budget").alias("budget"),
        F.sum(F.col("progress").cast("decimal(38,6)")).alias("progress"),
    )
    province = F.col("province")
    spaces = F.filter(F.sequence(F.lit(1), F.char_length(province)), lambda i: F.substring(province, i, F.lit(1)) == " ")
    beginnings = F.array_append(F.transform(spaces, lambda i: F.substring(province, F.lit(1), i - 1)), province)
    named = shapes.where(F.col("prov").isNotNull()).select("region", "prov").distinct()
    fitting = (
        labels.where(F.char_length(province) > 0)
        .withColumn("prov", F.explode(beginnings))
        .join(named, ["region", "prov"])
        .groupBy("region", "province", "projects", "budget", "progress")
        .agg(F.max_by("prov", F.char_length("prov")).alias("prov"))
    )
    covered = (
        fitting.groupBy("region", "prov").agg(*sums)
        .unionByName(labels.groupBy("region").agg(*sums).withColumn("prov", F.lit(None).cast("string")))
        .withColumnsRenamed({"region": "of_region", "prov": "of_prov"})
    )
    on = (F.col("region") == F.col("of_region")) & F.col("prov").eqNullSafe(F.col("of_prov"))
    return shapes.select("region", "prov", "psgc").join(covered, on, "left").select(
        "region", "prov", "psgc",
        F.coalesce("projects", F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce(F.col("budget").cast("double"), F.lit(0.0)).alias("total_budget"),
        F.coalesce(mean_from_sum(F.col("progress"), F.col("projects")), F.lit(0.0)).alias("avg_progress"),
    )


def query_words(query: str) -> list[str]:
    """Distinct runs of letters or digits, in lower case."""
    spaced = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in query)
    return sorted({word.lower() for word in spaced.split()})


def word_counts(df: DataFrame, words: list[str], text: str = "description") -> DataFrame:
    """``df`` with the length of its text in words and how often each of ``words`` occurs.

    Texts without a word are left out.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)

    def times(word: str) -> Column:
        return F.size(F.filter("found", lambda w: w == word))

    counts = F.array(*[times(word) for word in words]).cast("array<int>")
    return (
        df.withColumn("found", found)
        .where(F.size("found") > 0)
        .withColumns({"length": F.size("found"), "hits": counts})
        .drop("found")
    )


def best_matches(counted: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``word_counts`` that match best by BM25 (k1 = 1.2, b = 0.75).

    The table is read once for its statistics, one row for each word of the
    query, and once for the scores.  Ties go to the larger budget, then the smaller contract id.
    """
    having = F.expr("transform(hits, h -> if(h > 0, 1, 0))")
    by_word = counted.select("length", F.posexplode(having).alias("word", "has")).groupBy("word").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("has").alias("having"), F.avg("length").alias("usual")
    )
    score = F.lit(0.0)
    for row in by_word.orderBy("word").collect():
        weight = math.log(1 + (row["texts"] - row["having"] + 0.5) / (row["having"] + 0.5))
        hits = F.col("hits")[row["word"]]
        score = score + weight * 2.2 * hits / (hits + 1.2 * (0.25 + 0.75 * F.col("length") / row["usual"]))
    order = [F.desc("score"), F.desc("budget"), F.asc("contract_id")]
    best = counted.withColumn("score", F.round(score, 6)).where(F.col("score") > 0).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "contract_id", "score", "description", "contractor", "region", "status", "budget",
    )


def split_contract_pairs(df: DataFrame, reach_m: float = 1000.0, days: int = 365) -> DataFrame:
    """Pairs of one contractor's contracts close to each other in place and time.

    Sites are points in space, cut into cubes twice as wide as the reach, and
    start dates into spans twice as long as ``days``.  One contract of a pair
    stands in its own cell, the other is offered to every cell it can reach (two
    per dimension), so each pair meets exactly once in an equality join.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = df.where(
        (F.col("contractor") != UNKNOWN_CONTRACTOR)
        & F.col("start_date").isNotNull()
        & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(
        "contract_id", "contractor", "budget", lat.alias("lat"), lon.alias("lon"),
        F.unix_date("start_date").alias("day"),
        (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    )
    # One metre more than the reach covers rounding in the coordinates.
    reaches = {"x": reach_m + 1, "y": reach_m + 1, "z": reach_m + 1, "day": days}
    cells = [f"{c}_cell" for c in reaches]
    home = placed.withColumns({f"{c}_cell": F.floor(F.col(c) / (2 * r)) for c, r in reaches.items()})
    near = placed
    for c, r in reaches.items():
        first, last = F.floor((F.col(c) - r) / (2 * r)), F.floor((F.col(c) + r) / (2 * r))
        near = near.withColumn(f"{c}_cell", F.explode(F.sequence(first, last)))
    a, b = home.alias("a"), near.alias("b")
    on = F.col("a.contract_id") < F.col("b.contract_id")
    for c in ["contractor", *cells]:
        on = on & (F.col(f"a.{c}") == F.col(f"b.{c}"))
    half = F.pow(F.sin((F.col("a.lat") - F.col("b.lat")) / 2), 2) + F.cos("a.lat") * F.cos("b.lat") * F.pow(
        F.sin((F.col("a.lon") - F.col("b.lon")) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    apart = F.abs(F.col("a.day") - F.col("b.day"))
    return a.join(b, on).where((distance <= reach_m) & (apart <= days)).select(
        F.col("a.contract_id").alias("contract_a"),
        F.col("b.contract_id").alias("contract_b"),
        F.col("a.contractor").alias("contractor"),
        F.round(distance).cast("int").alias("distance_m"),
        apart.cast("int").alias("days_apart"),
        (F.col("a.budget") + F.col("b.budget")).cast("double").alias("total_budget"),
    )
