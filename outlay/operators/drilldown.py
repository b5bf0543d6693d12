"""Dashboard drill-down over the published strict table.

A filter state selects rows by exact region and category labels (``None``
means all) and, in local scope only, by inclusive budget and progress ranges
and an optional earliest start date.  The panels are a KPI row (count, budget
sum, mean progress; zeros when nothing matches) and four breakdowns: top
categories by budget, budget per year, count per status and top contractors
by budget.  Money is summed exactly as decimal and returned as double.

``drill_panels`` answers one filter state with one aggregation;
``answer_requests`` answers a whole log of filter states at once: global
requests from a rolled-up cube of the table, local ones from portions of the table
that many filters search together.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions import mean_from_sum

# Panels cut to their largest entries, and how many entries they keep.
TOP_PANELS = {"category": 10, "contractor": 10}
MILLION = 1_000_000


@dataclass(frozen=True)
class DrillFilter:
    """One dashboard filter state.

    ``region`` and ``category`` are exact labels or ``None`` for all.  The
    ranges and ``date_from`` apply only when ``scope == "local"``; budgets are
    in millions and ``budget_hi_m=None`` means no upper bound (the slider's
    ceiling covers every budget).
    """

    scope: str = "global"
    region: str | None = None
    category: str | None = None
    budget_lo_m: float = 0.0
    budget_hi_m: float | None = None
    progress_lo: float = 0.0
    progress_hi: float = 100.0
    date_from: dt.date | None = None

    @property
    def is_local(self) -> bool:
        return self.scope == "local"


def millions(c: Column) -> Column:
    """A bound given in millions as an exact decimal amount."""
    return c.cast("decimal(24,6)") * F.lit(MILLION).cast("decimal(7,0)")


def label_condition(region: str | Column | None, category: str | Column | None) -> Column:
    """Exact equality on region and category; a None label adds no condition."""
    cond = F.lit(True)
    if region is not None:
        cond = cond & (F.col("region") == (region if isinstance(region, Column) else F.lit(region)))
    if category is not None:
        cond = cond & (F.col("category") == (category if isinstance(category, Column) else F.lit(category)))
    return cond


def range_condition(budget_lo_m, budget_hi_m, progress_lo, progress_hi, date_from) -> Column:
    """Inclusive budget and progress ranges and an optional earliest start date.

    Arguments are Python values or Columns.  A reversed range matches nothing
    and a null start date fails any date bound.
    """
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    cond = F.col("budget") >= millions(lit(float(budget_lo_m)) if not isinstance(budget_lo_m, Column) else budget_lo_m)
    if budget_hi_m is not None:
        hi = budget_hi_m if isinstance(budget_hi_m, Column) else F.lit(float(budget_hi_m))
        cond = cond & (F.col("budget") <= millions(hi))
    cond = cond & (F.col("progress") >= lit(progress_lo)) & (F.col("progress") <= lit(progress_hi))
    if isinstance(date_from, Column):
        # A null bound in a request column means no bound.
        cond = cond & (date_from.isNull() | F.coalesce(F.col("start_date") >= date_from, F.lit(False)))
    elif date_from is not None:
        cond = cond & F.coalesce(F.col("start_date") >= F.lit(date_from), F.lit(False))
    return cond


def filter_condition(f: DrillFilter) -> Column:
    """The whole condition of a filter state: labels always, ranges in local scope only."""
    cond = label_condition(f.region, f.category)
    if f.is_local:
        cond = cond & range_condition(f.budget_lo_m, f.budget_hi_m, f.progress_lo, f.progress_hi, f.date_from)
    return cond


def filter_global(df: DataFrame, region: str | None = None, category: str | None = None) -> DataFrame:
    """Rows whose region and category equal the given labels exactly."""
    return df.where(label_condition(region, category))


def filter_local(df: DataFrame, f: DrillFilter) -> DataFrame:
    """Rows matching the labels, both ranges and the date bound, whatever the scope."""
    return df.where(
        label_condition(f.region, f.category)
        & range_condition(f.budget_lo_m, f.budget_hi_m, f.progress_lo, f.progress_hi, f.date_from)
    )


def apply_filter(df: DataFrame, f: DrillFilter) -> DataFrame:
    """Rows selected by a filter state."""
    return df.where(filter_condition(f))


def _money_sum() -> Column:
    return F.sum("budget")


def _progress_sum() -> Column:
    return F.sum(F.col("progress").cast("decimal(38,6)"))


def drill_kpis(df: DataFrame, f: DrillFilter) -> DataFrame:
    """Exactly one row: projects, budget and mean progress; zeros when nothing matches."""
    return apply_filter(df, f).agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(_money_sum().cast("double"), F.lit(0.0)).alias("budget"),
        F.coalesce(mean_from_sum(_progress_sum(), F.count("progress")), F.lit(0.0)).alias("progress"),
    )


def _top(df: DataFrame, col: str, n: int) -> DataFrame:
    return (
        df.groupBy(col)
        .agg(_money_sum().cast("double").alias("total_budget"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("total_budget"), F.asc(col))
        .limit(n)
    )


def drill_top_categories(df: DataFrame, f: DrillFilter, n: int = 10) -> DataFrame:
    """The ``n`` categories with the largest budget under the filter."""
    return _top(apply_filter(df, f), "category", n).select("category", "total_budget", "n")


def drill_top_contractors(df: DataFrame, f: DrillFilter, n: int = 10) -> DataFrame:
    """The ``n`` contractors with the largest budget, the placeholder label included."""
    return _top(apply_filter(df, f), "contractor", n).select("contractor", "total_budget")


def drill_by_year(df: DataFrame, f: DrillFilter) -> DataFrame:
    """Budget per non-null year under the filter, oldest first."""
    return (
        apply_filter(df, f)
        .where(F.col("infra_year").isNotNull())
        .groupBy(F.col("infra_year").alias("year"))
        .agg(_money_sum().cast("double").alias("total_budget"))
        .orderBy("year")
    )


def drill_by_status(df: DataFrame, f: DrillFilter) -> DataFrame:
    """Row count per status under the filter, most frequent first."""
    return apply_filter(df, f).groupBy("status").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("status"))


def budget_ceiling(df: DataFrame, unit: int = MILLION, default: int = 1000) -> DataFrame:
    """Largest budget in ``unit``s rounded up, as int; ``default`` on an empty table."""
    return df.agg(
        F.coalesce(F.ceil(F.max("budget") / F.lit(unit)).cast("int"), F.lit(default)).alias("m")
    )


def facet_values(df: DataFrame, cols: list[str] = ("region", "category")) -> DataFrame:
    """Sorted distinct values of each filter column over the unfiltered table.

    One grouping-set aggregation finds the distinct values of every column in
    a single scan; ``position`` ranks a value within its facet in code-point
    order.
    """
    cols = list(cols)
    grouped = df.groupingSets([[c] for c in cols], *cols).agg(F.grouping_id().alias("gid"))
    # In the set that keeps column i, every other column's grouping bit is set.
    full = (1 << len(cols)) - 1
    facet = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, c in enumerate(cols):
        keeps = F.col("gid") == (full ^ (1 << (len(cols) - 1 - i)))
        facet = F.when(keeps, F.lit(c)).otherwise(facet)
        value = F.when(keeps, F.col(c).cast("string")).otherwise(value)
    facets = grouped.select(facet.alias("facet"), value.alias("value"))
    w = Window.partitionBy("facet").orderBy(F.col("value").asc_nulls_last())
    return facets.withColumn("position", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# Panels in long form


def _panel_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate ``rows`` per ``keys`` and per panel label in one pass.

    Grouping sets produce, for each combination of ``keys``, the KPI cell and
    one cell per category, year, status and contractor.  Every aggregate is
    partial on the map side.  A ``w`` column weights rows: a row of weight 0
    carries only its keys, so a key with no real rows still gets its KPI cell
    (with n = 0) and breakdown cells with n = 0 are dropped later.

    Columns: *keys, panel, label, n, budget_sum, progress_sum.
    """
    dims = ["d_category", "d_year", "d_status", "d_contractor"]
    weight = F.col("w") if "w" in rows.columns else F.lit(1)
    prepared = rows.select(
        *keys,
        F.col("category").alias("d_category"),
        F.col("infra_year").cast("string").alias("d_year"),
        F.col("status").alias("d_status"),
        F.col("contractor").alias("d_contractor"),
        "budget",
        "progress",
        weight.cast("bigint").alias("w"),
    )
    key_cols = [F.col(k) for k in keys]
    sets = [key_cols + [F.col(d)] for d in dims] + [key_cols]
    grouped = prepared.groupingSets(sets, *keys, *dims).agg(
        (F.grouping_id().bitwiseAND(F.lit(15))).alias("gid"),
        F.sum("w").alias("n"),
        _money_sum().alias("budget_sum"),
        _progress_sum().alias("progress_sum"),
    )
    # The low four bits of grouping_id belong to the dimensions (keys are in
    # every set): a breakdown set keeps exactly one of them clear.
    panel = F.lit("kpi")
    for i, name in enumerate(["category", "year", "status", "contractor"]):
        panel = F.when(F.col("gid") == (15 ^ (1 << (3 - i))), F.lit(name)).otherwise(panel)
    cells = grouped.select(
        *keys,
        panel.alias("panel"),
        F.coalesce(*[F.col(d) for d in dims]).alias("label"),
        "n",
        "budget_sum",
        "progress_sum",
    )
    return cells.where(~((F.col("panel") == "year") & F.col("label").isNull()))


def _rank_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Number every panel's cells in one window and keep what each panel shows.

    The top-n panels are cut first, by a window that holds each cell of the others
    alone: a plain limit on its row number lets Spark cut before the shuffle too.
    Order within a panel: budget descending for the top-n panels, year
    ascending, count descending for statuses; ties by label.  The KPI cell is
    alone in its panel.  Breakdown cells with no real rows are dropped, and
    the KPI of such a key becomes zeros.

    Columns: *keys, panel, label, position, n, total_budget, avg_progress.
    """
    top = F.col("panel").isin(*TOP_PANELS)
    alone = F.when(~top, F.col("label"))
    largest = Window.partitionBy(*keys, "panel", alone).orderBy(F.desc_nulls_last("budget_sum"), F.asc_nulls_last("label"))
    cells = cells.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= max(TOP_PANELS.values()))
    order = [
        F.when(top, F.col("budget_sum")).desc_nulls_last(),
        F.when(F.col("panel") == "status", F.col("n")).desc_nulls_last(),
        F.when(F.col("panel") == "year", F.col("label").cast("int")).asc_nulls_last(),
        F.col("label").asc_nulls_last(),
    ]
    ranked = cells.withColumn("position", F.row_number().over(Window.partitionBy(*keys, "panel").orderBy(*order)))
    is_kpi = F.col("panel") == "kpi"
    return ranked.where(is_kpi | (F.col("n") > 0)).select(
        *keys,
        "panel",
        F.when(is_kpi, F.lit(None).cast("string")).otherwise(F.col("label")).alias("label"),
        F.col("position").cast("int").alias("position"),
        F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.col("budget_sum").cast("double"), F.lit(0.0)).alias("total_budget"),
        F.when(is_kpi, F.coalesce(mean_from_sum(F.col("progress_sum"), F.col("n")), F.lit(0.0))).alias("avg_progress"),
    )


def _placeholders(keys: DataFrame) -> DataFrame:
    """Zero-weight rows, one per key row, so every key gets a KPI cell."""
    return keys.select(
        "*",
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("int").alias("infra_year"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("contractor"),
        F.lit(None).cast("decimal(18,2)").alias("budget"),
        F.lit(None).cast("double").alias("progress"),
        F.lit(0).alias("w"),
    )


def drill_panels(df: DataFrame, f: DrillFilter) -> DataFrame:
    """KPI row and the four breakdowns for one filter state, in long form.

    Columns: panel, label, position, n, total_budget, avg_progress.  The KPI
    row (label null, position 1) is always present, with zeros when nothing
    matches.
    """
    cols = ["category", "infra_year", "status", "contractor", "budget", "progress"]
    rows = apply_filter(df, f).select(*cols, F.lit(1).alias("w"))
    placeholder = _placeholders(df.sparkSession.range(1).select()).select(*cols, "w")
    return _rank_cells(_panel_cells(rows.unionByName(placeholder), []), [])


# ---------------------------------------------------------------------------
# Many filter states at once

ALL_KEYS = ["f_region", "f_category"]


def _open_labels(fine: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Cells of every region and category, plus their sums with either or both left open (null).

    All cells of a label are brought together first, so the open ones are summed
    where they arise and only the given cells are shuffled.
    """
    kept = [*keys, "panel", "label"]
    region, category = ([F.col(c), F.lit(None).cast("string")] for c in ALL_KEYS)
    opened = F.array(*[F.struct(F.lit(2 * i + j).alias("open"), r.alias(ALL_KEYS[0]), c.alias(ALL_KEYS[1]))
                       for i, r in enumerate(region) for j, c in enumerate(category)])
    placed = fine.repartition("panel", "label").select(*kept, "n", "budget_sum", "progress_sum", F.inline(opened))
    return placed.groupBy("open", *ALL_KEYS, *kept).agg(
        F.sum("n").alias("n"), F.sum("budget_sum").alias("budget_sum"), F.sum("progress_sum").alias("progress_sum")
    ).drop("open")


def drill_cube(df: DataFrame) -> DataFrame:
    """Panels for every global filter: each region, category, pair, and all.

    Rows are aggregated once per (region, category, panel, label); the four
    ways of leaving region or category open are then rolled up from those
    cells, so that fourfold expansion touches aggregated cells, not rows.
    ``f_region`` / ``f_category`` null means the filter leaves that label open.

    Columns: f_region, f_category, panel, label, position, n, total_budget, avg_progress.
    """
    fine = _panel_cells(
        df.withColumn("f_region", F.col("region")).withColumn("f_category", F.col("category")), ALL_KEYS
    )
    return _rank_cells(_open_labels(fine), ALL_KEYS)


REQUEST_COLUMNS = ["request_id", "panel", "label", "position", "n", "total_budget", "avg_progress"]


def _request_frame(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        (F.coalesce(F.col("scope"), F.lit("")) == "local").alias("is_local"),
        F.col("region").alias("q_region"),
        F.col("category").alias("q_category"),
        "budget_min_m",
        "budget_max_m",
        "progress_min",
        "progress_max",
        F.col("date_from").cast("date").alias("date_from"),
    )


def answer_global_requests(reqs: DataFrame, cube: DataFrame) -> DataFrame:
    """Global requests depend on their labels alone: look them up in the ``drill_cube``.

    A left join keeps requests whose labels match no cell; they get the zero
    KPI row.
    """
    glob = reqs.select("request_id", "q_region", "q_category")
    on = F.col("q_region").eqNullSafe(F.col("f_region")) & F.col("q_category").eqNullSafe(F.col("f_category"))
    found = glob.join(cube, on, "left")
    missing = F.col("panel").isNull()
    return found.select(
        "request_id",
        F.coalesce("panel", F.lit("kpi")).alias("panel"),
        "label",
        F.coalesce("position", F.lit(1)).alias("position"),
        F.when(missing, F.lit(0)).otherwise(F.col("n")).cast("bigint").alias("n"),
        F.when(missing, F.lit(0.0)).otherwise(F.col("total_budget")).alias("total_budget"),
        F.when(missing, F.lit(0.0)).otherwise(F.col("avg_progress")).alias("avg_progress"),
    )


# Contracts that are searched together; a firm with more than a quarter of this is divided.
SEARCHED = 1_000_000
# Smaller tables are still searched in so many portions, each of a sixteenth of that or more.
AT_ONCE = 8


def limbs(c: Column) -> list[Column]:
    """An amount in millionths as two whole numbers (times 10**9, and the rest), which stay exact when summed as doubles."""
    amount = c.cast("decimal(26,6)")
    high = F.floor(amount * F.lit(Decimal("0.001")))
    return [high.cast("double"), ((amount - high * 1000) * 10**6).cast("double")]


def from_limbs(high: str, low: str, scale: int) -> Column:
    """The exact decimal sum of amounts with ``scale`` decimals that were split at 10**9 of their smallest unit."""
    high, low = (F.sum(F.col(c).cast("decimal(18,0)")) for c in (high, low))
    return (high * F.lit(10 ** (9 - scale)) + low * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


def search_portion(asked: pa.Table, rows: pa.Table) -> pa.Table:
    """Panel sums of a portion of the table for each filter, among the contracts that its labels select."""
    rows = rows.sort_by([("start_day", "descending")])
    alike = defaultdict(list)
    for i, labels in enumerate(zip(*(asked[name].to_pylist() for name in ALL_KEYS))):
        alike[labels].append(i)
    coded = [rows[name].combine_chunks().dictionary_encode() for name in ("region", "category")]
    codes = [c.indices.fill_null(-1).to_numpy(zero_copy_only=False) for c in coded]
    numbers = [{name: i for i, name in enumerate(c.dictionary.to_pylist())} for c in coded]
    found = [search_slice(asked.slice(0, 0), rows.slice(0, 0))]
    for labels, filters in alike.items():
        selected = np.ones(len(rows), bool)
        for label, code, number in zip(labels, codes, numbers):
            if label is not None:
                selected &= code == number.get(label, -2)
        if selected.any():
            found.append(search_slice(asked.take(filters), rows if selected.all() else rows.take(np.flatnonzero(selected))))
    return pa.concat_tables(found)


def search_slice(asked: pa.Table, rows: pa.Table) -> pa.Table:
    """Panel sums of some contracts, latest start date first, for each filter that is asked of them.

    Filters with the same ranges are answered together, latest start date first: each
    adds the contracts that began since the one before it.  A firm that has all its
    contracts here is left out unless it is among the largest; sums of a ``divided``
    firm are always returned.
    """
    earlier, cents, progress = -rows["start_day"].to_numpy(), rows["cents"].to_numpy(), rows["progress"].to_numpy()
    amounts = [*(part.astype(float) for part in np.divmod(cents, 10**9)), *(rows[name].to_numpy() for name in SUMS[3:])]
    # Every contract counts for one label of each panel; the KPI's is null and comes first.
    names, codes, first = [pa.nulls(1, pa.string())], [np.zeros(len(rows), np.int64)], [0, 1]
    for panel in PANELS[1:]:
        coded = rows[panel].combine_chunks().dictionary_encode()
        codes.append(coded.indices.cast(pa.int64()).fill_null(-1 - first[-1]).to_numpy(zero_copy_only=False) + first[-1])
        names.append(coded.dictionary)
        first.append(first[-1] + len(coded.dictionary))
    names, codes = pa.concat_arrays(names), np.stack(codes, axis=1)
    # Contracts without a year are in no year: they count for a place past the last label.
    codes[codes < 0] = len(names)
    divided = np.zeros(len(names) + 1, bool)
    divided[codes[:, -1]] = rows["divided"].to_numpy()
    ids, labels, found = [], [np.empty(0, np.int64)], [np.empty((len(SUMS), 0))]
    ranges = ["cents_min", "cents_max", "progress_min", "progress_max"]
    asked = asked.sort_by([*((name, "ascending") for name in ranges), ("from_day", "descending")]).to_pylist()
    for (low, high, least, most), filters in groupby(asked, itemgetter(*ranges)):
        taken = np.flatnonzero((cents >= low) & (cents <= high) & (progress >= least) & (progress <= most))
        began, done, sums = earlier[taken], 0, np.zeros((len(SUMS), len(names) + 1))
        for ask in filters:
            until = np.searchsorted(began, -ask["from_day"], "right")
            new, done = taken[done:until], until
            if len(new):
                places = codes[new].ravel()
                sums[0] += np.bincount(places, minlength=len(names) + 1)
                for total, amount in zip(sums[1:3], amounts):
                    total += np.bincount(places, np.repeat(amount[new], len(PANELS)), len(names) + 1)
                # Only the KPI shows progress.
                sums[3:, 0] += [amount[new].sum() for amount in amounts[2:]]
            shown = np.flatnonzero(sums[0, :-1])
            firms = shown[np.searchsorted(shown, first[-2]):]
            if len(firms) > TOP_PANELS["contractor"]:
                kept = np.union1d(largest(firms, sums, names, TOP_PANELS["contractor"]), firms[divided[firms]])
                shown = np.concatenate([shown[: -len(firms)], kept])
            ids.append(np.full(len(shown), ask["filter_id"]))
            labels.append(shown)
            found.append(sums[:, shown])
    labels = np.concatenate(labels)
    panels = pa.array(PANELS).take(pa.array(np.searchsorted(first, labels, "right") - 1))
    ids = pa.array(np.concatenate([labels[:0], *ids]))
    found = np.concatenate(found, axis=1)
    # Whole numbers take less room than doubles when they are shuffled.
    return pa.table([ids, panels, names.take(pa.array(labels)), *found[:3].astype(np.int64), *found[3:]], ["filter_id", "panel", "label", *SUMS])


def largest(firms: np.ndarray, sums: np.ndarray, names: pa.Array, n: int) -> np.ndarray:
    """Those of the ``firms`` with the ``n`` largest budgets, ties by name."""
    high, low = sums[1:3, firms].astype(np.int64)
    high, low = high + low // 10**9, low % 10**9
    near = np.flatnonzero(high >= np.partition(high, -n)[-n])
    if len(near) > n:
        near = sorted(near, key=lambda i: (-high[i], -low[i], names[firms[i]].as_py().encode()))[:n]
    return firms[near]


PANELS = ["kpi", "category", "year", "status", "contractor"]
SUMS = ["n", "budget_high", "budget_low", "progress_high", "progress_low"]


def answer_local_requests(reqs: DataFrame, df: DataFrame, searched: int = SEARCHED) -> DataFrame:
    """Local requests: panels summed over the contracts inside each request's bounds.

    Equal filters are answered once.  The table is divided by firm into portions of up
    to ``searched`` contracts, and each filter is asked of every portion.  A portion
    has all contracts of its firms, so only its ten largest firms leave it.  Every
    contract is shuffled once, however many filters it meets.
    """
    day = lambda c: F.coalesce(F.unix_date(c).cast("bigint"), F.lit(-(2**40)))
    cents = lambda c, rounded: F.when(c.isNotNull(), F.greatest(F.least(rounded(millions(c) * 100), F.lit(10**18)), F.lit(-(10**18))).cast("bigint"))
    percent = lambda c: F.nanvl(c.cast("double"), F.lit(float("inf")))
    asked = reqs.select(
        "request_id", F.col("q_region").alias("f_region"), F.col("q_category").alias("f_category"),
        cents(F.col("budget_min_m"), F.ceil).alias("cents_min"), cents(F.col("budget_max_m"), F.floor).alias("cents_max"),
        percent(F.col("progress_min")).alias("progress_min"), percent(F.col("progress_max")).alias("progress_max"),
        day(F.col("date_from")).alias("from_day"),
    )
    same = [c for c in asked.columns if c != "request_id"]
    filters = asked.groupBy(*same).agg(F.min("request_id").alias("filter_id"), F.collect_list("request_id").alias("request_ids"))

    size = F.count(F.lit(1))
    portions = F.broadcast(df.agg(F.greatest(F.ceil(size / searched), F.least(F.ceil(size * 16 / searched), F.lit(AT_ONCE)), F.lit(1)).cast("int").alias("portions")))
    large = df.groupBy("contractor").count().where(F.col("count") > searched / 4).select("contractor", F.lit(True).alias("divided"))
    rows = df.join(F.broadcast(large), "contractor", "left").select(
        "region", "category", F.col("infra_year").cast("string").alias("year"), "status", "contractor",
        F.coalesce("divided", F.lit(False)).alias("divided"), day(F.col("start_date")).alias("start_day"),
        (F.col("budget") * 100).cast("bigint").alias("cents"), "progress",
        *[limb.alias(name) for name, limb in zip(SUMS[3:], limbs(F.col("progress")))],
        F.xxhash64("contractor", F.when(F.col("divided"), F.xxhash64("budget", "start_date", "region", "category", "status"))).alias("place"),
    ).crossJoin(portions).withColumn("portion", F.pmod("place", "portions").cast("int")).drop("place", "portions")
    ranges = [c for c in same if c not in ALL_KEYS]
    spread = filters.drop("request_ids").dropna(subset=ranges).crossJoin(portions).withColumn("asked_portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    found = spread.drop("portions").groupBy("asked_portion").cogroup(rows.groupBy("portion")).applyInArrow(
        search_portion, "filter_id bigint, panel string, label string, n bigint, budget_high bigint, budget_low bigint, progress_high double, progress_low double"
    )
    # One shuffle serves the sums, the ranks and the requests.
    sums = found.repartition("filter_id").groupBy("filter_id", "panel", "label").agg(
        F.sum("n").alias("n"), from_limbs("budget_high", "budget_low", 2).alias("budget_sum"),
        from_limbs("progress_high", "progress_low", 6).alias("progress_sum"),
    )
    # Every filter has a KPI cell, also when nothing matches.
    answers = filters.select("filter_id", F.explode("request_ids").alias("request_id")).join(_rank_cells(sums, ["filter_id"]), "filter_id", "left")
    return answers.select(
        "request_id", F.coalesce("panel", F.lit("kpi")).alias("panel"), "label", F.coalesce("position", F.lit(1)).alias("position"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.coalesce("total_budget", F.lit(0.0)).alias("total_budget"),
        F.when(F.col("panel").isNull(), 0.0).otherwise(F.col("avg_progress")).alias("avg_progress"),
    )


def answer_requests(requests: DataFrame, df: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Answer every filter request of a log against the strict table.

    ``requests`` has one row per request: request_id, scope, region, category,
    budget_min_m, budget_max_m, progress_min, progress_max, date_from.  Only
    scope exactly ``local`` applies the ranges.

    * Global requests depend on their labels alone; they join the cube of all
      global filters on null-safe label equality.  Pass ``cube`` to answer
      several logs from one ``drill_cube`` of the table.
    * Local requests are asked of portions of the table, each of which returns
      only sums and its largest firms.

    Every request gets its KPI row, with zeros when nothing matches.

    Columns: request_id, panel, label, position, n, total_budget, avg_progress.
    """
    reqs = _request_frame(requests)
    cube = drill_cube(df) if cube is None else cube
    return answer_global_requests(reqs.where(~F.col("is_local")), cube).unionByName(
        answer_local_requests(reqs.where(F.col("is_local")), df)
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; redelivered copies carry the same content."""
    return requests.dropDuplicates(["request_id"])
