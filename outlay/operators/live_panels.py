"""Dashboard panels kept current while batches are merged into the strict table.

Every panel entry is a sum over contracts, so a changed contract takes its old
values out of the sums and adds its new ones.  The sums of all entries are stored,
not only of the ten largest, so an entry can come back into a panel.  What changed
is read from the parts of the table that differ between two of its versions: the
stored panels know which version they show, so a missed or repeated update is made
good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.operators.drilldown import _panel_cells, _placeholders, _rank_cells
from outlay.sources import commit, commits, current_commit, stage

COLUMNS = ["category", "infra_year", "status", "contractor", "budget", "progress"]


def changed_rows(spark: SparkSession, old: set[str], new: set[str]) -> DataFrame:
    """Rows of the parts that only one version has, weighted 1 if new and -1 if old.

    Contracts that a rewritten part merely carries over appear with both weights
    and cancel out in every sum.
    """
    rows = _placeholders(spark.range(1).select())
    for paths, weight in ((new - old, 1), (old - new, -1)):
        if paths:
            part = spark.read.parquet(*sorted(paths)).select(*COLUMNS).withColumns({
                "budget": (F.col("budget") * weight).cast("decimal(18,2)"), "progress": F.col("progress") * weight, "w": F.lit(weight),
            })
            rows = rows.unionByName(part)
    return rows


def update_panels(spark: SparkSession, table: str, panels: str) -> None:
    """Bring the sums stored at ``panels`` up to the current version of ``table``.

    ``table`` is kept by ``upsert_batch``.  Only parts that changed since the last
    update are read; without a change nothing is written.
    """
    now, last = current_commit(spark, table), current_commit(spark, panels)
    if now is None or last is not None and last["tag"] == now["version"]:
        return
    paths = lambda record: {p["path"] for p in record["parts"] or []}
    before = commits(spark, table).where(F.col("version") == last["tag"]).first() if last else None
    cells = _panel_cells(changed_rows(spark, paths(before) if before else set(), paths(now)), [])
    if last:
        cells = cells.unionByName(spark.read.parquet(last["version"]))
    sums = [F.sum(c).cast(cells.schema[c].dataType).alias(c) for c in ("n", "budget_sum", "progress_sum")]
    total = cells.groupBy("panel", "label").agg(*sums).where("n > 0 OR panel = 'kpi'")
    commit(spark, panels, stage(total, panels), tag=now["version"])


def read_panels(spark: SparkSession, panels: str) -> DataFrame:
    """The dashboard's panels without a filter, as ``drill_panels`` returns them, from the stored sums."""
    return _rank_cells(spark.read.parquet(current_commit(spark, panels)["version"]), [])
