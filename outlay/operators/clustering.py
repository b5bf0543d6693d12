"""A published table laid out so that range filters read few of its files.

The table is cut into cells, first at the middle of one column, then each half at
the middle of the next column and so on, so a cell covers a small range of every
column and all cells hold about as many rows.  Each file belongs to one cell.  The
ranges that files cover are stored beside them, and a filter opens only files whose
ranges it meets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.operators.drilldown import MILLION, DrillFilter, filter_local
from outlay.sources import commit, current_version, stamp

COLUMNS = ("budget", "progress", "start_date")
#: Rows of a file about.  Smaller tables get up to LEAST_FILES files of FEW_ROWS or more.
FILE_ROWS, LEAST_FILES, FEW_ROWS = 2_000_000, 144, 256
#: Cells at most; beyond that, a cell has several files.
CELLS = 1024
#: Rows that the cuts are chosen by.  They only decide how rows are arranged.
SAMPLE_ROWS = 100_000


def number(df: DataFrame, column: str) -> Column:
    """A numeric or date column as double, dates as days since 1970; null stays null."""
    is_date = isinstance(df.schema[column].dataType, T.DateType)
    return (F.unix_date(column) if is_date else F.col(column)).cast("double")


def cell_of(columns: list[Column], sample: np.ndarray, cells: int, ids: Iterator[int], turn: int = 0) -> Column:
    """Number of the cell a row belongs to, by cuts through a sample of the rows."""
    for i in range(turn, turn + len(columns)) if cells > 1 else ():
        c = i % len(columns)
        values, counts = np.unique(sample[:, c], return_counts=True)
        if len(values) > 1:
            shares = np.cumsum(counts)[:-1] / len(sample)
            at = np.abs(shares - 0.5).argmin()
            low = sample[:, c] <= values[at]
            part = min(max(1, round(cells * shares[at])), cells - 1)
            below = cell_of(columns, sample[low], part, ids, i + 1)
            return F.when(columns[c] <= float(values[at]), below).otherwise(cell_of(columns, sample[~low], cells - part, ids, i + 1))
    return F.lit(next(ids))


def publish_clustered(df: DataFrame, target: str, columns: tuple[str, ...] = COLUMNS, file_rows: int = FILE_ROWS) -> None:
    """Publish ``df`` at ``target``, arranged by ``columns``, replacing the earlier version in full.

    ``df`` is read three times, so it should be a stored table.
    """
    spark, rows = df.sparkSession, df.count()
    files = max(1, -(-rows // file_rows), min(LEAST_FILES, rows // FEW_ROWS))
    # Nulls lie below all values.
    places = [F.coalesce(number(df, c), F.lit(float("-inf"))) for c in columns]
    sample = df.select(*places).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=1).toPandas().to_numpy(float)
    cell = cell_of(places, sample, min(files, CELLS), count())
    part = F.pmod(F.xxhash64(*columns), F.lit(-(-files // CELLS)))
    version = f"{target.rstrip('/')}/versions/v-{stamp()}"
    arranged = df.withColumn("cell", cell).repartition(files, "cell", part).write
    # Without rows there are no cells, and a plain file keeps the columns.
    (arranged.partitionBy("cell") if rows else arranged).parquet(version)
    written = spark.read.schema(df.schema).parquet(version)
    ranges = [f(number(df, c)).alias(f"{end}_{c}") for c in columns for end, f in (("low", F.min), ("high", F.max))]
    written.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ranges).coalesce(1).write.parquet(f"{version}-ranges")
    commit(spark, target, version)


@dataclass
class ClusteredRead:
    """Rows that may match a filter, and how many of the table's files hold them."""

    rows: DataFrame
    files_read: int
    files: int


def read_clustered(spark: SparkSession, target: str, bounds: dict[str, tuple[float | None, float | None]]) -> ClusteredRead:
    """Open only the files of a clustered table whose ranges meet ``bounds``.

    ``bounds`` gives the lowest and highest value wanted of a column, either of them
    None if open; dates count in days since 1970.  Rows outside the bounds can be
    among the result, so the filter still has to be applied.
    """
    version = current_version(spark, target)
    ranges = spark.read.parquet(f"{version}-ranges")
    meets = F.lit(True)
    for column, (low, high) in bounds.items():
        # A file whose values are all null has no range, and no bound ever matches a null.
        if low is not None:
            meets = meets & F.coalesce(F.col(f"high_{column}") >= F.lit(float(low)), F.lit(False))
        if high is not None:
            meets = meets & F.coalesce(F.col(f"low_{column}") <= F.lit(float(high)), F.lit(False))
    # One short row per file reaches the driver, as for any list of files Spark reads.
    files = [r["file"] for r in ranges.where(meets).select("file").collect()]
    schema = T.StructType([f for f in spark.read.parquet(version).schema if f.name != "cell"])
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return ClusteredRead(rows, len(files), ranges.count())


def filter_clustered(spark: SparkSession, target: str, f: DrillFilter) -> ClusteredRead:
    """Contracts that ``filter_local`` selects, from a table clustered by budget, progress and start date."""
    days = None if f.date_from is None else (f.date_from - dt.date(1970, 1, 1)).days
    budget = (f.budget_lo_m * MILLION, None if f.budget_hi_m is None else f.budget_hi_m * MILLION)
    found = read_clustered(spark, target, {"budget": budget, "progress": (f.progress_lo, f.progress_hi), "start_date": (days, None)})
    return ClusteredRead(filter_local(found.rows, f), found.files_read, found.files)
