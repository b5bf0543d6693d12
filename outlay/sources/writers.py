"""Sinks: the row-level table and the summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.sources.publish import publish


def write_rows(df: DataFrame, target: str) -> DataFrame:
    """Publish the row-level table as Snappy Parquet and return the written copy.

    The new version replaces the earlier table in full for every reader.
    """
    version = publish(df, target, compression="snappy")
    return df.sparkSession.read.parquet(version)


def write_summary(df: DataFrame, folder: str, name: str, order_by: list | None = None) -> int:
    """Publish one summary as ZSTD Parquet and return the reopened row count."""
    return write_summary_version(df, folder, name, order_by)[1]


def write_summary_version(df: DataFrame, folder: str, name: str, order_by: list | None = None) -> tuple[str, int]:
    """Publish one summary as ZSTD Parquet, reopen it and return its row count.

    Summaries are small (one row per label), so they are written as one file
    sorted by ``order_by``, which reads back in ranked order without a
    range-partitioning pass.  Returns the committed version path and the row
    count of the reopened copy.
    """
    out = df.coalesce(1)
    out = out.sortWithinPartitions(*order_by) if order_by else out
    target = f"{folder.rstrip('/')}/{name}"
    version = publish(out, target, compression="zstd")
    return version, df.sparkSession.read.parquet(version).count()
