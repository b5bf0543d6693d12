"""Bounded samples of labelled rows, the only input of a model that is not the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows are dealt to this many slots by the hash of their id.
SLOTS = 1_000_000


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` whole rows, or all rows if there are fewer.

    Rows are chosen by the hash of ``key``, so a rerun picks the same ones and
    nothing is sorted or moved.
    """
    there = rows.select(key).count()
    slots = SLOTS if there <= size else max(1, SLOTS * size // there)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SLOTS)) < slots)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to: CRC-32 of its id as text, modulo."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def draws(doc_id: Column, seed: int, count: int) -> list[Column]:
    """Up to eight whole numbers below 2**32 that depend on ``seed`` and ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(count)]
