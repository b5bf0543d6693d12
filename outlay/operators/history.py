"""Every state a contract had, release by release.

A state is valid from the release that brought it to the first one that no longer
has it.  States that have ended never change again, so their files are kept as they
are; only the states still open are compared with a new release and written anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outlay.schema import CLEAN_COLUMNS
from outlay.sources import commit, commits, current_commit, read_published, stamp


def add_release(release: DataFrame, day: dt.date, target: str) -> None:
    """Add the strict table as published on ``day`` to the history at ``target``.

    Releases are added in the order of their days.  One that is there already
    changes nothing, so a job that stopped can be run again; an earlier day that
    is missing is an error.  ``release`` has one row per ``contract_id``.
    """
    add_releases([(day, release)], target)


def add_releases(releases: Iterable[tuple[dt.date, DataFrame]], target: str) -> None:
    """Add several releases, each with its day, one at a time as ``add_release`` does.

    The open states are kept between releases where their contracts are, so only the
    first release reads them from ``target``.  Releases that are partitioned by
    ``contract_id`` alike are then compared without a shuffle.
    """
    states = None
    for day, release in releases:
        spark, tag = release.sparkSession, day.isoformat()
        last = current_commit(spark, target)
        if last is not None and last["tag"] >= tag:
            if commits(spark, target).where(F.col("tag") == tag).isEmpty():
                raise ValueError(f"release {tag} is older than the last one, {last['tag']}")
            continue
        parts = [tuple(p) for p in last["parts"]] if last else []
        if states is None:
            states = open_states(release, [path for is_open, path, _ in parts if is_open])
        now = states_on(release, day, states).persist(StorageLevel.MEMORY_AND_DISK)
        version = f"{target.rstrip('/')}/versions/v-{stamp()}"
        # The first number of a part says whether its states are open.
        parts = [p for p in parts if not p[0]]
        for is_open, rows in ((1, now.withColumn("valid_to", F.lit(None).cast("date"))), (0, ended_states(states, now, day))):
            counted, path = Observation("states"), f"{version}/open={is_open}"
            rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            if counted.get["rows"]:
                parts.append((is_open, path, counted.get["rows"]))
        commit(spark, target, version, tag=tag, parts=parts)
        states.unpersist()
        states = now
    if states is not None:
        states.unpersist()


def open_states(release: DataFrame, paths: list[str]) -> DataFrame:
    """The stored states that are still open; none before the first release."""
    if not paths:
        return release.limit(0).select(*CLEAN_COLUMNS, F.lit(None).cast("date").alias("valid_from"))
    stored = release.sparkSession.read.parquet(*paths).select(*CLEAN_COLUMNS, "valid_from")
    return stored.repartition("contract_id").persist(StorageLevel.MEMORY_AND_DISK)


def states_on(release: DataFrame, day: dt.date, states: DataFrame) -> DataFrame:
    """The rows of ``release`` with the day from which they are valid: an earlier one if the state was open already."""
    old = states.select(F.col("contract_id").alias("old_id"), F.struct(*CLEAN_COLUMNS).alias("old"), F.col("valid_from").alias("since"))
    same = F.col("old").eqNullSafe(F.struct(*(release[c] for c in CLEAN_COLUMNS)))
    return release.join(old, release["contract_id"] == F.col("old_id"), "left").select(
        *(release[c] for c in CLEAN_COLUMNS), F.when(same, F.col("since")).otherwise(F.lit(day)).alias("valid_from")
    )


def ended_states(states: DataFrame, now: DataFrame, day: dt.date) -> DataFrame:
    """Those of the open ``states`` that are not among the states of ``now``, which ends them."""
    kept = now.select(F.col("contract_id").alias("new_id"), F.col("valid_from").alias("since"))
    return states.join(kept, F.col("contract_id") == F.col("new_id"), "left").where(
        ~F.col("valid_from").eqNullSafe(F.col("since"))
    ).select(*CLEAN_COLUMNS, "valid_from", F.lit(day).alias("valid_to"))


def table_as_of(spark: SparkSession, target: str, day: dt.date) -> DataFrame:
    """The strict table as published on ``day``, or last before it."""
    valid = (F.col("valid_from") <= day) & F.coalesce(F.col("valid_to") > day, F.lit(True))
    return read_published(spark, target).where(valid).select(*CLEAN_COLUMNS)
